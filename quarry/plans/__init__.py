"""The named jobs.  Each takes ``(spark, root)``, ``root`` being the folder holding the
tables, and returns a lazy DataFrame; nothing runs until the caller acts on it."""
