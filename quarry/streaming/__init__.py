"""Structured Streaming forms of the web event jobs."""
