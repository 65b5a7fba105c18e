"""Column expressions and row keys that the text operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def whole_text(column: str | Column) -> Column:
    """The text of a row, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("string")


def split_words(text: Column) -> Column:
    """Words of ``text`` in order, as an array."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def row_key(*columns: Column) -> Column:
    """Hash of some columns, never null; nulls are equal to each other only."""
    return F.md5(F.concat_ws("\u001f", *(F.coalesce(c.cast("string"), F.lit("\u0000")) for c in columns)))


def keyed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **more: Column) -> DataFrame:
    """``docs`` reduced to ``doc_id``, the whole ``text``, the columns ``more`` and a ``row_key``.

    Other columns are left out, so their names cannot clash.  The key is never null and equal
    only for rows that agree in all these columns: operators that take rows apart and join the
    parts again use it, so null ids match and two texts under one id stay apart.
    """
    kept = {"doc_id": docs[id_column], "text": whole_text(docs[text_column]), **more}
    return docs.select(*(c.alias(name) for name, c in kept.items())).withColumn("row_key", row_key(*map(F.col, kept)))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)      # ASCII only: the general function does the same, faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
