"""Text normalisation as JVM-side column expressions (no Python in the hot path)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters trimmed from both ends of coded values such as event types and statuses.
CODE_PADDING = " \t"

# Java regex for one or more Unicode white-space characters (tabs and U+00A0 included).
WHITE_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_padding(c: Column | str) -> Column:
    """Remove spaces and tabs from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CODE_PADDING))


def lower_code(c: Column | str) -> Column:
    """Trimmed, lower-cased code value (event types, order statuses)."""
    return F.lower(trim_padding(c))


def upper_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code value (currencies, countries)."""
    return F.upper(trim_padding(c))


def lower_email(c: Column | str) -> Column:
    """E-mail address trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def collapse_white_space(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space and trim the ends."""
    return F.btrim(F.regexp_replace(_col(c), WHITE_SPACE_RUN, " "), F.lit(" "))


def clean_title(c: Column | str) -> Column:
    """Lower-cased text with white space collapsed to single spaces."""
    return collapse_white_space(F.lower(_col(c)))


def space_word_count(c: Column | str) -> Column:
    """Number of words in a text whose words are separated by single spaces."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("int")).when(col == "", F.lit(0)).otherwise(
        F.size(F.split(col, " ")))


def words(c: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters of a text, in order."""
    col = _col(c)
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN))


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form of each text (Arrow-batched; Spark has no built-in)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def query_parameter(url: Column | str, name: str) -> Column:
    """First non-empty value of the query parameter ``name`` in a page address, as written; else null."""
    return F.nullif(F.regexp_extract(_col(url), rf"^[^?#]*\?(?:[^#]*?&)?{re.escape(name)}=([^&#]+)", 1), F.lit(""))
