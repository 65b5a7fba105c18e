"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``.

    Returns the (possibly hinted) frame and whether the hint was applied; callers keep a
    shuffle-based plan for the other case.  The count is a bounded action on a small
    dimension table, not a scan of the large side.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False
