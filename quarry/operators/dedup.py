"""Removing replayed deliveries and exact copies."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id, for a frame of raw event columns (or values derived from them).

    Replays are exact copies of the original row, so dropping whole-row duplicates keeps one
    row per event id.  ``distinct()`` groups on every column without an aggregation buffer,
    so Spark runs it as a hash aggregate combined map-side; ``dropDuplicates(["event_id"])``
    would keep the other columns with ``first()``, which for text columns forces a sort-based
    aggregate.  The shuffle hashes whole rows, so no partition is hot even when one account
    sends a large share of the events.
    """
    return events.distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies of a row count once; rows differing in any column all stay."""
    return df.distinct()
