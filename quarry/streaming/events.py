"""The web event stream: a file source with the declared schema and replay removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.tables import WEB_EVENTS_SCHEMA


def read_table_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files of a table arriving in ``landing``.

    The schema is declared (a stream cannot infer one safely).  ``max_files_per_trigger``
    bounds each micro-batch so a backlog is worked off in steps of known size.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(landing)


def read_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The web events arriving in ``landing``, replays included."""
    return read_table_stream(spark, landing, WEB_EVENTS_SCHEMA, max_files_per_trigger)


def drop_replays(events: DataFrame) -> DataFrame:
    """Keep each event of the stream once, however late or often it is delivered.

    Every event id is kept as state for all time, so no event is ever taken for too late; the
    RocksDB state store, which the jobs use, keeps them on disk.
    """
    return events.dropDuplicates(["event_id"])
