"""Ingest of raw web event deliveries into a clean event table and a quarantine table.

Raw deliveries are read with the declared schema and each event is validated (normalised
type in the known list; properties null or a JSON object).  Valid events lose their replays
in one shuffle by event date and id ranges and go to a table partitioned by event date;
invalid ones lose theirs separately and go to a quarantine table with the reason.  Writes
overwrite partitions dynamically, so rerunning the job after a stop leaves the same tables,
without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.jsonprops import props_valid
from quarry.functions.text import lower_code
from quarry.operators.dedup import distinct_events
from quarry.plans.common import EVENT_TYPES
from quarry.session import work_folder
from quarry.sources.files import read_partition, write_partitioned
from quarry.sources.tables import WEB_EVENTS_SCHEMA, table_path

CLEAN_EVENTS_SCHEMA = T.StructType([*WEB_EVENTS_SCHEMA.fields, T.StructField("event_date", T.DateType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("props", T.StringType()),
])


def event_reason(event_type: str = "event_type", props: str = "props"):
    """Why an event is invalid: 'bad_type', else 'bad_props', or null when it is valid."""
    t = lower_code(event_type)
    type_ok = F.coalesce(t.isin(*EVENT_TYPES), F.lit(False))
    return F.when(~type_ok, F.lit("bad_type")).when(~props_valid(props), F.lit("bad_props"))


def validate_events(raw: DataFrame) -> DataFrame:
    """Raw events (replays may be present) with a ``_reason`` column; stateless per row."""
    return raw.withColumn("_reason", event_reason())


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid events with the normalised type and their event date."""
    cols = [lower_code("event_type").alias("event_type") if c == "event_type" else F.col(c)
            for c in WEB_EVENTS_SCHEMA.names]
    date = F.col("event_date") if "event_date" in checked.columns else F.to_date("event_ts")
    return checked.where(F.col("_reason").isNull()).select(*cols, date.alias("event_date"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Invalid events with the reason and their raw type and properties."""
    return checked.where(F.col("_reason").isNotNull()).select("event_id", F.col("_reason").alias("reason"),
                                                              "event_type", "props")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw event deliveries read with the declared schema (no inference)."""
    return spark.read.schema(WEB_EVENTS_SCHEMA).parquet(path)


def by_date_range(raw: DataFrame) -> DataFrame:
    """Events with ``event_date``, range-partitioned by (event_date, event_id).

    One shuffle serves both the replay removal (copies share id and date, so they meet in
    one task) and the partitioned write: each task holds a contiguous slice of dates and
    writes one or two date folders, and a busy date is split over several tasks by event id.
    Hash partitioning by the id would make every task write a file into every date folder.
    """
    return raw.withColumn("event_date", F.to_date("event_ts")).repartitionByRange("event_date", "event_id")


def clean_events(raw: DataFrame) -> DataFrame:
    """Valid events, one row per event id, with the normalised type and event date.

    Replays are dropped with a sort-based ``dropDuplicates`` on (event_date, event_id): its
    output is already sorted by event date, which the partitioned write needs anyway, and
    the (costly) JSON validation cannot move below it, so it runs once, after the shuffle,
    rather than also in the range partitioner's sampling pass.
    """
    deduped = by_date_range(raw).dropDuplicates(["event_date", "event_id"])
    return clean_rows(validate_events(deduped))


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Invalid events, one row per event id, with the reason.

    Only the (few) invalid rows reach the replay shuffle.
    """
    return distinct_events(quarantine_rows(validate_events(raw)))


def run_event_ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> None:
    """Ingest the raw events at ``source`` into ``clean_path`` and ``quarantine_path``.

    Two independent jobs read the raw files: nothing is cached, so the job needs no memory
    or local disk in proportion to the input, and a lost executor only costs its tasks.
    """
    raw = read_raw_events(spark, source)
    write_partitioned(clean_events(raw), clean_path, "event_date")
    quarantined_events(raw).write.mode("overwrite").parquet(quarantine_path)


def run_quarantine(spark: SparkSession, source: str, quarantine_path: str) -> None:
    """Write only the quarantine table of the raw events at ``source``."""
    quarantined_events(read_raw_events(spark, source)).write.mode("overwrite").parquet(quarantine_path)


def _ingest_run(spark: SparkSession, root: str) -> tuple[str, str]:
    folder = work_folder(spark, "web-events-ingest")
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"
    run_event_ingest(spark, table_path(root, "web_events"), clean, quarantine)
    return clean, quarantine


def ingest_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest into a new folder under the checkpoint folder; return the clean table."""
    clean, _ = _ingest_run(spark, root)
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(clean)


def web_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table into a new folder under the checkpoint folder; return it."""
    quarantine = f"{work_folder(spark, 'web-events-quarantine')}/quarantine"
    run_quarantine(spark, table_path(root, "web_events"), quarantine)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


_VALID_SQL = """lower(trim(event_type, ' ' || chr(9))) IN ('view', 'click', 'search', 'add_to_cart', 'purchase', 'signup', 'error')"""
_PROPS_OK_SQL = "(props IS NULL OR CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END)"

INGEST_WEB_EVENTS_SQL = f"""
SELECT DISTINCT event_id, event_ts, ingest_ts, user_id, lower(trim(event_type, ' ' || chr(9))) AS event_type,
       value, page_url, props, device, CAST(event_ts AS DATE) AS event_date
FROM web_events
WHERE coalesce({_VALID_SQL}, false) AND {_PROPS_OK_SQL}
"""

WEB_EVENTS_QUARANTINE_SQL = f"""
SELECT DISTINCT event_id,
       CASE WHEN NOT coalesce({_VALID_SQL}, false) THEN 'bad_type' ELSE 'bad_props' END AS reason,
       event_type, props
FROM web_events
WHERE NOT (coalesce({_VALID_SQL}, false) AND {_PROPS_OK_SQL})
"""


def events_day_partition_read(spark: SparkSession, root: str, day: str = "2025-02-14") -> DataFrame:
    """Write the raw events (replays kept) with one folder per event date and read back the
    folder of ``day`` alone."""
    folder = work_folder(spark, "web-events-by-day")
    raw = by_date_range(read_raw_events(spark, table_path(root, "web_events")))
    write_partitioned(raw, folder, "event_date")
    return read_partition(spark, folder, CLEAN_EVENTS_SCHEMA, "event_date", day)


EVENTS_DAY_PARTITION_READ_SQL = """
SELECT *, CAST(event_ts AS DATE) AS event_date FROM web_events WHERE CAST(event_ts AS DATE) = DATE '2025-02-14'
"""
