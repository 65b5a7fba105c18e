"""Streaming jobs over the web event files.

Each ``start_*`` function starts one or more Structured Streaming queries reading the event
files in ``landing`` with the declared schema, keeping progress in checkpoint folders, and
returns the started queries; each ``read_*`` function reads the current result of a job
back as a batch DataFrame.  A stopped job restarted with the same checkpoint continues where
it stopped: the file source's log says which files were taken, the state store holds the
aggregates, the file sink's log makes appended output exactly-once, and the changelog sink
rewrites a retried batch in place.

All jobs count every event, however late it arrives: no watermark drops anything.  The price is
that event ids (to remove replays) and window, user, session and purchase state are kept for all
time.  So new jobs keep it in RocksDB, on the executors' disks and in checkpoints rather than in
their memory; a job goes on with the kind of state that its checkpoint has.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions.text import lower_code
from quarry.functions.timecalc import MINUTE_MICROS, time_bucket
from quarry.plans.ingest import CLEAN_EVENTS_SCHEMA, QUARANTINE_SCHEMA, clean_rows, quarantine_rows, validate_events
from quarry.session import session_settings
from quarry.sources.tables import SHOP_ORDERS_SCHEMA, WEB_EVENTS_SCHEMA
from quarry.streaming.events import drop_replays, read_event_stream, read_table_stream
from quarry.streaming.sessions import SESSION_PIECE_SCHEMA, SESSION_STATE_SCHEMA, session_updater
from quarry.streaming.sinks import changelog_writer, read_latest

AVAILABLE_NOW = {"availableNow": True}
ACCOUNT_PARTS = 256     # groups of accounts whose sessions of a day are kept together


_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start queries inside this block to give their state ``n`` partitions.

    A stream's shuffle and state-store partition count is taken from the session when the
    query first starts and is then kept in its checkpoint; restarts reuse the stored value.
    Size it to the state, not to the batch-job default: every micro-batch runs one task per
    state partition.
    """
    if n is None:
        yield
        return
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(int(n))}):
        yield


def _start(spark: SparkSession, writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    with session_settings(spark, STATE_ON_DISK):
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def _events(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    return drop_replays(read_event_stream(spark, landing, max_files))


# Replay removal -------------------------------------------------------------------------

def start_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct event once to the Parquet folder ``out``."""
    ev = _events(spark, landing, max_files_per_trigger).select(*WEB_EVENTS_SCHEMA.names)
    w = ev.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(spark, w, checkpoint, trigger)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(WEB_EVENTS_SCHEMA).parquet(out)


# Ingest ---------------------------------------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, clean: str, quarantine: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the clean event table (partitioned by event date) and the quarantine up to date.

    Two queries share the source folder; each has its own checkpoint and an exactly-once
    file sink, so neither loses nor repeats events across restarts.
    """
    checked = validate_events(_events(spark, landing, max_files_per_trigger))
    cw = (clean_rows(checked).writeStream.format("parquet").option("path", clean)
          .partitionBy("event_date").outputMode("append"))
    qw = quarantine_rows(checked).writeStream.format("parquet").option("path", quarantine).outputMode("append")
    return [_start(spark, cw, f"{checkpoint}/clean", trigger), _start(spark, qw, f"{checkpoint}/quarantine", trigger)]


def read_ingest_clean(spark: SparkSession, clean: str) -> DataFrame:
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(clean)


def read_ingest_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


# Window counts --------------------------------------------------------------------------

_WINDOW_EVENTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()), T.StructField("n_events", T.LongType())])
_WINDOW_USERS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()), T.StructField("n_users", T.LongType())])


def _windowed(spark: SparkSession, landing: str, max_files: int | None, size: str, slide: str | None) -> DataFrame:
    """Deduplicated events with their window ``w`` (wall-clock start and end) and type."""
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    return _events(spark, landing, max_files).select(win.alias("w"), lower_code("event_type").alias("event_type"), "user_id")


def start_window_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, *, size: str = "1 hour",
                        slide: str | None = None, with_users: bool = False,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Distinct events (and optionally distinct accounts) per event-time window and type.

    Update mode emits the windows each batch touched to a changelog.  Streaming aggregates
    cannot count distinct values, so accounts are counted by a second query that first
    drops repeated (window, type, account) rows and then counts rows per window and type.

    Every event counts however late it arrives, so window state is kept for all time.
    """
    keys = ["w", "event_type"]

    def out_cols(n: str):
        return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", n]

    win = _windowed(spark, landing, max_files_per_trigger, size, slide)
    counts = (win.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"))
              .select(*out_cols("n_events")))
    queries = [_start(spark, counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/events")),
                      f"{checkpoint}/events", trigger)]
    if with_users:
        users = (_windowed(spark, landing, max_files_per_trigger, size, slide)
                 .where(F.col("user_id").isNotNull())
                 .dropDuplicates([*keys, "user_id"])
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"))
                 .select(*out_cols("n_users")))
        queries.append(_start(spark, users.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/users")),
                              f"{checkpoint}/users", trigger))
    return queries


def read_window_counts(spark: SparkSession, out: str, with_users: bool = False) -> DataFrame:
    keys = ["window_start", "event_type"]
    ev = read_latest(spark, f"{out}/events", _WINDOW_EVENTS_SCHEMA, keys)
    if not with_users:
        return ev.select("window_start", "window_end", "event_type", "n_events")
    us = read_latest(spark, f"{out}/users", _WINDOW_USERS_SCHEMA, keys)
    # The null event type is a group of its own, so the keys are matched null-safely.
    cond = (ev["window_start"] == us["window_start"]) & ev["event_type"].eqNullSafe(us["event_type"])
    j = ev.join(us, cond, "left")
    return j.select(ev["window_start"], ev["window_end"], ev["event_type"], "n_events",
                    F.coalesce(us["n_users"], F.lit(0)).alias("n_users"))


# Per-account running count --------------------------------------------------------------

_USER_COUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_events", T.LongType()),
    T.StructField("last_event_ts", T.TimestampNTZType())])


def start_user_running_count(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Per-account event count and latest event time, updated as events arrive.

    A built-in stateful aggregate: partial counts are combined within each task before the
    state update, so the account with the most events sends one row per task and batch.
    """
    ev = _events(spark, landing, max_files_per_trigger).where(F.col("user_id").isNotNull())
    agg = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_event_ts"))
    return _start(spark, agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out)), checkpoint, trigger)


def read_user_running_count(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, _USER_COUNT_SCHEMA, ["user_id"])


# Sessions -------------------------------------------------------------------------------

def start_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str, *, gap_minutes: int = 30,
                   max_files_per_trigger: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Per-account session pieces per day (events less than ``gap_minutes`` apart), kept as
    state; :func:`read_sessions` stitches them into sessions.

    Every event counts however late it arrives, so each account-day keeps its state, together
    with those of the other accounts of its part.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = (_events(spark, landing, max_files_per_trigger).where(F.col("user_id").isNotNull())
          .select(F.pmod(F.xxhash64("user_id"), F.lit(ACCOUNT_PARTS)).alias("part"), F.to_date("event_ts").alias("day"), "user_id", "event_ts"))
    pieces = ev.groupBy("part", "day").applyInPandasWithState(
        session_updater(gap_us), SESSION_PIECE_SCHEMA, SESSION_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return _start(spark, pieces.writeStream.outputMode("update").foreachBatch(changelog_writer(out)), checkpoint, trigger)


def read_sessions(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Current sessions: the live pieces, with pieces of neighbouring days less than the gap
    apart joined.

    The window runs over one account's pieces, not its events; an account has at most one
    piece per gap-length of time plus one per day, so its size is bounded by the calendar.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    live = (read_latest(spark, out, SESSION_PIECE_SCHEMA, ["user_id", "day", "piece_start"])
            .where(~F.col("deleted")))
    w = Window.partitionBy("user_id").orderBy("piece_start")
    prev_last = F.max("piece_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = live.withColumn("_new", F.when(prev_last.isNull() | (F.col("piece_start") >= prev_last + gap), 1)
                              .otherwise(0))
    numbered = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("piece_start").alias("session_start"), (F.max("piece_last") + gap).alias("session_end"),
                 F.sum("n_events").alias("n_events"))
            .drop("_session"))


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# Purchases and their orders ---------------------------------------------------------------

_PURCHASES_SCHEMA = "event_id long, user_id long, event_ts timestamp_ntz"
_ANSWERS_SCHEMA = "event_id long, order_id long, placed_at timestamp_ntz"


def start_purchase_orders(spark: SparkSession, event_landing: str, order_landing: str, out: str, checkpoint: str, *,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the purchases of the event stream, and the orders that answer them, up to date.

    An order answers a purchase of its account if it was placed within a minute after it.  The two
    streams are joined on account and minute, so an account with many orders spreads over the
    state partitions; each order is entered for its own minute and the one before.  Both sides
    stay in state for all time: whichever arrives late, the pair is found.  Purchases are also
    written by themselves, so one without an order is a purchase without a pair until its order
    arrives.
    """
    minute = lambda time: time_bucket(time, MINUTE_MICROS)

    def purchases() -> DataFrame:
        return (_events(spark, event_landing, max_files_per_trigger)
                .where(F.col("user_id").isNotNull() & (lower_code("event_type") == "purchase")).select("event_id", "user_id", "event_ts"))

    orders = read_table_stream(spark, order_landing, SHOP_ORDERS_SCHEMA, max_files_per_trigger).where(F.col("shopper_id").isNotNull())
    answers = orders.select("order_id", "shopper_id", "placed_at", F.explode(F.array(
        minute("placed_at"), minute("placed_at") - 1)).alias("minute"))
    in_time = F.col("placed_at").between(F.col("event_ts"), F.col("event_ts") + F.expr("INTERVAL 1 MINUTE"))
    pairs = (purchases().withColumn("bought_in", minute("event_ts"))
             .join(answers, (F.col("user_id") == F.col("shopper_id")) & (F.col("bought_in") == F.col("minute")) & in_time)
             .select("event_id", "order_id", "placed_at"))
    return [_start(spark, rows.writeStream.format("parquet").option("path", f"{out}/{name}").outputMode("append"), f"{checkpoint}/{name}", trigger)
            for name, rows in (("purchases", purchases()), ("answers", pairs))]


def read_purchase_orders(spark: SparkSession, out: str) -> DataFrame:
    """Each purchase with the first order that answers it, null as long as there is none."""
    answers = (spark.read.schema(_ANSWERS_SCHEMA).parquet(f"{out}/answers").groupBy("event_id")
               .agg(F.min(F.struct("placed_at", "order_id")).alias("first")))
    return (spark.read.schema(_PURCHASES_SCHEMA).parquet(f"{out}/purchases").join(answers, "event_id", "left")
            .select("event_id", "user_id", "event_ts", "first.order_id", "first.placed_at"))
