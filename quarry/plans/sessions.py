"""Batch reports over account activity in the event log: sessions and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timecalc import HOUR_MICROS, seconds_between, time_bucket
from quarry.operators.dedup import distinct_events
from quarry.plans.common import web_events


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each account over the whole event log, in one batch job.

    An account's events, ordered by time, stay in one session while each gap is under
    ``gap_minutes``.  The same result as the streaming session job, computed from the
    table: events are first joined into pieces within each account and hour, and the pieces
    are then stitched together.  An hour has few pieces however many events it has, so no
    task gathers all events of a hot account, and the log is read once.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = (distinct_events(web_events(spark, root).where(F.col("user_id").isNotNull())
                          .select("event_id", "user_id", "event_ts"))
          .withColumn("hour", time_bucket("event_ts", HOUR_MICROS)))
    begins = lambda time, last: F.when(last.isNull() | (time >= last + gap), 1).otherwise(0)
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_ts")
    pieces = (ev.withColumn("new", begins(F.col("event_ts"), F.lag("event_ts").over(in_hour)))
              .withColumn("piece", F.sum("new").over(in_hour)).groupBy("user_id", "hour", "piece")
              .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n")))
    in_account = Window.partitionBy("user_id").orderBy("start")
    return (pieces.withColumn("new", begins(F.col("start"), F.lag("last").over(in_account)))
            .withColumn("session", F.sum("new").over(in_account)).groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), (F.max("last") + gap).alias("session_end"), F.sum("n").alias("n_events"))
            .drop("session"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts FROM web_events WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                           OR event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
     s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_events
FROM s GROUP BY user_id, sid
"""

# Delivery delay classes, by seconds from event time to receive time (upper bounds exclusive).
DELAY_CLASSES = (("early", None, 0), ("on_time", 0, 300), ("late_minutes", 300, 3600),
                 ("late_hours", 3600, 86400), ("late_days", 86400, None))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: distinct events by how late the collector received them.

    Classes: received before the event time (clock skew), within 5 minutes, within the
    hour, within the day, and a day or more later; plus the largest delay in seconds.
    Replays share both times, so distinct event ids per (date, class) count each event once.
    """
    ev = web_events(spark, root).select("event_id", F.to_date("event_ts").alias("event_date"),
                                        seconds_between("event_ts", "ingest_ts").alias("_delay"))
    d = F.col("_delay")
    cls = None
    for name, lo, hi in DELAY_CLASSES:
        cond = (d >= lo if lo is not None else F.lit(True)) & (d < hi if hi is not None else F.lit(True))
        cls = F.when(cond, name) if cls is None else cls.when(cond, name)
    per_class = (ev.withColumn("_class", cls).groupBy("event_date", "_class")
                 .agg(F.count_distinct("event_id").alias("_n"), F.max("_delay").alias("_max")))
    return per_class.groupBy("event_date").agg(
        F.sum("_n").alias("n_events"),
        *[F.coalesce(F.sum(F.when(F.col("_class") == name, F.col("_n"))), F.lit(0)).alias(name)
          for name, _, _ in DELAY_CLASSES],
        F.max("_max").alias("max_delay_s"))


LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, CAST(event_ts AS DATE) AS event_date,
                  (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS d FROM web_events)
SELECT event_date, count(*) AS n_events,
       count(*) FILTER (WHERE d < 0) AS early,
       count(*) FILTER (WHERE d >= 0 AND d < 300) AS on_time,
       count(*) FILTER (WHERE d >= 300 AND d < 3600) AS late_minutes,
       count(*) FILTER (WHERE d >= 3600 AND d < 86400) AS late_hours,
       count(*) FILTER (WHERE d >= 86400) AS late_days,
       max(d) AS max_delay_s
FROM e GROUP BY event_date
"""
