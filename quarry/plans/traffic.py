"""Traffic of the shop over time: unusual hours and active accounts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timecalc import HOUR_MICROS, time_bucket
from quarry.operators.dedup import distinct_events
from quarry.plans.common import typed_events, web_events
from quarry.session import checkpoint_root, work_folder
from quarry.sources.files import write_partitioned

HOURS_A_WEEK = 168
ANOMALY_SCORE = 3.5
SKETCH_SIZE = 14        # as a power of two; a standard error of 0.8 %
SUMMARY_SCHEMA = "accounts binary, event_date date"


def hourly_event_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Events per type and clock hour, hours without any included, and how unusual the number is.

    An hour is compared with the same hour of the same weekday in all weeks: ``score`` is its
    distance from their median in robust standard deviations.  The log shrinks to one row per type
    and hour first; the calendar is added as rows that count nothing.
    """
    checkpoint_root(spark)
    events = distinct_events(typed_events(spark, root, "event_id", "event_ts", "event_type"))
    counts = events.groupBy("event_type", time_bucket("event_ts", HOUR_MICROS).alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    span = counts.agg(F.min("hour"), F.max("hour")).first()
    calendar = counts.select("event_type").distinct().select(
        "event_type", F.explode(F.sequence(F.lit(span[0]).cast("long"), F.lit(span[1]).cast("long"))).alias("hour"), F.lit(0).cast("long").alias("n"))
    same_hour = Window.partitionBy("event_type", F.col("hour") % HOURS_A_WEEK)
    away = F.col("n_events") - F.col("expected")
    return (counts.unionByName(calendar).groupBy("event_type", "hour").agg(F.sum("n").alias("n_events"))
            .withColumn("expected", F.median("n_events").over(same_hour)).withColumn("away", away)
            .withColumn("spread", F.greatest(F.lit(1.0), F.median(F.abs("away")).over(same_hour)))
            .withColumn("score", 0.6745 * F.col("away") / F.col("spread"))
            .select("event_type", F.timestamp_add("HOUR", "hour", F.lit("1970-01-01").cast("timestamp_ntz")).alias("hour_start"),
                    "n_events", "expected", "score", (F.abs("score") > ANOMALY_SCORE).alias("is_anomaly")))


HOURLY_EVENT_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, date_trunc('hour', event_ts) AS hour_start, lower(trim(event_type, ' ' || chr(9))) AS event_type FROM web_events),
     h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM e),
     g AS (SELECT t.event_type, h.hour_start, count(e.event_id) AS n_events
           FROM (SELECT DISTINCT event_type FROM e) t CROSS JOIN h
           LEFT JOIN e ON e.event_type IS NOT DISTINCT FROM t.event_type AND e.hour_start = h.hour_start GROUP BY 1, 2),
     m AS (SELECT *, median(n_events) OVER w AS expected FROM g WINDOW w AS (PARTITION BY event_type, dayofweek(hour_start), hour(hour_start))),
     s AS (SELECT *, 0.6745 * (n_events - expected) / greatest(1, median(abs(n_events - expected)) OVER w) AS score
           FROM m WINDOW w AS (PARTITION BY event_type, dayofweek(hour_start), hour(hour_start)))
SELECT event_type, hour_start, n_events, CAST(expected AS DOUBLE) AS expected, CAST(score AS DOUBLE) AS score, abs(score) > 3.5 AS is_anomaly FROM s
"""


def add_active_accounts(events: DataFrame, folder: str) -> None:
    """Add the accounts in ``events`` to the summaries in ``folder``, one for each event date.

    A summary is a sketch of a date's distinct accounts, a few kilobytes however many there are.
    Sketches merge, so events may come in any order and repeatedly: those of a known date are
    merged into its summary, and no event is ever read again.  Other dates are left alone.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    new = (events.where(F.col("user_id").isNotNull()).groupBy(F.to_date("event_ts").alias("event_date"))
           .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("accounts")))
    stored = _summaries(spark, folder)
    if stored is not None:
        new = new.checkpoint()
        known = stored.join(F.broadcast(new.select("event_date")), "event_date", "left_semi")       # a row per date
        new = new.unionByName(known).groupBy("event_date").agg(F.hll_union_agg("accounts").alias("accounts")).checkpoint()
    write_partitioned(new, folder, "event_date")


def _summaries(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def read_rolling_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts of the 7 and 28 dates up to each one, from the stored summaries."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    calendar = days.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("event_date"))
    counted_on = days.select("accounts", F.posexplode(F.sequence("event_date", F.date_add("event_date", 27))).alias("age", "event_date"))
    active = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0))
    return (calendar.join(counted_on, "event_date", "left").groupBy("event_date")
            .agg(active(F.when(F.col("age") < 7, F.col("accounts"))).alias("active_7"), active(F.col("accounts")).alias("active_28")))


def rolling_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly active accounts for every date, from summaries built in a new folder."""
    folder = f"{work_folder(spark, 'active-accounts')}/summaries"
    add_active_accounts(web_events(spark, root).select("user_id", "event_ts"), folder)
    return read_rolling_active_accounts(spark, folder)
