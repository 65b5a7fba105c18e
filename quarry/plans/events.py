"""Reports over the web event log.

Replayed deliveries are exact copies of an event, so any distinct count (of accounts, of
event ids) is unaffected by them and needs no separate deduplication pass; the jobs that sum
or rank values drop the replays first.  Event types are trimmed and lower-cased with JVM
built-ins, so the scans keep whole-stage code generation and only the needed columns are
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.jsonprops import top_level_entries
from quarry.functions.timecalc import seconds_between
from quarry.operators.dedup import distinct_events
from quarry.operators.windows import neighbour_times
from quarry.plans.common import typed_events, web_events
from quarry.session import checkpoint_root

# DuckDB spelling of the event type normalisation (spaces and tabs trimmed, lower-cased).
_NORM_TYPE_SQL = "lower(trim(event_type, ' ' || chr(9)))"


def distinct_users_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts and distinct events per normalised event type (null type included)."""
    ev = typed_events(spark, root, "event_id", "user_id", "event_type")
    return ev.groupBy("event_type").agg(F.count_distinct("user_id").alias("n_users"),
                                        F.count_distinct("event_id").alias("n_events"))


DISTINCT_USERS_BY_EVENT_TYPE_SQL = f"""
SELECT {_NORM_TYPE_SQL} AS event_type,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT event_id) AS n_events
FROM web_events
GROUP BY 1
"""


def approx_distinct_users_by_type(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per event type.

    The sketches are merged map-side, so only one small sketch per type and task is shuffled
    however many events there are; ``rsd`` is the relative standard deviation.
    """
    ev = typed_events(spark, root, "user_id", "event_type")
    return ev.groupBy("event_type").agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def approx_event_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of event value per type (rank error at most n / accuracy).

    Replays are dropped first because each copy would otherwise count as an extra value.
    """
    ev = distinct_events(typed_events(spark, root, "event_id", "event_type", "value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (ev.where(F.col("value").isNotNull())
            .groupBy("event_type").agg(q.alias("_q"))
            .select("event_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def event_value_log_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Events per type and decimal order of magnitude of a positive value."""
    ev = typed_events(spark, root, "event_id", "event_type", "value").where(F.col("value") > 0)
    return (ev.withColumn("bucket", F.floor(F.log10("value")).cast("int"))
            .groupBy("event_type", "bucket")
            .agg(F.count_distinct("event_id").alias("n_events"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


EVENT_VALUE_LOG_BUCKETS_SQL = f"""
SELECT {_NORM_TYPE_SQL} AS event_type,
       CAST(floor(log10(value)) AS INTEGER) AS bucket,
       count(DISTINCT event_id) AS n_events,
       min(value) AS min_value,
       max(value) AS max_value
FROM web_events
WHERE value > 0
GROUP BY 1, 2
"""


def event_props_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and top-level key of its JSON properties, value as text."""
    ev = distinct_events(web_events(spark, root).select("event_id", "props"))
    # explode_outer: for explode, the optimizer would repeat the parse in a filter on empty maps.
    entries = ev.select("event_id", F.explode_outer(top_level_entries("props")).alias("prop_key", "prop_value"))
    return entries.where(F.col("prop_key").isNotNull())


EVENT_PROPS_ENTRIES_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, props FROM web_events
  WHERE CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END
), k AS (
  SELECT event_id, props, unnest(json_keys(props)) AS prop_key FROM e
)
SELECT event_id, prop_key,
       json_extract_string(props, '$."' || replace(prop_key, '"', '\\"') || '"') AS prop_value
FROM k
"""


def event_gaps_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the account's previous event and until its next one, per event."""
    ev = distinct_events(typed_events(spark, root, "event_id", "user_id", "event_ts")
                         .where(F.col("user_id").isNotNull()))
    nb = neighbour_times(ev, key="user_id", time="event_ts", tiebreak="event_id")
    return nb.select("event_id", "user_id", "event_ts",
                     seconds_between("prev_time", "event_ts").alias("prev_gap_s"),
                     seconds_between("event_ts", "next_time").alias("next_gap_s"))


EVENT_GAPS_PER_USER_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts FROM web_events WHERE user_id IS NOT NULL)
SELECT event_id, user_id, event_ts,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1e6 AS prev_gap_s,
       (epoch_us(lead(event_ts) OVER w) - epoch_us(event_ts)) / 1e6 AS next_gap_s
FROM e
WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
"""


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: active accounts and those who viewed, added to cart and purchased.

    The first aggregate reduces the events to one row per (day, account) with flags; it is
    combined map-side, so an account with a huge share of the events still sends only one
    row per task and day to the shuffle.  The second aggregate is over those small rows.
    """
    ev = (typed_events(spark, root, "user_id", "event_ts", "event_type")
          .where(F.col("user_id").isNotNull())
          .withColumn("event_date", F.to_date("event_ts")))
    t = F.col("event_type")
    per_user = ev.groupBy("event_date", "user_id").agg(
        F.max((t == "view").cast("int")).alias("_v"),
        F.max((t == "add_to_cart").cast("int")).alias("_c"),
        F.max((t == "purchase").cast("int")).alias("_p"))
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("_v") == 1, 1)).alias("viewers"),
        F.count(F.when(F.col("_c") == 1, 1)).alias("carters"),
        F.count(F.when(F.col("_p") == 1, 1)).alias("buyers"))


DAILY_FUNNEL_SQL = f"""
WITH e AS (
  SELECT CAST(event_ts AS DATE) AS event_date, user_id, {_NORM_TYPE_SQL} AS t
  FROM web_events WHERE user_id IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) AS active,
       count(DISTINCT CASE WHEN t = 'view' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN t = 'add_to_cart' THEN user_id END) AS carters,
       count(DISTINCT CASE WHEN t = 'purchase' THEN user_id END) AS buyers
FROM e
GROUP BY 1
"""


def crawler_traffic_share(spark: SparkSession, root: str, min_share_pct: int = 1) -> DataFrame:
    """Accounts holding at least ``min_share_pct`` percent of all distinct events.

    Each event belongs to one account (or none), so the total is the sum of the per-account
    distinct counts; it enters as a scalar subquery, not a join.  The per-account counts (one
    row per account) are checkpointed to the shared checkpoint folder, so the event log is
    aggregated once for both the total and the filter.
    """
    checkpoint_root(spark)
    ev = typed_events(spark, root, "event_id", "user_id")
    per_user = ev.groupBy("user_id").agg(F.count_distinct("event_id").alias("n_events")).checkpoint()
    total = per_user.agg(F.sum("n_events")).scalar()
    return (per_user.where(F.col("user_id").isNotNull() & (F.col("n_events") * 100 >= total * min_share_pct))
            .select("user_id", "n_events", (F.col("n_events").cast("double") / total).alias("share")))


CRAWLER_TRAFFIC_SHARE_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id FROM web_events),
     t AS (SELECT count(*) AS total FROM d)
SELECT user_id, count(*) AS n_events, CAST(count(*) AS DOUBLE) / any_value(total) AS share
FROM d, t
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) * 100 >= any_value(total)
"""
