"""Page views leading up to orders: interval and as-of joins of orders with the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecalc import HOUR_MICROS, seconds_between
from quarry.operators.asof import asof_join
from quarry.operators.intervals import interval_join
from quarry.plans.common import shop_orders, typed_events


def _views(spark: SparkSession, root: str) -> DataFrame:
    """View events with an account (replays still present)."""
    return (typed_events(spark, root, "event_id", "user_id", "event_ts", "page_url", "event_type")
            .where((F.col("event_type") == "view") & F.col("user_id").isNotNull())
            .drop("event_type"))


def views_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of an order and each view by its account in the hour before it was placed.

    The interval join runs on ``(account, hour bucket)``.  Replays are removed from the
    pairs, which are far fewer than the events, instead of from the whole event log.
    """
    orders = shop_orders(spark, root).where(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id", "placed_at")
    pairs = interval_join(orders, _views(spark, root), left_key="shopper_id", right_key="user_id",
                          left_time="placed_at", right_time="event_ts", width_micros=HOUR_MICROS,
                          left_cols=["order_id", "placed_at"], right_cols=["event_id", "event_ts"])
    return (pairs.dropDuplicates(["order_id", "event_id"])
            .select("order_id", "event_id", "event_ts", seconds_between("event_ts", "placed_at").alias("seconds_before")))


VIEWS_BEFORE_PURCHASE_SQL = """
WITH v AS (SELECT DISTINCT event_id, user_id, event_ts FROM web_events
           WHERE lower(trim(event_type, ' ' || chr(9))) = 'view' AND user_id IS NOT NULL)
SELECT o.order_id, v.event_id, v.event_ts,
       (epoch_us(o.placed_at) - epoch_us(v.event_ts)) / 1e6 AS seconds_before
FROM shop_orders o JOIN v ON v.user_id = o.shopper_id
 AND v.event_ts >= o.placed_at - INTERVAL 1 HOUR AND v.event_ts < o.placed_at
"""


def last_view_before_order(spark: SparkSession, root: str) -> DataFrame:
    """For each order of a known account, its latest view at or before the order time.

    Ties on time go to the greatest event id.  The bucketed as-of join keeps every window
    partition to one account-hour, so the crawler account's views do not land in one task.
    """
    orders = shop_orders(spark, root).where(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id", "placed_at")
    j = asof_join(orders, _views(spark, root), left_id="order_id", left_key="shopper_id", right_key="user_id",
                  left_time="placed_at", right_time="event_ts", right_order=["event_id"],
                  payload=["event_id", "event_ts", "page_url"])
    return j.select("order_id", "event_id", "event_ts", "page_url")


LAST_VIEW_BEFORE_ORDER_SQL = """
WITH v AS (SELECT DISTINCT event_id, user_id, event_ts, page_url FROM web_events
           WHERE lower(trim(event_type, ' ' || chr(9))) = 'view' AND user_id IS NOT NULL),
     m AS (SELECT o.order_id, max_by(struct_pack(ts := v.event_ts, id := v.event_id, url := v.page_url),
                                     struct_pack(ts := v.event_ts, id := v.event_id)) AS b
           FROM shop_orders o JOIN v ON v.user_id = o.shopper_id AND v.event_ts <= o.placed_at
           GROUP BY o.order_id)
SELECT o.order_id, m.b.id AS event_id, m.b.ts AS event_ts, m.b.url AS page_url
FROM shop_orders o LEFT JOIN m USING (order_id)
WHERE o.shopper_id IS NOT NULL
"""
