"""Marketing campaigns and the orders that they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import query_parameter
from quarry.operators.asof import asof_join, asof_join_broadcast
from quarry.plans.common import fx_rates, orders_normalised, web_events


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, orders and revenue in US dollars per campaign, and the orders without any.

    An order counts for the campaign of its account's latest event that names one, up to the
    moment of the order.  Campaigns and orders are counted apart and their counts added, so a
    campaign without orders and the orders without a campaign both have their row.
    """
    events = (web_events(spark, root).select("event_id", "event_ts", "user_id", query_parameter("page_url", "utm_campaign").alias("campaign"))
              .where(F.col("campaign").isNotNull()))
    visitors = events.groupBy("campaign").agg(F.count_distinct("user_id").alias("visitors"))
    orders = asof_join_broadcast(
        orders_normalised(spark, root).select("order_id", "shopper_id", "placed_at", "currency", "total_amount"), fx_rates(spark, root),
        left_key="currency", right_key="currency", left_time="placed_at", right_time="rate_at", payload=["usd_per_unit"])
    # The amounts are added as decimals, so that the sum does not depend on its order.
    usd = (F.col("total_amount").cast("double") * F.col("usd_per_unit")).cast("decimal(38,18)")
    credited = asof_join(orders.select("order_id", "shopper_id", "placed_at", usd.alias("usd")), events,
                         left_id="order_id", left_key="shopper_id", right_key="user_id", left_time="placed_at", right_time="event_ts",
                         right_order=["event_id"], payload=["campaign"])
    sales = credited.groupBy("campaign").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("usd").alias("usd"))
    return (visitors.unionByName(sales, allowMissingColumns=True).groupBy("campaign")
            .agg(F.coalesce(F.sum("visitors"), F.lit(0)).alias("visitors"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
                 F.coalesce(F.sum("usd"), F.lit(0)).cast("double").alias("revenue_usd")))


_TRIM = "' ' || chr(9)"

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, event_ts, user_id,
                  nullif(regexp_extract(page_url, '^[^?#]*\\?(?:[^#]*?&)?utm_campaign=([^&#]+)', 1), '') AS campaign FROM web_events),
     k AS (SELECT * FROM e WHERE campaign IS NOT NULL),
     v AS (SELECT campaign, count(DISTINCT user_id) AS visitors FROM k GROUP BY 1),
     f AS (SELECT DISTINCT upper(trim(currency, {_TRIM})) AS currency, rate_at, usd_per_unit FROM fx_rates),
     o AS (SELECT order_id, shopper_id, placed_at, upper(trim(currency, {_TRIM})) AS currency, total_amount FROM shop_orders),
     r AS (SELECT o.*, total_amount * usd_per_unit AS usd FROM o ASOF LEFT JOIN f ON o.currency = f.currency AND o.placed_at >= f.rate_at),
     c AS (SELECT r.order_id, any_value(r.usd) AS usd, max_by(k.campaign, (k.event_ts, k.event_id)) AS campaign
           FROM r LEFT JOIN k ON k.user_id = r.shopper_id AND k.event_ts <= r.placed_at GROUP BY 1),
     s AS (SELECT campaign, count(*) AS n_orders, sum(CAST(CAST(usd AS VARCHAR) AS DECIMAL(38,18))) AS revenue FROM c GROUP BY 1)
SELECT coalesce(v.campaign, s.campaign) AS campaign, coalesce(visitors, 0) AS visitors, coalesce(n_orders, 0) AS n_orders,
       coalesce(CAST(CAST(revenue AS VARCHAR) AS DOUBLE), 0) AS revenue_usd
FROM v FULL JOIN s ON v.campaign = s.campaign
"""
