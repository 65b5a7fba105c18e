"""Shop analytics across events and orders: product view-to-order conversion, monthly
cohort retention, abandoned carts and the time between an account's orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.jsonprops import top_level_entries
from quarry.functions.timecalc import DAY_MICROS, HOUR_MICROS, epoch_micros, time_bucket
from quarry.operators.dedup import distinct_rows
from quarry.plans.common import order_lines, shop_orders, typed_events


def product_id_from_props(props: Column | str) -> Column:
    """The product id named in event properties, whatever the key's case (``product_id``,
    ``Product_ID``) and whether the number is quoted; null when absent or not a number.
    The first matching key in the object wins."""
    entries = top_level_entries(props)
    hits = F.map_values(F.map_filter(entries, lambda k, v: F.lower(k) == F.lit("product_id")))
    return F.try_element_at(hits, F.lit(1)).try_cast("long")


def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per product: distinct view events and viewing accounts, and distinct orders and units
    over sold lines (quantity > 0, exact copies once); products seen on either side.

    Both sides are aggregated per product first (combined map-side, so the best-selling
    product is no hot spot) and only the per-product rows are joined.
    """
    views = (typed_events(spark, root, "event_id", "user_id", "event_type", "props")
             .where(F.col("event_type") == "view")
             # As the result of a generator, the id is parsed once and not again for the filter.
             .select("event_id", "user_id", F.explode_outer(F.array(product_id_from_props("props"))).alias("product_id"))
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id")
             .agg(F.count_distinct("event_id").alias("n_views"), F.count_distinct("user_id").alias("n_viewers")))
    sold = (distinct_rows(order_lines(spark, root)).where(F.col("quantity") > 0)
            .groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("n_orders"), F.sum("quantity").cast("long").alias("units_sold")))
    j = views.join(sold, "product_id", "full")
    return j.select("product_id", F.coalesce("n_views", F.lit(0)).alias("n_views"),
                    F.coalesce("n_viewers", F.lit(0)).alias("n_viewers"),
                    F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"))


PRODUCT_VIEW_CONVERSION_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, user_id, props FROM web_events
  WHERE lower(trim(event_type, ' ' || chr(9))) = 'view'
    AND CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END
), k AS (
  SELECT event_id, user_id, props,
         list_filter(json_keys(props), lambda x: lower(x) = 'product_id')[1] AS key FROM e
), v AS (
  SELECT TRY_CAST(json_extract_string(props, '$."' || key || '"') AS BIGINT) AS product_id,
         count(DISTINCT event_id) AS n_views, count(DISTINCT user_id) AS n_viewers
  FROM k WHERE key IS NOT NULL AND TRY_CAST(json_extract_string(props, '$."' || key || '"') AS BIGINT) IS NOT NULL
  GROUP BY 1
), s AS (
  SELECT product_id, count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity > 0 GROUP BY 1
)
SELECT coalesce(v.product_id, s.product_id) AS product_id, coalesce(n_views, 0) AS n_views,
       coalesce(n_viewers, 0) AS n_viewers, coalesce(n_orders, 0) AS n_orders, coalesce(units_sold, 0) AS units_sold
FROM v FULL JOIN s ON v.product_id = s.product_id
"""


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by the month of their first order (cohort) and how many of them ordered
    again 0, 1, 2, ... months later.

    Orders are reduced to distinct (account, month) rows before anything else (combined
    map-side, so a reseller with many orders adds at most one row per month); the cohort of
    each account is the minimum of its months, and only those small rows are joined.
    """
    months = (shop_orders(spark, root).where(F.col("shopper_id").isNotNull())
              .select("shopper_id", F.trunc(F.to_date("placed_at"), "month").alias("month"))
              .distinct())
    cohort = months.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    j = months.join(cohort, "shopper_id")
    return (j.withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
            .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_accounts")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', placed_at) AS DATE) AS month
           FROM shop_orders WHERE shopper_id IS NOT NULL),
     c AS (SELECT shopper_id, min(month) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS n_accounts
FROM m JOIN c USING (shopper_id)
GROUP BY 1, 2
"""


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per day: accounts that added to cart, and those of them that did not purchase within the
    24 hours after one of these events.

    The next purchase after a cart is looked up in the same hour of the account, and else in a
    summary with the first purchase of each of its hours.  So no task gets more than an hour of
    one account, and replays change neither result.
    """
    ev = (typed_events(spark, root, "user_id", "event_ts", "event_type")
          .where(F.col("user_id").isNotNull() & F.col("event_type").isin("add_to_cart", "purchase"))
          .select("user_id", F.to_date("event_ts").alias("event_date"), time_bucket("event_ts", HOUR_MICROS).alias("hour"),
                  epoch_micros("event_ts").alias("at"), (F.col("event_type") == "purchase").alias("purchase")))
    bought_at = F.when(F.col("purchase"), F.col("at"))
    later = Window.partitionBy("user_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = ev.groupBy("user_id", "hour").agg(F.min(bought_at).alias("first")).select("user_id", "hour", F.min("first").over(later).alias("later"))
    same_hour = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    carts = ev.withColumn("next", F.min(bought_at).over(same_hour)).where(~F.col("purchase")).join(hours, ["user_id", "hour"])
    bought = F.coalesce(F.coalesce("next", "later") <= F.col("at") + DAY_MICROS, F.lit(False))
    accounts = carts.groupBy("event_date", "user_id").agg(F.min(bought).alias("always_bought"))
    return accounts.groupBy("event_date").agg(F.count(F.lit(1)).alias("carters"), F.count_if(~F.col("always_bought")).alias("abandoners"))


CART_ABANDONMENT_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_ts, lower(trim(event_type, ' ' || chr(9))) AS kind
           FROM web_events WHERE user_id IS NOT NULL),
     c AS (SELECT a.user_id, a.event_ts, count(p.event_ts) = 0 AS abandoned
           FROM e a LEFT JOIN (SELECT * FROM e WHERE kind = 'purchase') p
             ON p.user_id = a.user_id AND p.event_ts >= a.event_ts AND p.event_ts <= a.event_ts + INTERVAL 24 HOUR
           WHERE a.kind = 'add_to_cart' GROUP BY 1, 2)
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT user_id) AS carters,
       count(DISTINCT user_id) FILTER (WHERE abandoned) AS abandoners
FROM c GROUP BY 1
"""


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per account with two orders or more: calendar days between consecutive orders, and their median.

    Orders are counted per account and date first (combined map-side), so a busy account is
    gathered as one row a day.
    """
    dates = (shop_orders(spark, root).where(F.col("shopper_id").isNotNull())
             .groupBy("shopper_id", F.to_date("placed_at").alias("date")).agg(F.count(F.lit(1)).cast("int").alias("n")))
    days = dates.groupBy("shopper_id").agg(F.sort_array(F.collect_list(F.struct("date", "n"))).alias("days"))
    since_last = lambda day, i: F.when(i > 0, F.array(F.date_diff(day["date"], F.get("days", i - 1)["date"]))).otherwise(
        F.array().cast("array<int>"))
    gaps = F.flatten(F.transform("days", lambda day, i: F.concat(since_last(day, i), F.array_repeat(F.lit(0), day["n"] - 1))))
    middle = lambda at: F.get("ordered", F.floor(at).cast("int"))
    return (days.select("shopper_id", gaps.alias("gaps_days")).where(F.size("gaps_days") > 0)
            .withColumn("ordered", F.sort_array("gaps_days"))
            .select("shopper_id", "gaps_days", ((middle((F.size("ordered") - 1) / 2) + middle(F.size("ordered") / 2)) / 2)
                    .alias("median_gap_days")))


REPEAT_PURCHASE_GAPS_SQL = """
WITH g AS (SELECT shopper_id, placed_at, order_id,
                  datediff('day', lag(CAST(placed_at AS DATE)) OVER w, CAST(placed_at AS DATE)) AS gap
           FROM shop_orders WHERE shopper_id IS NOT NULL
           WINDOW w AS (PARTITION BY shopper_id ORDER BY placed_at, order_id))
SELECT shopper_id, list(CAST(gap AS INTEGER) ORDER BY placed_at, order_id) AS gaps_days, median(gap) AS median_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""
