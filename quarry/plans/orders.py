"""Reports over orders, order lines and shoppers.

Order lines arrive with exact copies and corrected re-sends; copies count once (``distinct``
over whole rows), re-sends count as their own lines.  Status and currency codes are
normalised with built-ins.  Amounts stay decimals until a report asks for a double, so sums
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import lower_code, lower_email, upper_code
from quarry.functions.timecalc import iso_weekday, month_start
from quarry.operators.asof import asof_join_broadcast
from quarry.operators.dedup import distinct_rows
from quarry.operators.intervals import band_join
from quarry.operators.joins import left_join_nonnull_keys
from quarry.operators.windows import rank_by_value_desc, running_total, trailing_total
from quarry.plans.common import fx_rates, order_lines, orders_normalised, shop_orders, web_events
from quarry.sources.tables import read_table

_TRIM = "' ' || chr(9)"


def _distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact copies removed, hash-partitioned by order id.

    Partitioning by the order id satisfies the distinct (the id is one of its keys) and the
    later join on the order id, so the lines are shuffled once for both.
    """
    return distinct_rows(order_lines(spark, root).repartition("order_id"))


def line_stats_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Line count, quantity sum and unit price mean/min/max per normalised order status."""
    lines = _distinct_lines(spark, root)
    orders = shop_orders(spark, root).select("order_id", lower_code("status").alias("status"))
    j = lines.join(orders, "order_id")
    return j.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("long").alias("sum_quantity"),
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("mean_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))


LINE_STATS_BY_STATUS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT order_id, lower(trim(status, {_TRIM})) AS status FROM shop_orders)
SELECT o.status, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS sum_quantity,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS mean_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM l JOIN o USING (order_id)
GROUP BY o.status
"""


def _order_totals_base(spark: SparkSession, root: str) -> DataFrame:
    return orders_normalised(spark, root).select("currency", "channel", "status", "total_amount")


def _totals(gd) -> DataFrame:
    return gd.agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("n_orders"),
                  F.sum("total_amount").alias("sum_total"))


def order_totals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and totals per (channel, status), per channel, and overall.

    ``level`` is the grouping id: 0 for (channel, status), 1 for channel subtotals, 3 for the
    grand total, which tells a null channel or status apart from a subtotal.
    """
    o = _order_totals_base(spark, root)
    return _totals(o.rollup("channel", "status")).select("channel", "status", "level", "n_orders", "sum_total")


def order_totals_cube(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and totals for every combination of channel and status (levels 0-3)."""
    o = _order_totals_base(spark, root)
    return _totals(o.cube("channel", "status")).select("channel", "status", "level", "n_orders", "sum_total")


def order_totals_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and totals for (currency, channel), (status) and the grand total."""
    o = _order_totals_base(spark, root)
    gd = o.groupingSets([["currency", "channel"], ["status"], []], "currency", "channel", "status")
    return _totals(gd).select("currency", "channel", "status", "level", "n_orders", "sum_total")


_ORDER_TOTALS_SRC = f"""
  SELECT lower(trim(status, {_TRIM})) AS status, upper(trim(currency, {_TRIM})) AS currency, channel, total_amount
  FROM shop_orders"""

ORDER_TOTALS_ROLLUP_SQL = f"""
WITH o AS ({_ORDER_TOTALS_SRC})
SELECT channel, status, CAST(GROUPING(channel, status) AS INTEGER) AS level,
       count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sum_total
FROM o GROUP BY ROLLUP (channel, status)
"""

ORDER_TOTALS_CUBE_SQL = f"""
WITH o AS ({_ORDER_TOTALS_SRC})
SELECT channel, status, CAST(GROUPING(channel, status) AS INTEGER) AS level,
       count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sum_total
FROM o GROUP BY CUBE (channel, status)
"""

ORDER_TOTALS_GROUPING_SETS_SQL = f"""
WITH o AS ({_ORDER_TOTALS_SRC})
SELECT currency, channel, status, CAST(GROUPING(currency, channel, status) AS INTEGER) AS level,
       count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sum_total
FROM o GROUP BY GROUPING SETS ((currency, channel), (status), ())
"""


def weighted_price_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Quantity-weighted mean unit price per product over lines with a positive quantity.

    The aggregate is combined map-side, so the best-selling product sends one partial row
    per task rather than all its lines.
    """
    lines = distinct_rows(order_lines(spark, root)).where(F.col("quantity") > 0)
    amount = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("long").alias("units"),
        (F.sum(amount).cast("double") / F.sum("quantity").cast("double")).alias("weighted_price"))


WEIGHTED_PRICE_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT product_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS weighted_price
FROM l WHERE quantity > 0
GROUP BY product_id
"""


def lines_filter_project(spark: SparkSession, root: str) -> DataFrame:
    """Lines with 1-5 units, line number 1-3 and a discount of at most 15 % (or none), with
    their net amount and a size class.  A narrow map: the filters reach the Parquet scan."""
    l = order_lines(spark, root)
    q = F.col("quantity")
    kept = l.where(q.between(1, 5) & F.col("line_no").isin(1, 2, 3)
                   & (F.col("discount").isNull() | (F.col("discount") <= 0.15)))
    net = (q * F.col("unit_price")).cast("double") * (F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0)))
    size = F.when(q == 1, "single").when(q.between(2, 4), "few").otherwise("many")
    return kept.select("order_id", "line_no", "product_id", "quantity", net.alias("net_amount"),
                       size.alias("size_class"))


LINES_FILTER_PROJECT_SQL = """
SELECT order_id, line_no, product_id, quantity,
       CAST(quantity * unit_price AS DOUBLE) * (1 - coalesce(discount, 0)) AS net_amount,
       CASE WHEN quantity = 1 THEN 'single' WHEN quantity BETWEEN 2 AND 4 THEN 'few' ELSE 'many' END AS size_class
FROM order_lines
WHERE quantity BETWEEN 1 AND 5 AND line_no IN (1, 2, 3) AND (discount IS NULL OR discount <= 0.15)
"""


def orders_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its shopper's country, each missing value replaced by a default."""
    o = shop_orders(spark, root)
    s = read_table(spark, root, "shoppers").select("shopper_id", upper_code("country").alias("country"))
    j = left_join_nonnull_keys(o, s, "shopper_id")
    return j.select(
        "order_id", "shopper_id",
        F.coalesce("country", F.lit("ZZ")).alias("country"),
        F.coalesce(lower_code("status"), F.lit("unknown")).alias("status"),
        F.coalesce(upper_code("currency"), F.lit("UNKNOWN")).alias("currency"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(12,2)")).alias("total_amount"))


ORDERS_FILL_MISSING_SQL = f"""
SELECT o.order_id, o.shopper_id,
       coalesce(upper(trim(s.country, {_TRIM})), 'ZZ') AS country,
       coalesce(lower(trim(o.status, {_TRIM})), 'unknown') AS status,
       coalesce(upper(trim(o.currency, {_TRIM})), 'UNKNOWN') AS currency,
       coalesce(o.channel, 'unknown') AS channel,
       coalesce(o.total_amount, CAST(0 AS DECIMAL(12,2))) AS total_amount
FROM shop_orders o LEFT JOIN shoppers s ON s.shopper_id = o.shopper_id
"""


def orders_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its number of distinct line numbers (0 without lines)."""
    counts = order_lines(spark, root).groupBy("order_id").agg(F.count_distinct("line_no").alias("n_lines"))
    o = shop_orders(spark, root).select("order_id")
    return o.join(counts, "order_id", "left").select("order_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


ORDERS_LINE_COUNTS_SQL = """
SELECT o.order_id, coalesce(c.n, 0) AS n_lines
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(DISTINCT line_no) AS n FROM order_lines GROUP BY order_id) c USING (order_id)
"""


def orders_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders with at least one line (a left semi join: each order appears once)."""
    return shop_orders(spark, root).join(order_lines(spark, root).select("order_id"), "order_id", "left_semi")


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no line at all (a left anti join)."""
    return shop_orders(spark, root).join(order_lines(spark, root).select("order_id"), "order_id", "left_anti")


ORDERS_WITH_LINES_SQL = """
SELECT * FROM shop_orders o WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def orders_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each order with a total in the price band ``[low, high)`` that holds it."""
    o = shop_orders(spark, root).where(F.col("total_amount").isNotNull()).select("order_id", "total_amount")
    bands = read_table(spark, root, "price_bands").select("band_id", "band_name", "low_amount", "high_amount")
    j = band_join(o, bands, amount="total_amount", low="low_amount", high="high_amount")
    return j.select("order_id", "total_amount", "band_id", "band_name")


ORDERS_PRICE_BANDS_SQL = """
SELECT o.order_id, o.total_amount, b.band_id, b.band_name
FROM shop_orders o
JOIN price_bands b ON o.total_amount >= b.low_amount AND (b.high_amount IS NULL OR o.total_amount < b.high_amount)
"""


def order_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each order's placement and days until its first shipment."""
    first_ship = (order_lines(spark, root).where(F.col("shipped_at").isNotNull())
                  .groupBy("order_id").agg(F.min("shipped_at").alias("_first_ship")))
    o = shop_orders(spark, root).select("order_id", "placed_at")
    j = o.join(first_ship, "order_id", "left")
    d = F.to_date("placed_at")
    return j.select(
        "order_id", d.alias("order_date"), F.year("placed_at").alias("order_year"),
        F.month("placed_at").alias("order_month"), F.weekofyear("placed_at").alias("iso_week"),
        iso_weekday("placed_at").cast("int").alias("iso_weekday"), month_start("placed_at").alias("month_start"),
        F.datediff(F.to_date("_first_ship"), d).alias("days_to_ship"))


ORDER_DATE_PARTS_SQL = """
WITH s AS (SELECT order_id, min(shipped_at) AS first_ship FROM order_lines GROUP BY order_id)
SELECT o.order_id, CAST(o.placed_at AS DATE) AS order_date,
       CAST(year(o.placed_at) AS INTEGER) AS order_year, CAST(month(o.placed_at) AS INTEGER) AS order_month,
       CAST(weekofyear(o.placed_at) AS INTEGER) AS iso_week, CAST(isodow(o.placed_at) AS INTEGER) AS iso_weekday,
       CAST(date_trunc('month', o.placed_at) AS DATE) AS month_start,
       CAST(datediff('day', CAST(o.placed_at AS DATE), CAST(s.first_ship AS DATE)) AS INTEGER) AS days_to_ship
FROM shop_orders o LEFT JOIN s USING (order_id)
"""


def top_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the largest totals (ties by order id), numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of ``k`` rows per
    partition, so no full sort or shuffle of the orders happens.
    """
    o = shop_orders(spark, root).where(F.col("total_amount").isNotNull())
    top = o.orderBy(F.col("total_amount").desc(), F.col("order_id").asc()).limit(k).select("order_id", "total_amount")
    w = Window.orderBy(F.col("total_amount").desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).alias("pos"), "order_id", "total_amount")


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, order_id) AS INTEGER) AS pos, order_id, total_amount
FROM shop_orders WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, order_id LIMIT 10
"""


def order_rank_per_shopper(spark: SparkSession, root: str) -> DataFrame:
    """Each account's orders ranked by total: row number, rank, dense rank and quartile."""
    o = (shop_orders(spark, root).where(F.col("shopper_id").isNotNull() & F.col("total_amount").isNotNull())
         .select("order_id", "shopper_id", "total_amount"))
    r = rank_by_value_desc(o, key="shopper_id", value="total_amount", tiebreak="order_id", buckets=4)
    return r.select("order_id", "shopper_id", "total_amount", "row_num", "rnk", "dense_rnk", "quartile")


ORDER_RANK_PER_SHOPPER_SQL = """
SELECT order_id, shopper_id, total_amount,
       CAST(row_number() OVER w AS INTEGER) AS row_num,
       CAST(rank() OVER v AS INTEGER) AS rnk,
       CAST(dense_rank() OVER v AS INTEGER) AS dense_rnk,
       CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM shop_orders
WHERE shopper_id IS NOT NULL AND total_amount IS NOT NULL
WINDOW w AS (PARTITION BY shopper_id ORDER BY total_amount DESC, order_id),
       v AS (PARTITION BY shopper_id ORDER BY total_amount DESC)
"""


def running_spend_per_shopper(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each account's order totals in order of placement (then order id)."""
    o = shop_orders(spark, root).where(F.col("shopper_id").isNotNull()).select(
        "order_id", "shopper_id", "placed_at", "total_amount")
    r = running_total(o, key="shopper_id", time="placed_at", tiebreak="order_id", value="total_amount")
    return r.select("order_id", "shopper_id", "placed_at", F.col("run_sum").alias("running_total"))


RUNNING_SPEND_PER_SHOPPER_SQL = """
SELECT order_id, shopper_id, placed_at,
       CAST(sum(total_amount) OVER (PARTITION BY shopper_id ORDER BY placed_at, order_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM shop_orders WHERE shopper_id IS NOT NULL
"""


def trailing_week_spend(spark: SparkSession, root: str) -> DataFrame:
    """For each order, the account's order count and total over the 7 days ending at it."""
    o = shop_orders(spark, root).where(F.col("shopper_id").isNotNull()).select(
        "order_id", "shopper_id", "placed_at", "total_amount")
    t = trailing_total(o, key="shopper_id", time="placed_at", value="total_amount", span="7 days")
    return t.select("order_id", "shopper_id", F.col("trail_n").alias("week_orders"), F.col("trail_sum").alias("week_total"))


TRAILING_WEEK_SPEND_SQL = """
SELECT a.order_id, a.shopper_id, count(*) AS week_orders, CAST(sum(b.total_amount) AS DECIMAL(22,2)) AS week_total
FROM shop_orders a
JOIN shop_orders b ON a.shopper_id = b.shopper_id
 AND b.placed_at >= a.placed_at - INTERVAL 7 DAY AND b.placed_at <= a.placed_at
WHERE a.shopper_id IS NOT NULL
GROUP BY a.order_id, a.shopper_id
"""


def order_totals_usd(spark: SparkSession, root: str) -> DataFrame:
    """Order totals in US dollars at the latest rate published at or before the order.

    Rates are a small dimension (currencies x business days): they are broadcast as daily
    validity intervals, so the orders are joined map-side without a shuffle.
    """
    o = (orders_normalised(spark, root).where(F.col("total_amount").isNotNull() & F.col("currency").isNotNull())
         .select("order_id", "currency", "placed_at", "total_amount"))
    j = asof_join_broadcast(o, fx_rates(spark, root), left_key="currency", right_key="currency",
                            left_time="placed_at", right_time="rate_at", payload=["usd_per_unit"])
    return j.select("order_id", "currency", "rate_at",
                    (F.col("total_amount").cast("double") * F.col("usd_per_unit")).alias("usd_total"))


_FX_SQL = f"SELECT DISTINCT upper(trim(currency, {_TRIM})) AS currency, rate_at, usd_per_unit FROM fx_rates"

ORDER_TOTALS_USD_SQL = f"""
WITH o AS (SELECT order_id, upper(trim(currency, {_TRIM})) AS currency, placed_at, total_amount
           FROM shop_orders WHERE total_amount IS NOT NULL AND currency IS NOT NULL),
     f AS ({_FX_SQL})
SELECT o.order_id, o.currency, f.rate_at, CAST(o.total_amount AS DOUBLE) * f.usd_per_unit AS usd_total
FROM o ASOF LEFT JOIN f ON o.currency = f.currency AND o.placed_at >= f.rate_at
"""


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Net line revenue in US dollars per product category and month of placement.

    Orders get their rate map-side (broadcast as-of join), lines are joined to them by order
    id, and the lines are then reduced to one row per (product, month) before the join with
    the catalogue, so the best-selling product does not make one join partition hot.

    Each line's amount is a double; the amounts are added as ``decimal(38,18)`` (each at its
    shortest decimal form), so the sum is exact and does not depend on the order in which
    tasks add the lines, and only the total becomes a double.
    """
    o = (orders_normalised(spark, root).where(F.col("currency").isNotNull())
         .select("order_id", "currency", "placed_at"))
    rated = (asof_join_broadcast(o, fx_rates(spark, root), left_key="currency", right_key="currency",
                                 left_time="placed_at", right_time="rate_at", payload=["usd_per_unit"])
             .where(F.col("usd_per_unit").isNotNull())
             .select("order_id", month_start("placed_at").alias("month_start"), "usd_per_unit"))
    lines = _distinct_lines(spark, root)
    net = ((F.col("quantity") * F.col("unit_price")).cast("double")
           * (F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0))) * F.col("usd_per_unit"))
    per_product = (lines.join(rated, "order_id")
                   .groupBy("product_id", "month_start")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_u"),
                        F.sum(net.cast("decimal(38,18)")).alias("_net")))
    products = read_table(spark, root, "products").select("product_id", "category")
    j = per_product.join(products, "product_id", "left")
    return j.groupBy("category", "month_start").agg(
        F.sum("_n").alias("n_lines"), F.sum("_u").cast("long").alias("units"),
        F.sum("_net").cast("double").alias("net_usd"))


# The VARCHAR steps take each double at its shortest decimal form and turn the exact decimal
# total into the nearest double, as the Spark job does.
REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT order_id, upper(trim(currency, {_TRIM})) AS currency, placed_at FROM shop_orders WHERE currency IS NOT NULL),
     f AS ({_FX_SQL}),
     r AS (SELECT o.order_id, o.placed_at, f.usd_per_unit FROM o ASOF JOIN f ON o.currency = f.currency AND o.placed_at >= f.rate_at)
SELECT p.category, CAST(date_trunc('month', r.placed_at) AS DATE) AS month_start,
       count(*) AS n_lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(CAST(sum(CAST(CAST(CAST(l.quantity * l.unit_price AS DOUBLE) * (1 - coalesce(l.discount, 0))
                                    * r.usd_per_unit AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR) AS DOUBLE) AS net_usd
FROM l JOIN r USING (order_id) LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
"""


def shopper_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: order count, first and last order time, distinct events, last event time.

    Orders and events are aggregated per account first (map-side combined, so the crawler
    and the reseller are no hot spots), and only those one-row-per-account results are
    joined to the accounts.
    """
    s = read_table(spark, root, "shoppers").select("shopper_id", lower_email("email").alias("email_norm"))
    o = (shop_orders(spark, root).where(F.col("shopper_id").isNotNull()).groupBy("shopper_id")
         .agg(F.count(F.lit(1)).alias("n_orders"), F.min("placed_at").alias("first_order_at"),
              F.max("placed_at").alias("last_order_at")))
    e = (web_events(spark, root).where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("shopper_id"))
         .agg(F.count_distinct("event_id").alias("n_events"), F.max("event_ts").alias("last_event_ts")))
    j = s.join(o, "shopper_id", "left").join(e, "shopper_id", "left")
    return j.select("shopper_id", "email_norm", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                    "first_order_at", "last_order_at", F.coalesce("n_events", F.lit(0)).alias("n_events"),
                    "last_event_ts")


_EMAIL_NORM_SQL = "lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))"

SHOPPER_ACTIVITY_SUMMARY_SQL = f"""
WITH o AS (SELECT shopper_id, count(*) AS n, min(placed_at) AS f, max(placed_at) AS l FROM shop_orders GROUP BY 1),
     e AS (SELECT user_id, count(DISTINCT event_id) AS n, max(event_ts) AS l FROM web_events GROUP BY 1)
SELECT s.shopper_id, {_EMAIL_NORM_SQL} AS email_norm, coalesce(o.n, 0) AS n_orders,
       o.f AS first_order_at, o.l AS last_order_at, coalesce(e.n, 0) AS n_events, e.l AS last_event_ts
FROM shoppers s LEFT JOIN o ON o.shopper_id = s.shopper_id LEFT JOIN e ON e.user_id = s.shopper_id
"""


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mail addresses held by two or more accounts, with the accounts' ids.

    Counts come first from a map-side combined aggregate; only addresses that are shared
    have their ids collected.
    """
    s = (read_table(spark, root, "shoppers").where(F.col("email").isNotNull())
         .select("shopper_id", lower_email("email").alias("email_norm")))
    shared = s.groupBy("email_norm").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("email_norm")
    return (s.join(shared, "email_norm", "left_semi").groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.sort_array(F.collect_list("shopper_id")).alias("shopper_ids")))


SHARED_EMAILS_SQL = f"""
SELECT {_EMAIL_NORM_SQL} AS email_norm, count(*) AS n_accounts, list_sort(list(shopper_id)) AS shopper_ids
FROM shoppers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def orders_format_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the orders as CSV, JSON and ORC under a new folder of the checkpoint folder and
    read each copy back with the declared schema; one row per format and order."""
    from quarry.session import work_folder
    from quarry.sources.files import format_round_trip
    from quarry.sources.tables import SHOP_ORDERS_SCHEMA

    folder = work_folder(spark, "orders-formats")
    orders = spark.read.schema(SHOP_ORDERS_SCHEMA).parquet(f"{root.rstrip('/')}/shop_orders.parquet")
    return format_round_trip(spark, orders, folder, SHOP_ORDERS_SCHEMA)


ORDERS_FORMAT_ROUNDTRIP_SQL = """
SELECT f.fmt, o.* FROM (VALUES ('csv'), ('json'), ('orc')) AS f(fmt), shop_orders o
"""
