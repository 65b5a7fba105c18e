"""The sales fact table: checked order lines in US dollars, with faulty lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import upper_code
from quarry.operators.asof import asof_join_broadcast
from quarry.operators.dedup import distinct_rows
from quarry.operators.joins import join_lookup
from quarry.plans.common import fx_rates, order_lines, orders_normalised
from quarry.session import work_folder
from quarry.sources.published import publish_tables, read_published
from quarry.sources.tables import read_table

FACTS_SCHEMA = ("order_id long, line_no int, product_id long, shopper_id long, order_date date, country string, "
                "category string, quantity int, net_usd double")
FAULTY_SCHEMA = ("order_id long, line_no int, product_id long, quantity int, unit_price decimal(10,2), discount double, "
                 "shipped_at timestamp_ntz, reason string")


def checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order line with the columns of both tables and ``reason``, null if it is right.

    Reasons, the first that holds: ``unknown_order`` (no such order), ``conflict`` (lines that
    differ share an order and line number; all of them are faulty), ``no_rate`` (no exchange rate
    for the order's currency up to its time).  Lines are shuffled once, by order.  Countries are
    added to the orders and categories to the lines without gathering the rows of a reseller or a
    best-seller.
    """
    orders = asof_join_broadcast(
        orders_normalised(spark, root).select("order_id", "shopper_id", "placed_at", "currency"), fx_rates(spark, root),
        left_key="currency", right_key="currency", left_time="placed_at", right_time="rate_at", payload=["usd_per_unit"])
    orders = join_lookup(orders.select("order_id", "shopper_id", F.to_date("placed_at").alias("order_date"), "usd_per_unit"),
                         read_table(spark, root, "shoppers").select("shopper_id", upper_code("country").alias("country")), "shopper_id")
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id", "line_no"))
    lines = (distinct_rows(order_lines(spark, root).repartition("order_id")).withColumn("versions", versions)
             .join(orders.withColumn("known", F.lit(True)), "order_id", "left"))
    reason = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("versions") > 1, "conflict")
              .when(F.col("usd_per_unit").isNull(), "no_rate"))
    net = ((F.col("quantity") * F.col("unit_price")).cast("double") * (F.lit(1.0) - F.coalesce("discount", F.lit(0.0))) * F.col("usd_per_unit"))
    lines = lines.withColumns({"reason": reason, "net_usd": net}).drop("known", "versions", "usd_per_unit")
    return join_lookup(lines, read_table(spark, root, "products").select("product_id", "category"), "product_id")


def build_sales_facts(spark: SparkSession, root: str, folder: str) -> None:
    """Publish the tables ``facts`` and ``faulty`` under ``folder``, together and in one write."""
    table = F.when(F.col("reason").isNull(), "facts").otherwise("faulty")
    publish_tables(checked_lines(spark, root).withColumn("table", table), folder, "table")


def read_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_published(spark, folder, "facts", FACTS_SCHEMA)


def read_faulty_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_published(spark, folder, "faulty", FAULTY_SCHEMA)


def load_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build both tables in a new folder and return the fact table."""
    folder = work_folder(spark, "sales-facts")
    build_sales_facts(spark, root, folder)
    return read_sales_facts(spark, folder)


_TRIM = "' ' || chr(9)"

LOAD_SALES_FACTS_SQL = f"""
WITH l AS (SELECT *, count(*) OVER (PARTITION BY order_id, line_no) AS versions FROM (SELECT DISTINCT * FROM order_lines)),
     o AS (SELECT order_id, shopper_id, placed_at, upper(trim(currency, {_TRIM})) AS currency FROM shop_orders),
     f AS (SELECT DISTINCT upper(trim(currency, {_TRIM})) AS currency, rate_at, usd_per_unit FROM fx_rates),
     r AS (SELECT o.*, f.usd_per_unit FROM o ASOF JOIN f ON o.currency = f.currency AND o.placed_at >= f.rate_at)
SELECT l.order_id, l.line_no, l.product_id, r.shopper_id, CAST(r.placed_at AS DATE) AS order_date,
       upper(trim(s.country, {_TRIM})) AS country, p.category, l.quantity,
       CAST(l.quantity * l.unit_price AS DOUBLE) * (1 - coalesce(l.discount, 0)) * r.usd_per_unit AS net_usd
FROM l JOIN r USING (order_id) LEFT JOIN shoppers s ON s.shopper_id = r.shopper_id LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.versions = 1
"""
