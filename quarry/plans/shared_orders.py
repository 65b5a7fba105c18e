"""Revenue over the shared order tables (line items, orders, customers, nations, regions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def revenue_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Line count and discounted revenue per customer region and order year.

    Prices and discounts carry at most two decimals, so the revenue is summed exactly (in
    fixed point) before it becomes a double.  The line items, the largest table,
    are first reduced to one row per order with a map-side combined aggregate; only those
    rows are shuffled into the join with the orders.  Nations and regions are tiny and are
    broadcast by the planner.
    """
    li = read_table(spark, root, "lineitem")
    # Exact fixed point: cents times (100 - discount percent) is the revenue in units of
    # 1/10,000, a long, so the per-order sums stay in fast long arithmetic.
    cents = F.round(F.col("l_extendedprice") * 100).cast("long")
    pct = F.round(F.col("l_discount") * 100).cast("long")
    per_order = li.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sum(cents * (F.lit(100) - pct)).alias("_rev4"))
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    customer = read_table(spark, root, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, root, "region").select("r_regionkey", "r_name")
    joined = (per_order.join(orders, per_order.l_orderkey == orders.o_orderkey)
              .join(customer, F.col("o_custkey") == customer.c_custkey)
              .join(nation, F.col("c_nationkey") == nation.n_nationkey)
              .join(region, F.col("n_regionkey") == region.r_regionkey))
    return (joined.groupBy(F.col("r_name").alias("region"), "order_year")
            .agg(F.sum("_n").alias("n_lines"),
                 (F.sum(F.col("_rev4").cast("decimal(38,0)")) / F.lit(10_000)).cast("double").alias("revenue")))


REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name AS region, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders   ON l_orderkey  = o_orderkey
JOIN customer ON o_custkey   = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""
