"""Data-quality reports over the order lines: corrected re-sends and lines of unknown orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import distinct_rows
from quarry.plans.common import order_lines, shop_orders


def line_resends(spark: SparkSession, root: str) -> DataFrame:
    """Order lines delivered in more than one version (same order and line number, other
    values): how many versions and the range of quantities they claim.

    Exact copies count once.  The aggregate groups on (order, line), which no single key
    dominates, and is combined map-side.
    """
    lines = distinct_rows(order_lines(spark, root))
    return (lines.groupBy("order_id", "line_no")
            .agg(F.count(F.lit(1)).alias("n_versions"), F.min("quantity").alias("min_quantity"),
                 F.max("quantity").alias("max_quantity"))
            .where(F.col("n_versions") > 1))


LINE_RESENDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, line_no, count(*) AS n_versions, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM l GROUP BY order_id, line_no HAVING count(*) > 1
"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines that name an order missing from the orders table (anti join)."""
    orders = shop_orders(spark, root).select("order_id")
    return distinct_rows(order_lines(spark, root)).join(orders, "order_id", "left_anti")


ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""
