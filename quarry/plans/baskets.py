"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import join_lookup
from quarry.plans.common import order_lines

SLICE = 200     # products of a basket that one task pairs with as many others


def basket_pairs(baskets: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``product_a`` < ``product_b`` for every pair in ``items``, a sorted array of distinct products.

    The pairs of a large basket are dealt as pairs of slices, so an order with thousands of
    products becomes many rows of limited size instead of one task's work.
    """
    slices = F.transform(F.sequence(F.lit(0), F.ceil(F.size("items") / slice_size).cast("int") - 1),
                         lambda i: F.slice("items", i * slice_size + 1, slice_size))
    pair = lambda a, b: F.struct(a.alias("product_a"), b.alias("product_b"))
    within = lambda items: F.flatten(F.transform(items, lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: pair(a, b))))
    across = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: pair(a, b))))
    # With a fixed number, slices stay spread: adaptive execution sees their size, not that of their pairs.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = baskets.filter(F.size("items") > 1).select(slices.alias("slices"))
    inside = cut.select(F.explode("slices").alias("items")).select(F.inline(within(F.col("items"))))
    dealt = (cut.filter(F.size("slices") > 1).select("slices", F.posexplode("slices").alias("i", "left"))
             .select("left", F.explode(F.slice("slices", F.col("i") + 2, F.size("slices"))).alias("right"))
             .repartition(tasks, F.xxhash64("left", "right")))
    return inside.unionByName(dealt.select(F.inline(across)))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products held by the same order: the number of such orders, and ``lift``, how many
    times more there are than if products were bought independently.

    Pairs are counted within each task before they are shuffled by both products, so the
    best-seller's pairs spread over all tasks.
    """
    baskets = (order_lines(spark, root).where(F.col("quantity") > 0).groupBy("order_id")
               .agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    held = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = join_lookup(pairs, held.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_orders").cast("double") * F.lit(baskets.count()) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_orders", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(any_value(nx.n) AS DOUBLE) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""
