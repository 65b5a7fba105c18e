"""Results do not depend on how the input is partitioned.

The same input is read as one partition, as many small ones, and hash-partitioned by the
key; every operator gives the same rows each time.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.asof import asof_join
from quarry.operators.windows import neighbour_times, rank_by_value_desc, running_total, trailing_total
from tests.conftest import normalise


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")
            .select("order_id", "shopper_id", "placed_at", "total_amount").cache())


def _layouts(df):
    return [df.coalesce(1), df.repartition(13), df.repartition(5, "shopper_id")]


OPS = {
    "rank": lambda o: rank_by_value_desc(o, key="shopper_id", value="total_amount", tiebreak="order_id"),
    "running": lambda o: running_total(o, key="shopper_id", time="placed_at", tiebreak="order_id", value="total_amount"),
    "trailing": lambda o: trailing_total(o, key="shopper_id", time="placed_at", value="total_amount", span="7 days"),
    "neighbours": lambda o: neighbour_times(o, key="shopper_id", time="placed_at", tiebreak="order_id"),
    "asof_self": lambda o: asof_join(o, o.select(F.col("shopper_id").alias("k"), F.col("placed_at").alias("t"),
                                                 F.col("order_id").alias("prev_id")),
                                     left_id="order_id", left_key="shopper_id", right_key="k", left_time="placed_at",
                                     right_time="t", right_order=["prev_id"], payload=["prev_id"], strict=True),
}


@pytest.mark.parametrize("op", sorted(OPS))
def test_operator_is_partitioning_invariant(orders, op):
    results = [normalise(OPS[op](layout).collect()) for layout in _layouts(orders)]
    assert results[0] and results[0] == results[1] == results[2]
