"""Buyer predictions: quality on accounts held out, and no look into the month to predict."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.plans.buyers import account_features, area_under_roc, next_month_buyers, score_buyers
from quarry.plans.common import shop_orders


def test_ranks_held_out_accounts_as_well_as_their_orders_do(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = next_month_buyers(spark, folder)
    held_out = scored.where("shopper_id % 5 = 0")
    n = shop_orders(spark, folder).where("placed_at < '2025-03-01'").groupBy("shopper_id").count()
    by_orders = area_under_roc(held_out.join(n, "shopper_id", "left").fillna(0, ["count"]), "count")
    assert held_out.count() >= 500
    assert area_under_roc(held_out) > by_orders - 0.02
    assert scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0


def _tables(spark, folder: str, march: list) -> str:
    rng, day = random.Random(1), datetime(2025, 1, 1)
    shoppers = [(i, day - timedelta(days=i)) for i in range(120)] + [(500, datetime(2025, 3, 1))]
    orders = [(rng.randrange(60), day + timedelta(days=rng.randrange(59))) for _ in range(300)]
    orders += [(i, datetime(2025, 3, 1)) for i in range(0, 60, 2) if i % 5] + [(71, datetime(2025, 4, 1)), (None, day)]
    events = [(rng.randrange(120), " View", day + timedelta(days=rng.randrange(59))) for _ in range(900)] + [(None, "view", day)]
    spark.createDataFrame(shoppers, "shopper_id long, signup_at timestamp_ntz").coalesce(1).write.parquet(f"{folder}/shoppers.parquet")
    spark.createDataFrame(orders + march, "shopper_id long, placed_at timestamp_ntz").coalesce(1).write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame([(i, "purchase", t) for i, t in march] + events, "user_id long, event_type string, event_ts timestamp_ntz").coalesce(1).write.parquet(
        f"{folder}/web_events.parquet")
    return folder


def test_the_month_to_predict_changes_no_probability(spark, tmp_path):
    march = [(i, datetime(2025, 3, 1 + i % 30)) for i in range(0, 120, 5)]              # accounts held out
    results = [{r.shopper_id: r for r in next_month_buyers(spark, _tables(spark, f"{tmp_path}/{n}", extra)).collect()}
               for n, extra in enumerate(([], march))]
    assert results[0].keys() == results[1].keys() == set(range(120))
    assert all(abs(results[0][i].probability - results[1][i].probability) < 1e-9 for i in range(120))
    assert [results[1][i].label for i in (0, 2, 3, 71)] == [1, 1, 0, 0]


def test_one_label_only(spark, tmp_path):
    accounts = account_features(spark, _tables(spark, str(tmp_path), []))
    for label in (0, 1):
        scored = score_buyers(accounts.withColumn("label", F.when(F.col("shopper_id") % 5 == 0, 1 - label).otherwise(label)))
        assert {r.probability for r in scored.select("probability").distinct().collect()} == {float(label)}
