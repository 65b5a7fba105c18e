"""Sales facts, baskets, segments, experiments and campaigns on small hand-made tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import query_parameter
from quarry.operators.joins import join_lookup
from quarry.operators.ranges import equal_share_bounds
from quarry.plans.baskets import basket_pairs, products_bought_together
from quarry.plans.experiments import experiment_results
from quarry.plans.facts import build_sales_facts, read_faulty_lines, read_sales_facts
from quarry.sources.published import publish_tables, read_published

DAY = datetime(2025, 1, 10)
LINES = "order_id long, line_no int, product_id long, quantity int, unit_price decimal(10,2), discount double, shipped_at timestamp_ntz"


def _save(spark, folder, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _sales_tables(spark, folder) -> list:
    line = lambda order, no, quantity=1, product=1: (order, no, product, quantity, Decimal("2.00"), None, None)
    lines = [line(1, 1), line(1, 1), line(1, 2, -3), line(1, 3, 1), line(1, 3, 2), line(1, 3, 2), line(2, 1), line(3, 1), line(9, 1), line(9, 1, 5), line(4, 1, 1, 7)]
    _save(spark, folder, "order_lines", lines, LINES)
    _save(spark, folder, "shop_orders", [(1, 5, DAY, " eur"), (2, None, DAY, "XXX"), (3, 5, datetime(2024, 1, 1), "EUR"), (4, 6, DAY, "EUR")],
          "order_id long, shopper_id long, placed_at timestamp_ntz, currency string")
    spark.read.parquet(f"{folder}/shop_orders.parquet").withColumns({"status": F.lit("paid"), "total_amount": F.lit(1)}).write.parquet(f"{folder}/more/shop_orders.parquet")
    _save(spark, folder, "shoppers", [(5, " de")], "shopper_id long, country string")
    _save(spark, folder, "products", [(1, "toys")], "product_id long, category string")
    _save(spark, folder, "fx_rates", [("EUR", datetime(2025, 1, 1), 3.0), ("EUR", DAY, 2.0), ("EUR", datetime(2025, 1, 11), 9.0)],
          "currency string, rate_at timestamp_ntz, usd_per_unit double")
    return lines


@pytest.fixture
def sales(spark, tmp_path):
    lines = _sales_tables(spark, f"{tmp_path}/in")
    for name in ("order_lines", "shoppers", "products", "fx_rates"):
        spark.read.parquet(f"{tmp_path}/in/{name}.parquet").write.parquet(f"{tmp_path}/in/more/{name}.parquet")
    return f"{tmp_path}/in/more", f"{tmp_path}/out", lines


def test_each_line_is_in_one_table_after_a_rerun(spark, sales):
    tables, out, lines = sales
    for _ in range(2):
        build_sales_facts(spark, tables, out)
        facts = sorted(tuple(r) for r in read_sales_facts(spark, out).collect())
        assert facts == [(1, 1, 1, 5, date(2025, 1, 10), "DE", "toys", 1, 4.0), (1, 2, 1, 5, date(2025, 1, 10), "DE", "toys", -3, -12.0),
                         (4, 1, 7, 6, date(2025, 1, 10), None, None, 1, 4.0)]
        faulty = Counter((r.order_id, r.reason) for r in read_faulty_lines(spark, out).collect())
        assert faulty == {(1, "conflict"): 2, (2, "no_rate"): 1, (3, "no_rate"): 1, (9, "unknown_order"): 2}
        assert len(facts) + faulty.total() == len(set(lines))


def test_a_stopped_run_publishes_nothing(spark, tmp_path):
    schema, folder = "n long", f"{tmp_path}/tables"
    both = spark.range(4).select(F.col("id").alias("n"), F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("kind"))
    with pytest.raises(ValueError):
        read_published(spark, folder, "even", schema)
    publish_tables(both, folder, "kind")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(both.withColumn("n", F.when(F.col("n") < 3, 100).otherwise(F.raise_error(F.lit("stopped")))), folder, "kind")
    assert sorted(r.n for r in read_published(spark, folder, "even", schema).collect()) == [0, 2]
    publish_tables(both.filter("n = 1"), folder, "kind")
    assert [read_published(spark, folder, t, schema).count() for t in ("even", "odd")] == [0, 1]


def test_large_baskets_give_every_pair_once(spark):
    baskets = [sorted(random.Random(n).sample(range(10 ** 6), n)) for n in (0, 1, 2, 3, 7, 8, 50)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<long>")
    got = Counter(tuple(r) for r in basket_pairs(df, slice_size=4).collect())
    assert got == Counter(p for b in baskets for p in combinations(b, 2))


def test_a_basket_of_thousands_is_dealt_to_many_tasks(spark):
    basket = spark.range(3000).agg(F.sort_array(F.collect_list("id")).alias("items"))
    parts = basket_pairs(basket).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 3000 * 2999 // 2
    assert max(r["count"] for r in parts) < 0.4 * 3000 * 2999 // 2


def test_lift(spark, tmp_path):
    rows = [(1, 1, 10, 1), (1, 1, 10, 1), (1, 2, 20, 1), (2, 1, 10, 2), (2, 2, 20, 1), (2, 3, 20, 1), (3, 1, 30, 1), (4, 1, 10, 1), (4, 2, 30, -1), (5, 1, 20, 0)]
    _save(spark, tmp_path, "order_lines", rows, "order_id long, line_no int, product_id long, quantity int")
    assert [tuple(r) for r in products_bought_together(spark, str(tmp_path)).collect()] == [(10, 20, 2, 2 * 4 / (3 * 2))]


@pytest.mark.parametrize("limit", [100, 3])
def test_lookup_keeps_every_row_of_a_hot_key(spark, limit):
    left = spark.range(1000).select("id", F.when(F.col("id") < 900, 1).when(F.col("id") < 990, F.col("id") % 7).alias("k"))
    right = spark.createDataFrame([(i, f"name {i}") for i in range(5)], "k long, name string")
    got = {(r.id, r.k): r.name for r in join_lookup(left, right, "k", max_broadcast_rows=limit).collect()}
    assert len(got) == 1000
    assert all(name == (f"name {k}" if k is not None and k < 5 else None) for (_, k), name in got.items())


def test_equal_share_bounds(spark):
    rng = random.Random(5)
    values = {"many": [rng.randint(0, 10 ** 6) for _ in range(997)], "ties": [rng.choice([1, 1, 1, 2, 9]) for _ in range(300)], "one": [4]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long").repartition(7)
    want = {}
    for g, vs in values.items():
        for v in vs:
            part = 5 * sum(x < v for x in vs) // len(vs)
            want[g, part] = min(v, want.get((g, part), v))
    assert {(r.g, r.part): r.low for r in equal_share_bounds(df, "g", "v", 5).collect()} == want
    assert equal_share_bounds(df.limit(0), "g", "v", 5).count() == 0


def test_experiments(spark, tmp_path):
    at = lambda minute: datetime(2025, 1, 1, 0, minute)
    ab = lambda variant, exp="e": f'{{"ab": {{"exp": "{exp}", "variant": {variant}}}, "n": 1}}'
    rows = [(1, "view", at(5), ab('"A"')), (1, "view", at(1), ab('"A"')), (1, " Purchase", at(1), None),       # at the moment of exposure
            (2, "view", at(5), ab('"A"')), (2, "purchase", at(4), None),                                       # too early
            (3, "purchase", at(2), ab('"B"')), (4, "view", at(1), ab('"B"')), (5, "view", at(1), ab('"B"')), (5, "purchase", at(9), "{}"),
            (6, "view", at(1), ab('"A"')), (6, "view", at(2), ab('"B"')),                                      # in both variants
            (7, "view", at(1), ab("5")), (7, "view", at(1), ab("null")), (7, "view", at(1), ab('"A"')[:-1]), (7, "view", at(1), ab('"A"') + " x"),
            (7, "view", at(1), '{"ab": "A"}'), (7, "view", at(1), '["ab"]'), (None, "view", at(1), ab('"A"')),
            (8, "view", at(1), ab('"A"', "alone")), (9, "view", at(1), ab('"A"', "none")), (9, "view", at(1), ab('"A"', "none")), (10, "view", at(1), ab('"B"', "none"))]
    _save(spark, tmp_path, "web_events", rows, "user_id long, event_type string, event_ts timestamp_ntz, props string")
    got = {(r.experiment, r.variant): tuple(r)[2:] for r in experiment_results(spark, str(tmp_path)).collect()}
    z = (1 / 2 - 2 / 3) / math.sqrt(3 / 5 * 2 / 5 * (1 / 2 + 1 / 3))
    assert got == {("e", "A"): (2, 1, 0.5, pytest.approx(z)), ("e", "B"): (3, 2, pytest.approx(2 / 3), pytest.approx(-z)),
                   ("alone", "A"): (1, 0, 0.0, None), ("none", "A"): (1, 0, 0.0, None), ("none", "B"): (1, 0, 0.0, None)}


def test_query_parameter(spark):
    urls = {"/p?c=a": "a", "/p?x=1&c=&c=%41b&c=z": "%41b", "/p?xc=1": None, "/p?c=#c=2": None, "/c=1": None, "/p#?c=1": None, "?c=a=b": "a=b", None: None, "/p?a?c=1": None}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r.u: r.c for r in df.select("u", query_parameter("u", "c").alias("c")).collect()} == urls
