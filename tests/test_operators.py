"""Operators on small inputs built here, checked against brute-force Python answers.

The inputs include the awkward rows: null keys and times, ties, exact copies, keys with no
partner, and one key holding most of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.asof import asof_join, asof_join_broadcast
from quarry.operators.intervals import band_join, interval_join
from quarry.operators.windows import neighbour_times, rank_by_value_desc, running_total, trailing_total

T0 = datetime(2025, 1, 1)


def _ts(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def timeline():
    rnd = random.Random(7)
    right = []
    for i in range(400):
        key = 1 if i % 3 else rnd.choice([2, 3, None])  # key 1 is hot
        t = None if i == 5 else _ts(rnd.randrange(0, 4 * 24 * 60))
        right.append((i, key, t, f"p{i}"))
    right.append((1000, 1, right[10][2], "copy-time"))  # tie on time, larger id
    right.append(right[20])  # exact copy
    left = []
    for j in range(150):
        key = rnd.choice([1, 1, 2, 3, 4, None])
        t = None if j == 3 else _ts(rnd.randrange(-60, 5 * 24 * 60))
        left.append((j, key, t))
    left.append((500, 1, right[10][2]))  # exactly on a right time
    return left, right


def _asof_brute(left, right, strict=False):
    out = {}
    for lid, k, t in left:
        best = None
        if k is not None and t is not None:
            for rid, rk, rt, p in right:
                if rk == k and rt is not None and (rt < t if strict else rt <= t):
                    if best is None or (rt, rid) > (best[1], best[0]):
                        best = (rid, rt, p)
        out[lid] = best
    return out


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(spark, timeline, strict):
    left, right = timeline
    l = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    r = spark.createDataFrame(right, "rid long, rk long, rt timestamp_ntz, p string")
    got = asof_join(l, r, left_id="lid", left_key="k", right_key="rk", left_time="t", right_time="rt",
                    right_order=["rid"], payload=["rid", "rt", "p"], strict=strict).collect()
    want = _asof_brute(left, right, strict)
    assert len(got) == len(left)
    for row in got:
        exp = want[row.lid]
        assert (row.rid, row.rt, row.p) == (exp if exp else (None, None, None))


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_keyed_summaries_match_brute_force(spark, timeline, strict):
    """Fixed-width payload with a unique order column: the hash-aggregated form."""
    left, right = timeline
    uniq = [r for n, r in enumerate(right) if r not in right[:n]]  # drop the exact copy
    l = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    r = spark.createDataFrame(uniq, "rid long, rk long, rt timestamp_ntz, p string")
    got = asof_join(l, r, left_id="lid", left_key="k", right_key="rk", left_time="t", right_time="rt",
                    right_order=["rid"], payload=["rid", "rt"], strict=strict, order_is_unique=True).collect()
    want = _asof_brute(left, uniq, strict)
    assert len(got) == len(left)
    for row in got:
        exp = want[row.lid]
        assert (row.rid, row.rt) == ((exp[0], exp[1]) if exp else (None, None))


def test_asof_join_broadcast_matches_brute_force(spark, timeline):
    left, right = timeline
    rates = [(rid, rk, rt, p) for rid, rk, rt, p in right if rk is not None and rt is not None]
    # Keep one row per (key, time), as a rate table has.
    seen, uniq = set(), []
    for r in sorted(rates, key=lambda x: x[0]):
        if (r[1], r[2]) not in seen:
            seen.add((r[1], r[2]))
            uniq.append(r)
    l = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    r = spark.createDataFrame(uniq, "rid long, rk long, rt timestamp_ntz, p string")
    got = asof_join_broadcast(l, r, left_key="k", right_key="rk", left_time="t", right_time="rt",
                              payload=["p"]).collect()
    want = _asof_brute(left, uniq)
    assert len(got) == len(left)
    for row in got:
        exp = want[row.lid]
        assert (row.rt, row.p) == ((exp[1], exp[2]) if exp else (None, None))


def test_interval_join_matches_brute_force(spark, timeline):
    left, right = timeline
    l = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    r = spark.createDataFrame(right[:-1], "rid long, rk long, rt timestamp_ntz, p string")
    got = interval_join(l, r, left_key="k", right_key="rk", left_time="t", right_time="rt",
                        width_micros=3_600_000_000, left_cols=["lid"], right_cols=["rid"]).collect()
    want = sorted((lid, rid) for lid, k, t in left for rid, rk, rt, _ in right[:-1]
                  if k is not None and t is not None and rt is not None and rk == k
                  and t - timedelta(hours=1) <= rt < t)
    assert sorted((g.lid, g.rid) for g in got) == want


@pytest.mark.parametrize("max_rows", [10_000, 2])
def test_band_join_both_plans(spark, max_rows):
    bands = [(1, "a", Decimal("0.00"), Decimal("10.00")), (2, "b", Decimal("10.00"), Decimal("1000.00")),
             (3, "c", Decimal("1000.00"), None), (4, "neg", Decimal("-50.00"), Decimal("-5.00"))]
    amounts = [Decimal(x) for x in ["0.00", "9.99", "10.00", "999.99", "1000.00", "123456.78", "-1.00",
                                    "-5.00", "-50.00", "-60.00"]] + [None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id long, amount decimal(12,2)")
    b = spark.createDataFrame(bands, "band_id int, band_name string, low decimal(12,2), high decimal(12,2)")
    got = {r.id: r.band_id for r in band_join(df, b, amount="amount", low="low", high="high",
                                              max_broadcast_rows=max_rows).collect()}
    want = {}
    for i, a in enumerate(amounts):
        for bid, _, lo, hi in bands:
            if a is not None and a >= lo and (hi is None or a < hi):
                want[i] = bid
    assert got == want


@pytest.fixture(scope="module")
def orders_rows():
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        key = 7 if i % 2 else rnd.choice([8, 9, None])  # key 7 holds half the rows
        t = _ts(rnd.randrange(0, 20) * 60 * 12)  # many ties on time
        amt = None if i % 17 == 0 else Decimal(rnd.choice(["5.00", "10.00", "10.00", "99.99", "0.00", "250.50"]))
        rows.append((i, key, t, amt))
    return rows


def test_rank_matches_spark_windows(spark, orders_rows):
    from pyspark.sql import Window
    df = spark.createDataFrame(orders_rows, "id long, k long, t timestamp_ntz, v decimal(12,2)")
    got = rank_by_value_desc(df, key="k", value="v", tiebreak="id")
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), "id")
    v = Window.partitionBy("k").orderBy(F.col("v").desc())
    ok = df.where(F.col("k").isNotNull() & F.col("v").isNotNull())
    want = ok.select("id", F.row_number().over(w).alias("row_num"), F.rank().over(v).alias("rnk"),
                     F.dense_rank().over(v).alias("dense_rnk"), F.ntile(4).over(w).alias("quartile"))
    g = {r.id: (r.row_num, r.rnk, r.dense_rnk, r.quartile) for r in got.collect()}
    for r in want.collect():
        assert g[r.id] == (r.row_num, r.rnk, r.dense_rnk, r.quartile)
    assert len(g) == len(orders_rows)


@pytest.mark.parametrize("ties", [False, True])
def test_running_total_matches_brute_force(spark, orders_rows, ties):
    df = spark.createDataFrame(orders_rows, "id long, k long, t timestamp_ntz, v decimal(12,2)")
    got = {r.id: (r.run_sum, r.run_n) for r in
           running_total(df, key="k", time="t", tiebreak="id", value="v", include_ties=ties).collect()}
    for i, k, t, _ in orders_rows:
        if k is None:
            assert i not in got
            continue
        before = [x for x in orders_rows if x[1] == k and ((x[2], x[0]) <= (t, i) if not ties else x[2] <= t)]
        vals = [x[3] for x in before if x[3] is not None]
        assert got[i] == (sum(vals) if vals else None, len(before))


def test_trailing_total_matches_brute_force(spark, orders_rows):
    df = spark.createDataFrame(orders_rows, "id long, k long, t timestamp_ntz, v decimal(12,2)")
    got = {r.id: (r.trail_sum, r.trail_n) for r in
           trailing_total(df, key="k", time="t", value="v", span="2 days").collect()}
    for i, k, t, _ in orders_rows:
        if k is None:
            continue
        inside = [x for x in orders_rows if x[1] == k and t - timedelta(days=2) <= x[2] <= t]
        vals = [x[3] for x in inside if x[3] is not None]
        assert got[i] == (sum(vals) if vals else None, len(inside))


def test_neighbour_times_match_lag_lead(spark, orders_rows):
    df = spark.createDataFrame(orders_rows, "id long, k long, t timestamp_ntz, v decimal(12,2)")
    got = {r.id: (r.prev_time, r.next_time) for r in neighbour_times(df, key="k", time="t", tiebreak="id").collect()}
    for k in {r[1] for r in orders_rows if r[1] is not None}:
        seq = sorted((x for x in orders_rows if x[1] == k), key=lambda x: (x[2], x[0]))
        for n, x in enumerate(seq):
            prev = seq[n - 1][2] if n else None
            nxt = seq[n + 1][2] if n + 1 < len(seq) else None
            assert got[x[0]] == (prev, nxt)


def test_bounded_broadcast_only_hints_small_frames(spark):
    from quarry.operators.broadcast import bounded_broadcast, row_count_at_most
    df = spark.range(50)
    assert row_count_at_most(df, 50) and not row_count_at_most(df, 49)
    _, small = bounded_broadcast(df, 100)
    _, big = bounded_broadcast(df, 10)
    assert small and not big


def test_left_join_keeps_null_keys_out_of_the_join(spark):
    from quarry.operators.joins import left_join_nonnull_keys
    left = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, None)], "id long, k long")
    right = spark.createDataFrame([(10, "a"), (12, "c")], "k long, v string")
    got = sorted(tuple(r) for r in left_join_nonnull_keys(left, right, "k").collect())
    assert got == [(1, 10, "a"), (2, None, None), (3, 11, None), (4, None, None)]
