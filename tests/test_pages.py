"""Page importance against a dense solution of its equations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np

from pyspark.sql import functions as F

from quarry.plans.pages import STEPS, page_importance, rank_pages


def expected(events: set) -> dict[str, float]:
    rows = sorted(((u, ts, i, url.split("?")[0].split("#")[0]) for i, u, ts, url in events if u is not None and url is not None))
    pages = sorted({r[3] for r in rows})
    at, n = {p: k for k, p in enumerate(pages)}, len(pages)
    moves = Counter((a[3], b[3]) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and b[1] - a[1] < timedelta(minutes=30) and a[3] != b[3])
    m = np.zeros((n, n))
    for (a, b), count in moves.items():
        m[at[b], at[a]] = count
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def check(rows, want: dict) -> None:
    got = {r.page: r.importance for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    assert sum(abs(got[p] - want[p]) for p in want) < 2e-7


def test_importance_solves_its_equations(spark, tmp_path):
    rng = random.Random(6)
    events = {(i, rng.choice([1, 1, 2, 3, None]), datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(20000)),
               rng.choice([None, "/", "/a?x=1", "/a#b?c", "/b?y=#2", "/c\n", "/end", f"/p{rng.randrange(40)}"])) for i in range(4000)}
    events |= {(9000, 7, datetime(2025, 1, 1), "/alone"), (9001, 8, datetime(2025, 1, 1), "/from"), (9002, 8, datetime(2025, 1, 1), "/dead end")}
    rows = list(events) + rng.sample(sorted(events, key=repr), 300)
    spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp_ntz, page_url string").write.parquet(f"{tmp_path}/web_events.parquet")
    check(page_importance(spark, str(tmp_path)).collect(), expected(events))


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "event_id long, user_id long, event_ts timestamp_ntz, page_url string").write.parquet(f"{tmp_path}/web_events.parquet")
    assert page_importance(spark, str(tmp_path)).collect() == []


def test_only_sums_per_page_move(spark, monkeypatch):
    pages = spark.range(300).select(F.col("id").cast("string").alias("page"))
    moves = spark.range(3000).select((F.col("id") % 299).cast("string").alias("page"), (F.col("id") % 7).cast("string").alias("next_page"), F.lit(1).alias("n"))
    plans, kind = [], type(pages)
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    assert rank_pages(pages, moves).count() == 300
    steps = plans[2:]           # after the links and the pages
    assert steps and all("Broadcast" not in p and p.count("Exchange hashpartitioning") == STEPS for p in steps)
