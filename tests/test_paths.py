"""Paths against a plain walk through each account's events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quarry.plans.paths import STEPS, event_path_matches


def expected(events: set) -> list[tuple]:
    paths, last = [], {}
    for user, ts, event_id, kind in sorted((e for e in events if e[0] is not None), key=lambda e: e[:3]):
        before, path = last.get(user, (None, None))
        if before is None or ts - before >= timedelta(minutes=30):
            path = None
        kind = kind.strip(" \t").lower() if kind else None
        if path is None and kind == "search":
            path = [user, event_id]
            paths.append(path)
        elif path is not None and kind == STEPS[len(path) - 1]:
            path.append(event_id)
            if len(path) == 5:
                path = None
        last[user] = (ts, path)
    return sorted(tuple(p + [None] * (5 - len(p))) for p in paths)


def test_paths_equal_a_plain_walk(spark, tmp_path):
    rng, start = random.Random(8), datetime(2025, 1, 1)
    kinds = ["search", " View", "add_to_cart\t", "PURCHASE", "click", None]
    events, ids = set(), iter(rng.sample(range(10 ** 6), 9000))
    for user, n, pause in [(1, 3000, 3), (2, 500, 40), (None, 50, 5), *((u, rng.randint(1, 60), rng.choice([5, 20, 60])) for u in range(3, 90))]:
        ts = start
        for _ in range(n):
            ts += timedelta(minutes=rng.choice([0, 0, 1, rng.randint(0, pause), pause if user != 1 else 1]))      # ties; account 1 never pauses
            events.add((user, ts, next(ids), rng.choices(kinds, [2, 2, 2, 2, 1, 1])[0]))
    events |= {(999, start, 10 ** 7, "search"), (999, start + timedelta(minutes=30), 10 ** 7 + 1, "view")}
    rows = list(events) + rng.sample(sorted(events, key=repr), 400)                         # replays, in any order
    rng.shuffle(rows)
    spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz, event_id long, event_type string").write.parquet(f"{tmp_path}/web_events.parquet")
    result = event_path_matches(spark, str(tmp_path))
    assert result.columns == ["user_id", "search_id", "view_id", "cart_id", "purchase_id"]
    assert sorted(map(tuple, result.collect()), key=lambda p: p[:2]) == expected(events)


def test_paths_of_the_event_log(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    log = spark.read.parquet(f"{folder}/web_events.parquet").select("user_id", "event_ts", "event_id", "event_type").collect()
    assert sorted(map(tuple, event_path_matches(spark, folder).collect()), key=lambda p: p[:2]) == expected(set(map(tuple, log)))
