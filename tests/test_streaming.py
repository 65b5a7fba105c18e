"""Streaming jobs over small hand-made event files, stopped and restarted mid-stream.

The final results after the restart must equal brute-force answers over all events: nothing
lost, nothing repeated.  The events include replays (in the same file and across files), an
event four days late, one file delivered with a receive time five days old, ties on time, null accounts, a null type, and a session that crosses
midnight with its two events delivered in different files.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.streaming import jobs
from quarry.streaming.sessions import session_updater

T0 = datetime(2025, 2, 1)


def _event(i, minutes, arrive, user, etype="view", props='{"a": 1}'):
    return {"event_id": i, "event_ts": T0 + timedelta(minutes=minutes), "ingest_ts": T0 + timedelta(minutes=arrive),
            "user_id": user, "event_type": etype, "value": 1.0, "page_url": "/p", "props": props, "device": "web"}


# Three delivery files in arrival order; replays are exact copies of an earlier row.
FILES = [
    [_event(1, 0, 1, 10), _event(2, 10, 11, 10, " Click\t"), _event(3, 10, 11, 11), _event(3, 10, 11, 11),
     _event(4, 50, 51, None), _event(5, 55, 56, 10, None), _event(13, -10, 57, 12)],
    [_event(6, 70, 71, 10), _event(7, 20, 72, 10, "purchase"), _event(8, 100, 101, 11, "view", '{"a": 1'),
     _event(9, 100, 101, 11), _event(14, 10, 102, 12)],
    [_event(9, 100, 101, 11), _event(10, 30 - 4 * 24 * 60, 130, 10), _event(11, 125, 131, 10, "VIEW"),
     _event(12, 125, 131, 10), _event(15, 40, 132 - 5 * 24 * 60, 11), _event(1, 0, 1, 10)],
]
ALL = {e["event_id"]: e for f in FILES for e in f}


def _schema():
    return pa.schema([("event_id", pa.int64()), ("event_ts", pa.timestamp("us")), ("ingest_ts", pa.timestamp("us")),
                      ("user_id", pa.int64()), ("event_type", pa.string()), ("value", pa.float64()),
                      ("page_url", pa.string()), ("props", pa.string()), ("device", pa.string())])


def _land(landing: str, upto: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for n, rows in enumerate(FILES[:upto]):
        path = f"{landing}/part-{n:05d}.parquet"
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pylist(rows, schema=_schema()), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def _run_twice(tmp_path, start):
    """Run a job over two files, stop, deliver the third file and run it again."""
    landing, out, ck = f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/ck"
    _land(landing, 2)
    jobs.await_all(start(landing, out, ck))
    _land(landing, 3)
    jobs.await_all(start(landing, out, ck))
    return out


def test_dedup_restart(spark, tmp_path):
    out = _run_twice(tmp_path, lambda l, o, c: jobs.start_dedup(spark, l, o, c, max_files_per_trigger=1))
    rows = jobs.read_dedup(spark, out).collect()
    assert sorted(r.event_id for r in rows) == sorted(ALL)


def test_user_running_count_restart(spark, tmp_path):
    out = _run_twice(tmp_path, lambda l, o, c: jobs.start_user_running_count(spark, l, o, c, max_files_per_trigger=1))
    got = {r.user_id: (r.n_events, r.last_event_ts) for r in jobs.read_user_running_count(spark, out).collect()}
    want = {}
    for e in ALL.values():
        if e["user_id"] is not None:
            n, last = want.get(e["user_id"], (0, e["event_ts"]))
            want[e["user_id"]] = (n + 1, max(last, e["event_ts"]))
    assert got == want


def test_tumbling_counts_restart(spark, tmp_path):
    out = _run_twice(tmp_path, lambda l, o, c: jobs.start_window_counts(spark, l, o, c, with_users=True,
                                                                        max_files_per_trigger=1))
    got = {(r.window_start, r.event_type): (r.n_events, r.n_users)
           for r in jobs.read_window_counts(spark, out, with_users=True).collect()}
    want = {}
    for e in ALL.values():
        t = e["event_type"].strip(" \t").lower() if e["event_type"] is not None else None
        key = (e["event_ts"].replace(minute=0, second=0, microsecond=0), t)
        n, users = want.get(key, (0, set()))
        want[key] = (n + 1, users | ({e["user_id"]} if e["user_id"] is not None else set()))
    assert got == {k: (n, len(u)) for k, (n, u) in want.items()}


def test_sessions_restart(spark, tmp_path):
    out = _run_twice(tmp_path, lambda l, o, c: jobs.start_sessions(spark, l, o, c, max_files_per_trigger=1))
    got = sorted((r.user_id, r.session_start, r.session_end, r.n_events) for r in jobs.read_sessions(spark, out).collect())
    want = []
    for user in {e["user_id"] for e in ALL.values() if e["user_id"] is not None}:
        ts = sorted(e["event_ts"] for e in ALL.values() if e["user_id"] == user)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= timedelta(minutes=30):
                want.append((user, start, last + timedelta(minutes=30), n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((user, start, last + timedelta(minutes=30), n))
    assert got == sorted(want)


def test_ingest_restart_splits_clean_and_quarantine(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    clean, quarantine, ck = f"{tmp_path}/clean", f"{tmp_path}/quarantine", f"{tmp_path}/ck"
    for upto in (2, 3):
        _land(landing, upto)
        jobs.await_all(jobs.start_ingest(spark, landing, clean, quarantine, ck, max_files_per_trigger=1))
    good = {r.event_id: r.event_type for r in jobs.read_ingest_clean(spark, clean).collect()}
    bad = {r.event_id: r.reason for r in jobs.read_ingest_quarantine(spark, quarantine).collect()}
    assert bad == {5: "bad_type", 8: "bad_props"}
    assert set(good) | set(bad) == set(ALL) and not set(good) & set(bad)
    assert good[2] == "click" and good[11] == "view"


@pytest.mark.parametrize("slide", ["15 minutes"])
def test_sliding_counts_put_each_event_in_four_windows(spark, tmp_path, slide):
    out = _run_twice(tmp_path, lambda l, o, c: jobs.start_window_counts(spark, l, o, c, slide=slide,
                                                                        max_files_per_trigger=1))
    rows = jobs.read_window_counts(spark, out).collect()
    assert sum(r.n_events for r in rows) == 4 * len(ALL)
    assert all(r.window_end - r.window_start == timedelta(hours=1) for r in rows)


def _stop_midway_then_finish(spark, tmp_path, start):
    """Run continuously, stop as soon as one batch has finished (possibly inside the next
    one), then finish the input with a fresh run on the same checkpoint."""
    import time

    landing, out, ck = f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/ck"
    _land(landing, 3)
    q = start(landing, out, ck, {"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0):
        time.sleep(0.2)
    q.stop()
    jobs.await_all(start(landing, out, ck, None))
    return out


def test_user_running_count_survives_a_stop_midway(spark, tmp_path):
    out = _stop_midway_then_finish(spark, tmp_path, lambda l, o, c, trig: jobs.start_user_running_count(
        spark, l, o, c, max_files_per_trigger=1, trigger=trig))
    got = {r.user_id: r.n_events for r in jobs.read_user_running_count(spark, out).collect()}
    want = {}
    for e in ALL.values():
        if e["user_id"] is not None:
            want[e["user_id"]] = want.get(e["user_id"], 0) + 1
    assert got == want


def test_dedup_survives_a_stop_midway(spark, tmp_path):
    out = _stop_midway_then_finish(spark, tmp_path, lambda l, o, c, trig: jobs.start_dedup(
        spark, l, o, c, max_files_per_trigger=1, trigger=trig))
    ids = [r.event_id for r in jobs.read_dedup(spark, out).collect()]
    assert sorted(ids) == sorted(ALL)


def test_purchases_find_their_orders_however_late(spark, tmp_path):
    """Orders and purchases of different deliveries meet, before and after a restart."""
    at = lambda seconds: T0 + timedelta(seconds=seconds)
    buy = lambda i, seconds, user=1: {**_event(i, 0, 0, user, " Purchase\t"), "event_ts": at(seconds)}
    order = lambda i, seconds, user=1: {"order_id": i, "shopper_id": user, "placed_at": at(seconds)}
    events = [[buy(1, 10), buy(1, 10), buy(2, 100), buy(3, 59, 2), buy(4, 0, None), _event(5, 0, 0, 1)],
              [buy(6, 500), buy(1, 10), buy(7, 1000, 3)], [buy(8, -90), buy(9, 3000, 4), buy(2, 100)]]
    orders = [[order(11, 5000), order(12, 119, 2), order(13, 60.5, None)],                  # exactly a minute after
              [order(14, 70), order(15, 100), order(16, 100), order(17, 1060.000001, 3)],   # two at once; a moment too late
              [order(18, 20), order(19, 499), order(20, -30), order(21, 3000, 4)]]          # an earlier order for a purchase answered before
    read = lambda: {r.event_id: (r.order_id, r.placed_at) for r in jobs.read_purchase_orders(spark, f"{tmp_path}/out").collect()}
    schema = pa.schema([("order_id", pa.int64()), ("shopper_id", pa.int64()), ("placed_at", pa.timestamp("us"))])
    seen = []
    for upto in (1, 2, 3):
        for name, files, kind in (("events", events, _schema()), ("orders", orders, schema)):
            os.makedirs(f"{tmp_path}/{name}", exist_ok=True)
            pq.write_table(pa.Table.from_pylist(files[upto - 1], schema=kind), f"{tmp_path}/{name}/part-{upto}.parquet")
        jobs.await_all(jobs.start_purchase_orders(spark, f"{tmp_path}/events", f"{tmp_path}/orders", f"{tmp_path}/out", f"{tmp_path}/ck"))
        seen.append(read())
    assert seen[0] == {1: (None, None), 2: (None, None), 3: (12, at(119))}
    assert seen[1] == {1: (14, at(70)), 2: (15, at(100)), 3: (12, at(119)), 6: (None, None), 7: (None, None)}
    assert seen[2] == {1: (18, at(20)), 2: (15, at(100)), 3: (12, at(119)), 6: (None, None), 7: (None, None), 8: (20, at(-30)), 9: (21, at(3000))}


def test_one_call_keeps_the_sessions_of_many_accounts():
    """Each account's pieces of a day merge by themselves; a piece that a merge swallows is taken back."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    day, state, update = T0.date(), State(), session_updater(30 * 60 * 1_000_000)
    at = lambda *rows: pd.DataFrame([(user, T0 + timedelta(minutes=m)) for user, m in rows], columns=["user_id", "event_ts"])
    piece = lambda user, first, last, n, gone=False: (user, day, T0 + timedelta(minutes=first), T0 + timedelta(minutes=last), n, gone)
    run = lambda *batches: sorted(tuple(r) for out in update((7, day), iter(batches), state) for r in out.itertuples(index=False))
    assert run(at((5, 0), (9, 1439), (-2, 3)), at((5, 40), (9, 10))) == [
        piece(-2, 3, 3, 1), piece(5, 0, 0, 1), piece(5, 40, 40, 1), piece(9, 10, 10, 1), piece(9, 1439, 1439, 1)]
    assert run(at((5, 20), (6, 20), (9, 40))) == [
        piece(5, 0, 40, 3), piece(5, 40, 40, 0, True), piece(6, 20, 20, 1), piece(9, 40, 40, 1)]
    assert run(at((6, 0))) == [piece(6, 0, 20, 2), piece(6, 20, 20, 0, True)]
