"""Per-account sessions kept as state, exact for events of any lateness.

Spark's ``session_window`` aggregation needs append mode and an event-time watermark, which
would drop events that arrive after the watermark.  Here the state is kept with
``applyInPandasWithState``, one group per part of the accounts and calendar day of event time, as
four arrays (account, start, last event time, event count) of that day's session pieces.  Every
micro-batch merges its new events into them: pieces are joined where the gap between one's
last event and the next one's start is under the gap.  The batch emits the pieces that
changed and a tombstone (``deleted``) for each start that a merge made disappear, so the
changelog of emitted rows, read as "latest per (account, day, start), not deleted", is the
current set of pieces.  Reading stitches pieces of neighbouring days whose gap is under the
gap into whole sessions.

Keying the state by day keeps every group bounded by one day's events of its accounts, even
for an account with a large share of the traffic.  A group holds many accounts because each call
of the function costs far more than a few events; NumPy merges all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T

DAY_MICROS = 24 * 60 * 60 * 1_000_000

SESSION_PIECE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("piece_start", T.TimestampNTZType()),
    T.StructField("piece_last", T.TimestampNTZType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])

SESSION_STATE_SCHEMA = T.StructType([
    T.StructField("users", T.ArrayType(T.LongType())),
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("lasts", T.ArrayType(T.LongType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])


def merge_sessions(starts: np.ndarray, lasts: np.ndarray, counts: np.ndarray, gap_us: int):
    """Merge intervals ``[start, last]`` with counts into sessions separated by gaps >= ``gap_us``.

    Returns sorted arrays (starts, lasts, counts) of the merged sessions.
    """
    if len(starts) == 0:
        return starts, lasts, counts
    order = np.lexsort((lasts, starts))
    s, l, c = starts[order], lasts[order], counts[order]
    reach = np.maximum.accumulate(l)
    new = np.empty(len(s), dtype=bool)
    new[0] = True
    new[1:] = (s[1:] - reach[:-1]) >= gap_us
    idx = np.flatnonzero(new)
    return s[idx], np.maximum.reduceat(l, idx), np.add.reduceat(c, idx)


def _to_micros(ts: pd.Series) -> np.ndarray:
    return ts.to_numpy(dtype="datetime64[us]").astype(np.int64)


def _from_micros(us: np.ndarray) -> np.ndarray:
    return us.astype("datetime64[us]")


def session_updater(gap_us: int):
    """The ``applyInPandasWithState`` function (keys: part of the accounts, day) for a gap in microseconds."""
    stretch = DAY_MICROS + gap_us

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        day = key[1]
        new = [(pdf["user_id"].to_numpy(dtype=np.int64), _to_micros(pdf["event_ts"])) for pdf in batches]
        old_u, old_s, old_l, old_c = (np.asarray(x, dtype=np.int64) for x in (state.get if state.exists else ([],) * 4))
        new_t = np.concatenate([old_s[:0], *(t for _, t in new)])
        users, place = np.unique(np.concatenate([old_u, *(u for u, _ in new)]), return_inverse=True)
        # Each account's day is moved to a stretch of time of its own, so one merge serves all.
        midnight, n_old = int(np.datetime64(day, "us").astype(np.int64)), len(old_u)
        shift = place * stretch - midnight
        old_s, old_l, new_t = old_s + shift[:n_old], old_l + shift[:n_old], new_t + shift[n_old:]
        s, l, c = merge_sessions(np.concatenate([old_s, new_t]), np.concatenate([old_l, new_t]),
                                 np.concatenate([old_c, np.ones(len(new_t), dtype=np.int64)]), gap_us)

        def at(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return users[starts // stretch], midnight - starts // stretch * stretch

        user, back = at(s)
        state.update((user.tolist(), (s + back).tolist(), (l + back).tolist(), c.tolist()))
        before = np.searchsorted(old_s, s)
        same = before < n_old
        for now, then in ((s, old_s), (l, old_l), (c, old_c)):
            same[same] = then[before[same]] == now[same]
        changed, gone = ~same, ~np.isin(old_s, s)
        gone_user, gone_back = at(old_s[gone])
        n_out = int(changed.sum()) + len(gone_user)
        yield pd.DataFrame({
            "user_id": np.concatenate([user[changed], gone_user]),
            "day": [day] * n_out,
            "piece_start": _from_micros(np.concatenate([(s + back)[changed], old_s[gone] + gone_back])),
            "piece_last": _from_micros(np.concatenate([(l + back)[changed], old_l[gone] + gone_back])),
            "n_events": np.concatenate([c[changed], np.zeros(len(gone_user), dtype=np.int64)]),
            "deleted": np.repeat([False, True], [int(changed.sum()), len(gone_user)]),
        })
    return update
