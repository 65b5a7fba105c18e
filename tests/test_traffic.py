"""Active accounts from stored summaries, and unusual hours."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from quarry.plans.common import web_events
from quarry.plans.traffic import add_active_accounts, hourly_event_anomalies, read_rolling_active_accounts, rolling_active_accounts


def exact(events: list[tuple[int, date]]) -> dict:
    days = {}
    for user, day in events:
        days.setdefault(day, set()).add(user)
    out, day = {}, min(days)
    while day <= max(days):
        last = lambda n: len(set().union(*(days.get(day - timedelta(days=i), ()) for i in range(n))))
        out[day] = (last(7), last(28))
        day += timedelta(days=1)
    return out


def assert_close(rows, want: dict) -> None:
    got = {r.event_date: (r.active_7, r.active_28) for r in rows}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= max(2, 0.05 * b) for day in want for a, b in zip(got[day], want[day]))


def test_active_accounts_are_close_to_the_exact_numbers(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    events = web_events(spark, folder).where("user_id IS NOT NULL").select("user_id", F.to_date("event_ts")).distinct().collect()
    assert_close(rolling_active_accounts(spark, folder).collect(), exact([tuple(e) for e in events]))


def test_days_are_added_without_the_events_before(spark, tmp_path):
    day = lambda n: datetime(2025, 1, 1, 12) + timedelta(days=n)
    deliveries = [[(1, day(0)), (2, day(0)), (None, day(0)), (3, day(1))], [(4, day(40)), (4, day(40))],
                  [(5, day(1)), (3, day(1)), (6, day(41))], [(4, day(40))]]                  # late events, and a repeated delivery
    folder, seen = f"{tmp_path}/summaries", []
    for rows in deliveries:
        add_active_accounts(spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz"), folder)
        seen += [(u, t.date()) for u, t in rows if u]
        got = {r.event_date: (r.active_7, r.active_28) for r in read_rolling_active_accounts(spark, folder).collect()}
        assert got == exact(seen)
    assert spark.read.parquet(folder).groupBy("event_date").count().where("count > 1").count() == 0


def test_an_outage_and_a_rush_are_found(spark, tmp_path):
    start = datetime(2025, 1, 6)
    quiet, rush = start + timedelta(days=15, hours=3), start + timedelta(days=22, hours=9)
    size = lambda hour: 0 if hour == quiet else 60 if hour == rush else 10 + hour.hour % 3
    hours = [start + timedelta(hours=i) for i in range(24 * 35)]
    rows = [(n * 1000 + i, hour + timedelta(seconds=i), [" View", "view"][i % 2]) for n, hour in enumerate(hours) for i in range(size(hour))]
    df = spark.createDataFrame(rows + rows[:500], "event_id long, event_ts timestamp_ntz, event_type string")
    df.write.parquet(f"{tmp_path}/web_events.parquet")
    result = hourly_event_anomalies(spark, str(tmp_path))
    assert result.count() == len(hours)
    assert {(r.hour_start, r.n_events) for r in result.where("is_anomaly").collect()} == {(quiet, 0), (rush, 60)}
