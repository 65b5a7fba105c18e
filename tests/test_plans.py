"""Physical plan properties the jobs are built for, checked with ``explain``.

These guard the scale-relevant choices: filters and column pruning reach the Parquet scan,
bounded dimensions are broadcast so the large side is not shuffled, a single date folder is
read, the ingest shuffles once, and replay removal hash-aggregates.
"""

from __future__ import annotations

import contextlib
import io
import re

from quarry.plans import events, ingest, orders, sessions


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _ops(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def test_line_filters_reach_the_scan(spark, data_dir):
    plan = _plan(orders.lines_filter_project(spark, f"{data_dir}/sf0.01"))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "quantity" in pushed and "line_no" in pushed
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "shipped_at" not in schema
    assert "Exchange" not in _ops(plan)


def test_rates_and_bands_are_broadcast(spark, data_dir):
    for df in (orders.order_totals_usd(spark, f"{data_dir}/sf0.01"),
               orders.orders_price_bands(spark, f"{data_dir}/sf0.01")):
        ops = _ops(_plan(df))
        assert "BroadcastExchange" in ops
        assert not any(o == "SortMergeJoin" for o in ops)


def test_day_read_touches_one_folder(spark, data_dir):
    df = ingest.events_day_partition_read(spark, f"{data_dir}/sf0.01")
    assert {f.split("/")[-2] for f in df.inputFiles()} == {"event_date=2025-02-14"}


def test_clean_ingest_shuffles_once(spark, data_dir):
    raw = ingest.read_raw_events(spark, f"{data_dir}/sf0.01/web_events.parquet")
    assert _ops(_plan(ingest.clean_events(raw))).count("Exchange") == 1


def test_replay_removal_hash_aggregates(spark, data_dir):
    ops = _ops(_plan(events.event_props_entries(spark, f"{data_dir}/sf0.01")))
    assert "HashAggregate" in ops and "SortAggregate" not in ops


def test_trailing_week_shuffles_the_orders_once(spark, data_dir):
    """Besides the orders only the summary per account and hour moves, to be ordered by hour and joined."""
    plan = _plan(orders.trailing_week_spend(spark, f"{data_dir}/sf0.01"))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert len(keys) == 3 and sum("_slot" in k for k in keys) == 2


def test_sessions_read_the_log_once_without_joins(spark, data_dir):
    ops = _ops(_plan(sessions.user_sessions(spark, f"{data_dir}/sf0.01")))
    assert ops.count("Scan") == 1 and not any("Join" in o for o in ops)


def test_event_properties_are_parsed_once(spark, data_dir):
    plan = _plan(events.event_props_entries(spark, f"{data_dir}/sf0.01"))
    assert plan.count("from_json") == 1
