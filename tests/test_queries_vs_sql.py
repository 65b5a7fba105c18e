"""Every job that has an SQL statement of its result gives the same rows as DuckDB on the same tables.

Runs at sf0.01 and on the odd copy of the tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import inspect

import pytest

from quarry.plans import (baskets, campaigns, catalogue, events, experiments, facts, funnels, ingest, journeys, orders,
                          quality, segments, sessions, shared_orders, shopper_sets, traffic)
from tests.conftest import duck_views, normalise

MODULES = [baskets, campaigns, catalogue, events, experiments, facts, funnels, ingest, journeys, orders, quality, segments, sessions,
           shared_orders, shopper_sets, traffic]


def _jobs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql and fn.__module__ == mod.__name__:
                yield name, fn, sql


JOBS = sorted(_jobs(), key=lambda j: j[0])

# DuckDB type names and the Spark types they correspond to.
DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
                 "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "BIGINT[]": "array<bigint>", "INTEGER[]": "array<int>"}


def _spark_type(duck_type) -> str:
    name = str(duck_type)
    return DUCK_TO_SPARK.get(name, name.lower().replace(" ", ""))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_dir, scale, name, fn, sql):
    folder = f"{data_dir}/{scale}"
    df = fn(spark, folder)
    ref = duck_views(folder).sql(sql)
    assert df.columns == ref.columns
    assert [f.dataType.simpleString() for f in df.schema.fields] == [_spark_type(t) for t in ref.types]
    assert normalise(df.collect()) == normalise(ref.fetchall())


def test_revenue_by_region_year_published_totals(spark, data_dir):
    rows = shared_orders.revenue_by_region_year(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 35
    assert sum(r.n_lines for r in rows) == 60_000
    africa = [r for r in rows if r.region == "AFRICA" and r.order_year == 1995][0]
    assert africa.n_lines == 1775 and round(africa.revenue, 4) == 90245938.6647


TIME_JOBS = ["event_gaps_per_user", "last_view_before_order", "views_before_purchase", "trailing_week_spend",
             "order_date_parts", "daily_funnel", "user_sessions", "late_arrival_report", "order_totals_usd",
             "shoppers_both_months", "events_day_partition_read", "orders_format_roundtrip"]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_time_jobs_ignore_the_session_time_zone(spark, data_dir, name):
    """Timestamps are wall-clock values: a session zone with daylight saving changes nothing."""
    fn, sql = {j[0]: (j[1], j[2]) for j in JOBS}[name]
    folder = f"{data_dir}/sf0.01"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = fn(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert normalise(rows) == normalise(duck_views(folder).sql(sql).fetchall())
