"""The batch ingest is idempotent and splits the events without loss or overlap."""

from __future__ import annotations

from quarry.plans.ingest import CLEAN_EVENTS_SCHEMA, QUARANTINE_SCHEMA, run_event_ingest
from quarry.sources.tables import table_path


def test_rerun_leaves_the_same_tables(spark, data_dir, tmp_path):
    source = table_path(f"{data_dir}/odd", "web_events")
    clean, quarantine = f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    run_event_ingest(spark, source, clean, quarantine)
    first_clean = sorted(spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(clean).collect())
    first_bad = sorted(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).collect())
    run_event_ingest(spark, source, clean, quarantine)
    again_clean = sorted(spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(clean).collect())
    again_bad = sorted(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).collect())
    assert first_clean == again_clean and first_bad == again_bad

    ids = {r.event_id for r in spark.read.parquet(source).select("event_id").distinct().collect()}
    good = [r.event_id for r in first_clean]
    bad = [r.event_id for r in first_bad]
    assert len(good) == len(set(good)) and len(bad) == len(set(bad))
    assert set(good) | set(bad) == ids and not set(good) & set(bad)
