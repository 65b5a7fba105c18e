"""Command line: run one of the batch jobs and write its result as Parquet.

    python -m quarry list
    python -m quarry run JOB TABLES_FOLDER OUTPUT_FOLDER [--master local[*]] [--partitions 200]

On a cluster, submit the same module with ``spark-submit``; ``--master`` is then left out
and the cluster's settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans import (baskets, buyers, campaigns, catalogue, events, experiments, facts, funnels, ingest, journeys, orders,
                          pages, paths, quality, segments, sessions, shared_orders, shopper_sets, traffic)

JOBS = {
    fn.__name__: fn
    for fn in (
        shared_orders.revenue_by_region_year,
        events.distinct_users_by_event_type, events.approx_distinct_users_by_type,
        events.approx_event_value_quantiles, events.event_value_log_buckets, events.event_props_entries,
        events.event_gaps_per_user, events.daily_funnel, events.crawler_traffic_share,
        orders.line_stats_by_status, orders.order_totals_rollup, orders.order_totals_cube,
        orders.order_totals_grouping_sets, orders.weighted_price_by_product, orders.lines_filter_project,
        orders.orders_fill_missing, orders.orders_line_counts, orders.orders_with_lines,
        orders.orders_without_lines, orders.orders_price_bands, orders.order_date_parts, orders.top_orders,
        orders.order_rank_per_shopper, orders.running_spend_per_shopper, orders.trailing_week_spend,
        orders.order_totals_usd, orders.revenue_by_category_month, orders.shopper_activity_summary,
        orders.shared_emails, orders.orders_format_roundtrip,
        shopper_sets.shoppers_both_months, shopper_sets.shoppers_either_month,
        shopper_sets.shoppers_january_only, shopper_sets.shopper_months_intersect_all,
        shopper_sets.shopper_months_except_all,
        journeys.views_before_purchase, journeys.last_view_before_order,
        catalogue.product_title_clean, catalogue.product_title_nfkc, catalogue.product_description_chunks,
        catalogue.embedding_dot_product,
        ingest.ingest_web_events, ingest.web_events_quarantine, ingest.events_day_partition_read,
        sessions.user_sessions, sessions.late_arrival_report,
        quality.line_resends, quality.orphan_order_lines,
        funnels.product_view_conversion, funnels.monthly_cohort_retention,
        funnels.cart_abandonment, funnels.repeat_purchase_gaps,
        facts.load_sales_facts, baskets.products_bought_together, segments.shopper_rfm_scores,
        experiments.experiment_results, campaigns.campaign_attribution, buyers.next_month_buyers,
        paths.event_path_matches, traffic.rolling_active_accounts, traffic.hourly_event_anomalies, pages.page_importance,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding the tables as <name>.parquet")
    run.add_argument("output", help="folder to write the result to (overwritten)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; omit under spark-submit")
    run.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:32s} {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    from quarry.session import RECOMMENDED_CONF

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"quarry-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if args.partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.partitions))
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
