"""Shared steps of the jobs: reading tables and normalising their coded columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import lower_code, upper_code
from quarry.sources.tables import read_table

# The event types a valid web event may have, after trimming and lower-casing.
EVENT_TYPES = ("view", "click", "search", "add_to_cart", "purchase", "signup", "error")


def web_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw web events as delivered (replays included)."""
    return read_table(spark, root, "web_events")


def typed_events(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Raw web events with ``event_type`` normalised (trimmed, lower-cased) and only ``cols``.

    Replays are still present; jobs that count events count distinct ``event_id`` or drop
    the replays themselves.
    """
    ev = web_events(spark, root)
    keep = [F.col(c) for c in cols if c != "event_type"]
    return ev.select(*keep, lower_code("event_type").alias("event_type")) if "event_type" in cols else ev.select(*keep)


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def orders_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Orders with status trimmed and lower-cased and currency trimmed and upper-cased."""
    o = shop_orders(spark, root)
    return (o.withColumn("status", lower_code("status"))
            .withColumn("currency", upper_code("currency")))


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange rates with the currency code normalised like the orders' codes."""
    return read_table(spark, root, "fx_rates").withColumn("currency", upper_code("currency"))
