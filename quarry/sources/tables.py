"""Declared schemas of the shop tables and a reader for the Parquet copies.

Parquet carries its own schema, so batch reads use it; the declared schemas below are what
the streaming readers and the text-format round trips need, because those formats have no
schema of their own (or one that would be guessed).  Timestamps are wall-clock times without
a time zone, i.e. ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("device", T.StringType()),
])

SHOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("placed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
])

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DoubleType()),
    T.StructField("shipped_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "web_events": WEB_EVENTS_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder ``root``.

    The read is lazy: Catalyst prunes the columns and pushes the filters of whatever query
    uses the result into the Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))
