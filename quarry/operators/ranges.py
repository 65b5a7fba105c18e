"""Exact ranks over a whole table without bringing it to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def equal_share_bounds(values: DataFrame, group: str, value: str, parts: int) -> DataFrame:
    """For each ``group`` the bounds that cut its rows, in order of ``value``, into ``parts``.

    A row with ``w`` rows of strictly lower value among ``n`` belongs to part
    ``floor(parts * w / n)``; the result has ``group``, ``part`` and ``low``, the least value in
    that part, for parts that have any: at most ``parts`` rows for each group.

    Rows are counted per distinct value first.  The counts are range-partitioned, and a value's
    rank is its rank within the partition and the total of the partitions before.
    """
    checkpoint_root(values.sparkSession)
    # The partition of a value must not change between the two uses, so it is written down.
    counts = (values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(group, value)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    of_group = Window.partitionBy(group)
    ranges = (counts.groupBy(group, "_range").agg(F.sum("_n").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(of_group.orderBy("_range")) - F.col("_rows"))
              .withColumn("_size", F.sum("_rows").over(of_group)).drop("_rows"))
    lower = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(lower), F.lit(0)) + F.col("_before")
    part = F.floor(below * parts / F.col("_size")).cast("int")
    return (counts.join(ranges, [group, "_range"]).withColumn("part", part)
            .groupBy(group, "part").agg(F.min(value).alias("low")))
