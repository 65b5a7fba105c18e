"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.broadcast import bounded_broadcast


def left_join_nonnull_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` that keeps null-key rows out of the shuffle.

    A null key never matches, but a shuffle join would still hash every null-key row (guest
    orders, anonymous events) into one partition.  Those rows bypass the join and get null
    right-side columns instead.
    """
    right_cols = [f for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    orphans = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_cols])
    return matched.select(*left.columns, *[f.name for f in right_cols]).unionByName(orphans)


def join_lookup(left: DataFrame, right: DataFrame, key: str, *, max_broadcast_rows: int = 1_000_000,
                pieces: int = 32) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` for a ``right`` side with one short row per key.

    ``left`` may have keys that hold a large share of its rows (a best-seller, a reseller).  Up to
    ``max_broadcast_rows`` rows the right side is broadcast; beyond that each key is cut into
    ``pieces``, with a copy of its right row for each, so that no task gets all rows of one key.
    """
    small, fits = bounded_broadcast(right, max_broadcast_rows)
    if fits:
        return left.join(small, key, "left")
    piece = F.pmod(F.xxhash64(*left.columns), F.lit(pieces)).cast("int")
    copies = right.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    return left.withColumn("_piece", piece).join(copies, [key, "_piece"], "left").drop("_piece")
