"""Interval joins on time and band (range) joins on amounts.

Both are non-equi joins, which Spark would otherwise run as nested loops.  They are turned
into equi-joins on a bucket id plus the exact range condition:

* ``interval_join`` pairs each left row with the right rows of the same key whose time lies
  in ``[left_time - width, left_time)``.  With buckets of the window's width, every right row
  has one bucket and every left row needs at most two, so each pair is found exactly once
  and the join shuffles on ``(key, bucket)`` instead of the key alone.
* ``band_join`` places an amount in the non-overlapping band ``[low, high)`` that holds it.
  A band table within the size bound is broadcast (no shuffle of the large side); a larger
  one is joined on a sign-aware log2 bucket of the amount, each band expanded over the
  buckets it overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.timecalc import time_bucket
from quarry.operators.broadcast import bounded_broadcast


def interval_join(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str, left_time: str,
                  right_time: str, width_micros: int, left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Pairs (left, right) with equal keys and ``left_time - width <= right_time < left_time``.

    Returns ``left_cols`` and ``right_cols`` (names must not clash).  Rows with a null key
    or time have no partner.
    """
    lt = F.col(left_time)
    lo = lt - F.make_dt_interval(secs=F.lit(width_micros / 1e6))
    l2 = (left.where(F.col(left_key).isNotNull() & lt.isNotNull())
          .select(*[F.col(c) for c in dict.fromkeys([*left_cols, left_key, left_time])],
                  F.explode(F.array_distinct(F.array(time_bucket(lo, width_micros),
                                                     time_bucket(lt, width_micros)))).alias("_bucket")))
    r2 = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
          .select(*[F.col(c) for c in dict.fromkeys([*right_cols, right_key, right_time])],
                  time_bucket(right_time, width_micros).alias("_bucket")))
    l_time = l2[left_time]
    cond = ((l2[left_key] == r2[right_key]) & (l2["_bucket"] == r2["_bucket"])
            & (r2[right_time] >= l_time - F.make_dt_interval(secs=F.lit(width_micros / 1e6)))
            & (r2[right_time] < l_time))
    return l2.join(r2, cond).select(*[l2[c] for c in left_cols], *[r2[c] for c in right_cols])


def _log2_bucket(amount: Column) -> Column:
    a = amount.cast("double")
    mag = F.floor(F.log2(F.abs(a) + F.lit(1.0))).cast("int")
    return F.when(a < 0, -mag - F.lit(1)).otherwise(mag)


def band_join(df: DataFrame, bands: DataFrame, *, amount: str, low: str, high: str, how: str = "inner",
              max_broadcast_rows: int = 10_000) -> DataFrame:
    """Join each row of ``df`` to the band with ``low <= amount`` and (``high`` null or
    ``amount < high``).  Bands must not overlap."""
    amt = F.col(amount)
    hinted, small = bounded_broadcast(bands, max_broadcast_rows)
    if small:
        cond = (amt >= hinted[low]) & (hinted[high].isNull() | (amt < hinted[high]))
        return df.join(hinted, cond, how)
    b = bands.withColumn("_lo_b", _log2_bucket(F.col(low))).withColumn(
        "_hi_b", F.when(F.col(high).isNull(), F.lit(None)).otherwise(_log2_bucket(F.col(high))))
    # The open top band covers every bucket up to the largest amount present (one scalar).
    max_b = df.select(F.max(_log2_bucket(amt))).first()[0]
    last = F.lit(max_b if max_b is not None else 0)
    b = (b.withColumn("_bucket", F.explode(F.sequence("_lo_b", F.coalesce("_hi_b", F.greatest("_lo_b", last)))))
         .drop("_lo_b", "_hi_b"))
    d = df.withColumn("_bucket", _log2_bucket(amt))
    cond = (d["_bucket"] == b["_bucket"]) & (amt >= b[low]) & (b[high].isNull() | (amt < b[high]))
    return d.join(b, cond, how).drop("_bucket")
