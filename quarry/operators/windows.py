"""Ranking, running and trailing aggregates per key that stay spread out for hot keys.

``Window.partitionBy(key)`` sends all rows of a key to one task.  When one account holds a
large share of the rows, that task does most of the work, so these operators split a key's
rows by a second column and carry what earlier splits contribute through a small summary:

* ranks split a key by the ranked value: per ``(key, value)`` counts are prefix-summed over
  the key's distinct values (money amounts, so bounded by the possible amounts), and only ties
  are numbered in a window of their own;
* running totals split a key by time slot (an hour by default): a window per
  ``(key, slot)`` gives the total within the slot, and the per-slot totals, prefix-summed
  over the key's active slots, give the offset;
* trailing totals over a time span split a key into slots, a small part of the span each: whole
  slots come from a summary, and the slot where the span begins is copied to where it ends.

The final joins of ranks and running totals are on the same ``(key, split)`` columns the windows were partitioned by,
so Spark reuses that partitioning instead of shuffling the rows again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecalc import HOUR_MICROS, epoch_micros, time_bucket


def rank_by_value_desc(df: DataFrame, *, key: str, value: str, tiebreak: str, buckets: int = 4) -> DataFrame:
    """Add ``row_num``, ``rnk``, ``dense_rnk`` and ``quartile`` (``ntile(buckets)``) for rows
    ordered within ``key`` by ``value`` descending, then ``tiebreak`` ascending.

    Rows with a null key or value get nulls.  Semantics equal Spark's ``row_number``,
    ``rank``, ``dense_rank`` and ``ntile`` over that ordering.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    counts = valid.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    desc = Window.partitionBy(key).orderBy(F.col(value).desc())
    summary = (counts
               .withColumn("_before",
                           F.coalesce(F.sum("_c").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_dense", F.row_number().over(desc))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
               .drop("_c"))
    tie = Window.partitionBy(key, value).orderBy(F.col(tiebreak).asc())
    ranked = (valid.withColumn("_pos", F.row_number().over(tie))
              .join(summary, [key, value])
              .withColumn("row_num", (F.col("_before") + F.col("_pos")).cast("int"))
              .withColumn("rnk", (F.col("_before") + 1).cast("int"))
              .withColumn("dense_rnk", F.col("_dense").cast("int")))
    # ntile: the first (n mod k) groups hold one row more than the others.
    q = F.floor(F.col("_n") / buckets)
    r = F.col("_n") % buckets
    big = r * (q + 1)
    i = F.col("row_num")
    tile = F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(r + F.floor(F.try_divide(i - 1 - big, q)) + 1)
    ranked = ranked.withColumn("quartile", tile.cast("int")).drop("_before", "_pos", "_dense", "_n")
    rest = df.where(~(F.col(key).isNotNull() & F.col(value).isNotNull()))
    for c in ("row_num", "rnk", "dense_rnk", "quartile"):
        rest = rest.withColumn(c, F.lit(None).cast("int"))
    return ranked.unionByName(rest)


def running_total(df: DataFrame, *, key: str, time: str, tiebreak: str, value: str,
                  include_ties: bool = False, prefix: str = "run", bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add running aggregates of ``value`` per ``key`` in order of ``(time, tiebreak)``.

    Adds ``{prefix}_sum`` (sum of non-null values so far, null while none), ``{prefix}_n``
    (rows so far) and ``{prefix}_nn`` (non-null values so far).  With ``include_ties`` every
    row with the same time counts as "so far" (a RANGE frame), otherwise rows are taken one
    by one.  Rows with a null key or time are dropped.  The key is split into time slots of
    ``bucket_micros`` (an hour by default); the per-slot totals are prefix-summed per key.
    """
    rows = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("_day", time_bucket(time, bucket_micros)))
    w = Window.partitionBy(key, "_day")
    if include_ties:
        w = w.orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.orderBy(time, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    rows = (rows.withColumn("_ps", F.sum(v).over(w))
            .withColumn("_pn", F.count(F.lit(1)).over(w))
            .withColumn("_pnn", F.count(v).over(w)))
    days = rows.groupBy(key, "_day").agg(F.sum(v).alias("_ds"), F.count(F.lit(1)).alias("_dn"), F.count(v).alias("_dnn"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("_os", F.sum("_ds").over(earlier))
            .withColumn("_on", F.coalesce(F.sum("_dn").over(earlier), F.lit(0)))
            .withColumn("_onn", F.coalesce(F.sum("_dnn").over(earlier), F.lit(0)))
            .drop("_ds", "_dn", "_dnn"))
    sum_type = rows.schema["_ps"].dataType
    out = (rows.join(days, [key, "_day"])
           .withColumn(f"{prefix}_n", F.col("_on") + F.col("_pn"))
           .withColumn(f"{prefix}_nn", F.col("_onn") + F.col("_pnn"))
           .withColumn(f"{prefix}_sum", F.when(F.col(f"{prefix}_nn") > 0,
                                              (F.coalesce("_os", F.lit(0)) + F.coalesce("_ps", F.lit(0))).cast(sum_type))))
    return out.drop("_day", "_ps", "_pn", "_pnn", "_os", "_on", "_onn")


def trailing_total(df: DataFrame, *, key: str, time: str, value: str, span: str,
                   slot_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``trail_sum`` and ``trail_n`` over the rows of the same key with time in
    ``[time - span, time]`` (both ends included, ties at either end counting).

    ``span`` is a length of time such as ``'7 days'``, a whole number of slots of ``slot_micros``
    (hours by default).  The span of a row then is the part of its own slot up to the row, the whole
    slots before, from a summary with one row per key and active slot, and the end of the slot where
    the span begins.  That oldest slot is copied into the row's own, so a window never holds more than
    two slots of a key.  Rows with a null key or time are dropped.
    """
    micros = pd.Timedelta(span).value // 1000
    slots = micros // slot_micros
    if slots * slot_micros != micros or not slots:
        raise ValueError("the span must be a whole number of slots")
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_slot", time_bucket(time, slot_micros))
    totals = rows.groupBy(key, "_slot").agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    # An active slot needs the totals of those before it, and nothing else does.
    before = Window.partitionBy(key).orderBy("_slot").rangeBetween(1 - slots, -1)
    totals = totals.select(key, "_slot", F.sum("_s").over(before).alias("_whole"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_whole"))

    copies = (rows.withColumn("_old", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumns({"_at": epoch_micros(time) + F.when(F.col("_old"), micros).otherwise(0),
                            "_slot": F.col("_slot") + F.when(F.col("_old"), slots).otherwise(0)}))
    slot = Window.partitionBy(key, "_slot").orderBy("_at")
    so_far, from_here = slot.rangeBetween(Window.unboundedPreceding, 0), slot.rangeBetween(0, Window.unboundedFollowing)
    own, old = (lambda c: F.when(~F.col("_old"), c)), (lambda c: F.when(F.col("_old"), c))
    found = (copies.withColumns({"_own_s": F.sum(own(F.col(value))).over(so_far), "_own_n": F.count(own(F.lit(1))).over(so_far),
                                 "_old_s": F.sum(old(F.col(value))).over(from_here), "_old_n": F.count(old(F.lit(1))).over(from_here)})
             .where(~F.col("_old")).join(totals, [key, "_slot"]))
    sums = ["_own_s", "_old_s", "_whole"]
    total = sum((F.coalesce(c, F.lit(0)) for c in sums[1:]), F.coalesce(sums[0], F.lit(0)))
    return found.select(*df.columns, F.when(F.coalesce(*sums).isNotNull(), total).cast(found.schema["_own_s"].dataType).alias("trail_sum"),
                        (F.col("_own_n") + F.col("_old_n") + F.col("_n_whole")).alias("trail_n"))


def neighbour_times(df: DataFrame, *, key: str, time: str, tiebreak: str,
                    bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``prev_time`` and ``next_time``: the times of the row before and after each row
    within ``key``, in order of ``(time, tiebreak)`` (what ``lag``/``lead`` over the key give).

    The neighbours are found inside each ``(key, time slot)`` (an hour by default); the first
    and last row of a slot take the last time of the key's previous active slot and the
    first of its next one, from a summary with one row per key and active slot.  Rows with a
    null key or time are dropped.
    """
    rows = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("_day", time_bucket(time, bucket_micros)))
    in_day = Window.partitionBy(key, "_day").orderBy(time, tiebreak)
    rows = (rows.withColumn("_prev", F.lag(time).over(in_day))
            .withColumn("_next", F.lead(time).over(in_day)))
    days = rows.groupBy(key, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = (days.withColumn("_prev_day_last", F.lag("_last").over(by_day))
            .withColumn("_next_day_first", F.lead("_first").over(by_day))
            .drop("_first", "_last"))
    out = (rows.join(days, [key, "_day"])
           .withColumn("prev_time", F.coalesce("_prev", "_prev_day_last"))
           .withColumn("next_time", F.coalesce("_next", "_next_day_first")))
    return out.drop("_day", "_prev", "_next", "_prev_day_last", "_next_day_first")


def next_row(df: DataFrame, *, key: str, time: str, tiebreak: str, carry: str, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``next_time`` and ``next_{carry}``: ``time`` and ``carry`` of the next row within ``key``,
    in order of ``(time, tiebreak)``; null after the last one.

    As in :func:`neighbour_times`, the last row of a time slot finds its successor in a summary
    with one row per key and active slot.  Rows with a null key or time are dropped.
    """
    rows = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumns({"_slot": time_bucket(time, bucket_micros), "_row": F.struct(time, tiebreak, carry)}))
    rows = rows.withColumn("_next", F.lead("_row").over(Window.partitionBy(key, "_slot").orderBy("_row")))
    slots = (rows.groupBy(key, "_slot").agg(F.min("_row").alias("_first"))
             .withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_slot"))).drop("_first"))
    return (rows.join(slots, [key, "_slot"]).withColumn("_next", F.coalesce("_next", "_after"))
            .withColumns({"next_time": F.col(f"_next.{time}"), f"next_{carry}": F.col(f"_next.{carry}")})
            .drop("_slot", "_row", "_next", "_after"))
