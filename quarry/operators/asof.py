"""As-of joins: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join operator, so it is composed from joins, aggregates and windows.

``asof_join`` is the general form for two large sides.  A plain ``Window.partitionBy(key)``
over the union of both sides would put every row of a hot key (one account can hold a
large share of the events) into one task, so the time axis is cut into buckets instead:

1. *Same fine bucket* (a minute by default): an equi-join on ``(key, minute)`` with the
   exact ``right_time <= left_time`` condition, reduced to the best match per left row.
2. *Earlier fine buckets of the same coarse bucket* (an hour): the right side is reduced to
   its best row per ``(key, hour, minute)`` with a partial (map-side) aggregate, then a
   running maximum over ``(key, hour)`` windows carries it to the left rows of later minutes.
3. *Earlier coarse buckets*: the per-``(key, hour)`` bests get a running maximum over the
   key's hours; a key has at most one row per active hour there, whatever its volume.

Every window partition is bounded by a key's rows in one hour (left) or its number of
active hours or minutes (right summaries), so a hot key is spread over many tasks.  "Best"
is the maximum of ``struct(right_time, *right_order, *payload)``, so ties on time go to the
greatest ``right_order``, and exact copies on the right side change nothing.

``asof_join_broadcast`` is the form for a small right side with a size bound (such as daily
exchange rates): the right rows become validity intervals, expanded per day, and are
broadcast, so the large left side is joined map-side without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.timecalc import HOUR_MICROS, MINUTE_MICROS, epoch_micros, time_bucket
from quarry.operators.broadcast import bounded_broadcast

_MIN_LONG = -(2 ** 63)

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _probe(col: str, strict: bool):
    c = F.col(col)
    return c - F.expr("INTERVAL 1 MICROSECOND") if strict else c


class _StructBest:
    """The best right row as the maximum of ``struct(time, *order, *payload)``.

    Works for any payload type; Spark aggregates a struct with a sort-based aggregate.
    """

    names = ["_b"]

    def __init__(self, fields: list[str]):
        self.fields = fields

    def right_columns(self):
        return [F.struct(*[F.col(c) for c in self.fields]).alias("_b")]

    def agg(self):
        return [F.max("_b").alias("_b")]

    def over(self, w, suffix: str):
        return [F.max("_b").over(w).alias(f"_b{suffix}")]

    def pick(self, a: str, b: str):
        return [F.greatest(f"_b{a}", f"_b{b}").alias("_b")]

    def value(self, name: str):
        return F.col(f"_b.{name}")


class _KeyedBest:
    """The best right row as a fixed-width ordering key plus ``max_by`` of each payload column.

    For a single integral, non-null order column that identifies a row at a given time, and
    fixed-width payload columns.  Every aggregation buffer is then fixed-width, so Spark uses hash
    aggregation.  The key is ``time_micros * 2**64 + (order + 2**63)`` as ``decimal(38,0)``.
    """

    def __init__(self, right_time: str, order: str, payload: list[str]):
        self.right_time, self.order, self.payload = right_time, order, payload
        self.names = ["_o", *[f"_v{i}" for i in range(len(payload))]]

    def right_columns(self):
        key = (epoch_micros(self.right_time).cast("decimal(38,0)") * F.lit(Decimal(2 ** 64))
               + (F.col(self.order).cast("decimal(38,0)") + F.lit(Decimal(2 ** 63))))
        return [key.cast("decimal(38,0)").alias("_o"), *[F.col(p).alias(f"_v{i}") for i, p in enumerate(self.payload)]]

    def agg(self):
        return [F.max("_o").alias("_o"), *[F.max_by(n, "_o").alias(n) for n in self.names[1:]]]

    def over(self, w, suffix: str):
        return [F.max("_o").over(w).alias(f"_o{suffix}"),
                *[F.max_by(n, "_o").over(w).alias(f"{n}{suffix}") for n in self.names[1:]]]

    def pick(self, a: str, b: str):
        take_b = F.col(f"_o{b}").isNotNull() & (F.col(f"_o{a}").isNull() | (F.col(f"_o{b}") > F.col(f"_o{a}")))
        return [F.when(take_b, F.col(f"{n}{b}")).otherwise(F.col(f"{n}{a}")).alias(n) for n in self.names]

    def value(self, name: str):
        return F.col(f"_v{self.payload.index(name)}")


def asof_join(left: DataFrame, right: DataFrame, *, left_id: str, left_key: str, right_key: str,
              left_time: str, right_time: str, right_order: Sequence[str] = (),
              payload: Sequence[str] = (), strict: bool = False, order_is_unique: bool = False,
              fine_micros: int = MINUTE_MICROS, coarse_micros: int = HOUR_MICROS) -> DataFrame:
    """Attach to each left row the latest right row with equal key and time <= the left time.

    ``left_id`` must be unique in ``left``.  The result has all left columns followed by the
    ``payload`` columns of the matched right row (null where there is none).  With
    ``strict`` the right time must be earlier than the left time.  Right columns in
    ``payload`` may include ``right_time`` and ``right_order`` columns.  With
    ``order_is_unique`` (one integral, non-null ``right_order`` column that identifies a
    right row at a given time) and fixed-width payload columns, the summaries use hash
    aggregation.
    """
    if coarse_micros % fine_micros:
        raise ValueError("coarse bucket must be a whole number of fine buckets")
    left_cols = left.columns
    payload = list(payload)
    types = {f.name: f.dataType for f in right.schema.fields}
    if (order_is_unique and len(right_order) == 1 and isinstance(types[right_order[0]], _INTEGRAL)
            and all(isinstance(types[p], _FIXED_WIDTH) for p in payload)):
        best = _KeyedBest(right_time, right_order[0], payload)
    else:
        best = _StructBest([right_time, *right_order] + [p for p in payload if p != right_time and p not in right_order])
    names = best.names

    # Right side: key, time, bucket ids and the columns that represent a candidate.
    r = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"), *best.right_columns()))
    r = r.withColumn("_h", time_bucket("_t", fine_micros)).withColumn("_d", time_bucket("_t", coarse_micros))

    # Left side: rows that can match, their probe time and buckets, and the row itself.
    usable = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    lv = (left.where(usable)
          .select(F.col(left_id).alias("_id"), F.col(left_key).alias("_k"),
                  _probe(left_time, strict).alias("_p"), F.struct(*[F.col(c) for c in left_cols]).alias("_row")))
    lv = lv.withColumn("_h", time_bucket("_p", fine_micros)).withColumn("_d", time_bucket("_p", coarse_micros))

    # 1. Same fine bucket: exact comparison against raw right rows.
    same = (lv.select("_id", "_k", "_h", "_p")
            .join(r.select("_k", "_h", "_t", *names), ["_k", "_h"])
            .where(F.col("_t") <= F.col("_p"))
            .groupBy("_id").agg(*best.agg())
            .select("_id", *[F.col(n).alias(f"{n}_same") for n in names]))

    # 2./3. Summaries of the right side per fine and coarse bucket (partial aggregates).
    per_fine = r.groupBy("_k", "_d", "_h").agg(*best.agg())
    per_coarse = per_fine.groupBy("_k", "_d").agg(*best.agg())
    nulls = [F.lit(None).cast(per_fine.schema[n].dataType).alias(n) for n in names]

    left_coarse = lv.select("_k", "_d").distinct()
    by_key = Window.partitionBy("_k").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_coarse = (left_coarse.select("_k", "_d", F.lit(0).alias("_kind"), *nulls)
                    .unionByName(per_coarse.select("_k", "_d", F.lit(1).alias("_kind"), *names))
                    .select("_k", "_d", "_kind", *best.over(by_key, "_prior"))
                    .where(F.col("_kind") == 0)
                    .select("_k", "_d", F.lit(_MIN_LONG).cast("long").alias("_h"), F.lit(-1).alias("_kind"),
                            *[F.col(f"{n}_prior").alias(n) for n in names]))

    row_type = lv.schema["_row"].dataType
    null_row = F.lit(None).cast(row_type)
    timeline = (lv.select("_k", "_d", "_h", F.lit(0).alias("_kind"), *nulls, "_row")
                .unionByName(per_fine.select("_k", "_d", "_h", F.lit(1).alias("_kind"), *names, null_row.alias("_row")))
                .unionByName(prior_coarse.withColumn("_row", null_row)))
    by_coarse = (Window.partitionBy("_k", "_d").orderBy("_h", "_kind")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (timeline.select("_kind", "_row", *best.over(by_coarse, "_earlier"))
               .where(F.col("_kind") == 0)
               .select("_row", F.col(f"_row.{left_id}").alias("_id"), *[f"{n}_earlier" for n in names]))

    matched = earlier.join(same, "_id", "left").select("_row", *best.pick("_earlier", "_same"))
    out_cols = [F.col(f"_row.{c}").alias(c) for c in left_cols]
    out_cols += [best.value(p).alias(p) for p in payload]
    matched = matched.select(*out_cols)

    # Left rows that cannot match keep their place with an empty payload.
    unmatched = left.where(~usable).select(*left_cols, *[F.lit(None).cast(types[p]).alias(p) for p in payload])
    return matched.unionByName(unmatched)


def asof_join_broadcast(left: DataFrame, right: DataFrame, *, left_key, right_key: str, left_time: str,
                        right_time: str, payload: Sequence[str], max_right_rows: int = 2_000_000) -> DataFrame:
    """As-of join against a small right side, without shuffling the left side.

    ``left_key`` is a column name or expression.  The right side is deduplicated on
    ``(key, time)`` and turned into validity intervals ``[time, next time)`` per key.  Each
    closed interval is expanded into the calendar days it overlaps, giving an equi-join on
    ``(key, day)`` with the exact interval condition; the open last interval of each key is
    joined on the key alone.  Both are broadcast when their row count is within
    ``max_right_rows``; beyond that Spark plans the same joins with a shuffle.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rr = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
          .select(F.col(right_key).alias("_rk"), F.col(right_time).alias("_from"), *payload)
          .dropDuplicates(["_rk", "_from"]))
    nxt = Window.partitionBy("_rk").orderBy("_from")
    intervals = rr.withColumn("_until", F.lead("_from").over(nxt))

    closed = (intervals.where(F.col("_until").isNotNull())
              .withColumn("_day", F.explode(F.sequence(F.to_date("_from"),
                                                       F.to_date(F.col("_until") - F.expr("INTERVAL 1 MICROSECOND"))))))
    open_tail = intervals.where(F.col("_until").isNull())
    closed, _ = bounded_broadcast(closed, max_right_rows)
    open_tail, _ = bounded_broadcast(open_tail, max_right_rows)

    lt = F.col(left_time)
    l2 = left.withColumn("_lk", lk).withColumn("_lday", F.to_date(lt))
    c_alias = [F.col(f"c.{p}").alias(f"_c_{p}") for p in payload] + [F.col("c._from").alias("_c__from")]
    joined = (l2.alias("l")
              .join(closed.alias("c"), (F.col("l._lk") == F.col("c._rk")) & (F.col("l._lday") == F.col("c._day"))
                    & (F.col("c._from") <= lt) & (lt < F.col("c._until")), "left")
              .select("l.*", *c_alias))
    o_alias = [F.col(f"o.{p}").alias(f"_o_{p}") for p in payload] + [F.col("o._from").alias("_o__from")]
    joined = (joined.alias("j")
              .join(open_tail.alias("o"),
                    (F.col("j._lk") == F.col("o._rk")) & (F.col("o._from") <= F.col(f"j.{left_time}")), "left")
              .select("j.*", *o_alias))
    out = joined.select(*left.columns,
                        F.coalesce("_c__from", "_o__from").alias(right_time),
                        *[F.coalesce(f"_c_{p}", f"_o_{p}").alias(p) for p in payload])
    return out
