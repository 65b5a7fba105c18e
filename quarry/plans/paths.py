"""Paths from a search to a purchase within an account's sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timecalc import HOUR_MICROS, time_bucket
from quarry.operators.dedup import distinct_events
from quarry.operators.windows import neighbour_times
from quarry.plans.common import typed_events

STEPS = ("search", "view", "add_to_cart", "purchase")
SESSION_GAP = "30 MINUTES"


def _advanced(state: Column, event: Column) -> Column:
    """The step that is awaited after ``event``, if ``state`` was awaited before; the first step
    after the last one and at the start of a session."""
    awaited = F.when(event["starts_session"], 0).otherwise(state)
    return F.when(event["step"] == awaited, (awaited + 1) % len(STEPS)).otherwise(awaited)


def match_paths(events: DataFrame, slot_micros: int = HOUR_MICROS) -> DataFrame:
    """``user_id`` and the event ids of ``STEPS`` for every path, null for steps not reached.

    ``events`` has ``user_id``, ``event_ts``, ``event_id``, ``step`` (a place in ``STEPS``, else -1)
    and ``starts_session``.  What an hour of events does to the awaited step can be worked out for
    each step that may be awaited at its beginning, without knowing which one is.  So hours are
    reduced apart from each other, and only these short tables are chained per account: the
    busiest account is spread over as many tasks as it has hours.
    """
    event = F.struct("event_ts", "event_id", "step", "starts_session")
    hours = (events.where((F.col("step") >= 0) | F.col("starts_session"))
             .groupBy("user_id", time_bucket("event_ts", slot_micros).alias("hour")).agg(F.sort_array(F.collect_list(event)).alias("events")))
    after = F.transform(F.array(*map(F.lit, range(len(STEPS)))), lambda state: F.aggregate("events", state, _advanced))
    chain = F.aggregate("hours", F.struct(F.lit(0).alias("state"), F.array().cast("array<int>").alias("before")), lambda acc, h: F.struct(
        F.get(h["after"], acc["state"]).alias("state"), F.concat(acc["before"], F.array(acc["state"])).alias("before")))
    begun = (hours.select("user_id", "hour", after.alias("after")).groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("hour", "after"))).alias("hours"))
             .select("user_id", F.explode(F.arrays_zip(F.col("hours.hour").alias("hour"), chain["before"].alias("state"))).alias("h"))
             .select("user_id", "h.hour", "h.state"))

    def take(acc: Column, e: Column) -> Column:
        state, taken = _advanced(acc["state"], e), (F.when(e["starts_session"], 0).otherwise(acc["state"]) == e["step"])
        search = F.when(taken & (e["step"] == 0), e["event_id"]).otherwise(acc["search"])
        step = F.array(F.struct(search.alias("search_id"), e["event_id"].alias("event_id"), e["step"].alias("step")))
        return F.struct(state.alias("state"), search.alias("search"), F.when(taken, F.concat(acc["taken"], step)).otherwise(acc["taken"]).alias("taken"))

    none = F.array().cast("array<struct<search_id:bigint,event_id:bigint,step:int>>")
    start = F.struct("state", F.lit(None).cast("long").alias("search"), none.alias("taken"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    steps = (hours.join(begun, ["user_id", "hour"]).select("user_id", "hour", F.aggregate("events", start, take).alias("end"))
             .withColumn("open_search", F.last("end.search", ignorenulls=True).over(earlier))        # of a path begun in an earlier hour
             .select("user_id", "open_search", F.explode("end.taken").alias("s")))
    reached = lambda n: F.max(F.when(F.col("s.step") == n, F.col("s.event_id")))
    return (steps.groupBy("user_id", F.coalesce("s.search_id", "open_search").alias("search_id"))
            .agg(*(reached(n).alias(name) for n, name in enumerate(("view_id", "cart_id", "purchase_id"), 1))))


def event_path_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every path of an account from a search to the next view, cart and purchase in its session.

    A session ends where no event of the account follows within half an hour.  Events are taken in
    order of time and id, whenever they arrived; replays count once.
    """
    events = distinct_events(typed_events(spark, root, "event_id", "user_id", "event_ts", "event_type").where(F.col("user_id").isNotNull()))
    step = F.coalesce(F.array_position(F.array(*map(F.lit, STEPS)), F.col("event_type")).cast("int") - 1, F.lit(-1))
    timed = neighbour_times(events.withColumn("step", step).drop("event_type"), key="user_id", time="event_ts", tiebreak="event_id")
    new = F.coalesce(F.col("event_ts") >= F.col("prev_time") + F.expr(f"INTERVAL {SESSION_GAP}"), F.lit(True))
    return match_paths(timed.withColumn("starts_session", new))
