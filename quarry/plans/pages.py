"""The importance of the shop's pages, from how visitors move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import distinct_events
from quarry.operators.windows import next_row
from quarry.plans.common import web_events
from quarry.session import checkpoint_root, session_settings

FOLLOWED = 0.85         # share of its importance that a page hands on along the moves
SESSION_GAP = "30 MINUTES"
STEPS = 4               # steps between two looks at the result
MAX_ERROR = 1e-7        # of all importance together


def rank_pages(pages: DataFrame, moves: DataFrame, max_error: float = MAX_ERROR) -> DataFrame:
    """``page`` and ``importance`` for every row of ``pages``; ``moves`` has ``page``, ``next_page`` and ``n``.

    A page's importance is an equal share of what is handed out to all, and what other pages pass
    on in proportion to the moves from them.  Pages that nobody leaves pass theirs on to all, in equal
    parts as well.  So both kinds of equal shares only scale the result: it is enough to solve
    ``x = 1 + 0.85 * (what moves pass on of x)`` and to divide by the sum.  Starting from 1, ``x``
    only grows, each step by at most 0.85 of the one before, which tells how much is still missing.

    The links are dealt by page once and stay there; in each step only sums per page move, and
    nothing but the total passes through the driver.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaving = moves.groupBy("page").agg(F.sum("n").alias("all"))
    links = moves.join(leaving, "page").select("page", "next_page", (FOLLOWED * F.col("n") / F.col("all")).alias("share"))
    rest = FOLLOWED ** STEPS / (1 - FOLLOWED ** STEPS)
    # Adaptive plans forget how a checkpoint is dealt, and would move the links in every step.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        links = links.repartition(parts, "page").checkpoint()
        x = ones = pages.select("page", F.lit(1.0).alias("x")).repartition(parts, "page").checkpoint()
        total = float(ones.count())
        while total:
            for _ in range(STEPS):
                passed = (links.join(x.hint("shuffle_hash"), "page")
                          .select(F.col("next_page").alias("page"), (F.col("share") * F.col("x")).alias("x")))
                x = ones.unionByName(passed).groupBy("page").agg(F.sum("x").alias("x"))
            x = x.checkpoint()
            before, total = total, x.agg(F.sum("x")).first()[0]
            if (total - before) * rest <= max_error * total:
                break
    return x.select("page", (F.col("x") / F.lit(total or 1.0)).alias("importance"))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the event log with its importance; all together sum to 1.

    A page is an address without query and fragment.  A move leads from one event of an account
    to its next, less than half an hour later and on another page.  Replays count once.
    """
    checkpoint_root(spark)
    events = (distinct_events(web_events(spark, root).where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
                              .select("event_id", "user_id", "event_ts", F.regexp_extract("page_url", r"(?s)^[^?#]*", 0).alias("page"))))
    near = F.col("next_time") < F.col("event_ts") + F.expr(f"INTERVAL {SESSION_GAP}")
    counted = (next_row(events, key="user_id", time="event_ts", tiebreak="event_id", carry="page")
               .select("page", F.when(near & (F.col("page") != F.col("next_page")), F.col("next_page")).alias("next_page"))
               .groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    return rank_pages(counted.select("page").distinct(), counted.where(F.col("next_page").isNotNull()))
