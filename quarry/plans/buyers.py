"""Which accounts will order in the coming month, learned from the behaviour before it."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecalc import DAY_MICROS, epoch_micros
from quarry.plans.common import shop_orders, typed_events
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

MONTH = datetime(2025, 3, 1)
HELD_OUT = 5            # accounts whose id this number divides are kept out of training
RECENT_DAYS = (7, 30)
COUNTED_TYPES = ("view", "search", "add_to_cart", "purchase")
MANY_DAYS = 400.0       # days since something that never happened


def account_features(spark: SparkSession, root: str, month: datetime = MONTH) -> DataFrame:
    """One row per account that signed up before ``month``: ``shopper_id``, ``label`` (1 if it
    orders in that month) and the features, which end before it.

    Orders and events shrink to a row per account before they are joined, so no account is hot.
    Features are numbers of orders and events in all and lately, and the time since the last ones.
    """
    start = F.lit(month).cast("timestamp_ntz")
    after = F.add_months(start, 1).cast("timestamp_ntz")
    days = lambda time: (epoch_micros(start) - epoch_micros(time)) / DAY_MICROS
    amount = lambda n: F.log1p(F.coalesce(n, F.lit(0)).cast("double"))

    def recent(time: str, prefix: str) -> list:
        return [F.count_if((days(time) > 0) & (days(time) <= n)).alias(f"{prefix}_{n}") for n in RECENT_DAYS]

    before = lambda time: F.col(time) < start
    orders = (shop_orders(spark, root).where(F.col("shopper_id").isNotNull() & (F.col("placed_at") < after)).groupBy("shopper_id").agg(
        F.count_if(before("placed_at")).alias("orders"), F.max(F.when(before("placed_at"), F.col("placed_at"))).alias("last_order"),
        F.max((~before("placed_at")).cast("int")).alias("label"), *recent("placed_at", "orders")))
    events = (typed_events(spark, root, "user_id", "event_ts", "event_type").where(F.col("user_id").isNotNull() & before("event_ts"))
              .groupBy(F.col("user_id").alias("shopper_id")).agg(
        F.max("event_ts").alias("last_event"), F.count_distinct(F.to_date("event_ts")).alias("active_days"), *recent("event_ts", "events"),
        *(F.count_if(F.col("event_type") == t).alias(t) for t in COUNTED_TYPES)))
    accounts = read_table(spark, root, "shoppers").select("shopper_id", "signup_at").where(before("signup_at"))
    counts = [c for c in (*orders.columns, *events.columns) if c not in ("shopper_id", "label", "last_order", "last_event")]
    since = {f"since_{c}": F.log1p(F.coalesce(days(c), F.lit(MANY_DAYS))) for c in ("signup_at", "last_order", "last_event")}
    return (accounts.join(orders, "shopper_id", "left").join(events, "shopper_id", "left")
            .select("shopper_id", F.coalesce("label", F.lit(0)).alias("label"), *(amount(F.col(c)).alias(c) for c in counts),
                    *(c.alias(name) for name, c in since.items())))


def score_buyers(accounts: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """Add ``probability``, the predicted chance that ``label`` is 1, to every account.

    A logistic regression learns from the accounts whose id ``held_out`` does not divide; only its
    gradients leave the executors.  With one label among these accounts, the probability is that
    label.
    """
    train = accounts.where(F.col("shopper_id") % held_out != 0)
    least, most = train.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return accounts.withColumn("probability", F.lit(float(least or 0)))
    features = [c for c in accounts.columns if c not in ("shopper_id", "label")]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                             LogisticRegression(regParam=0.01, maxIter=50, probabilityCol="chances")]).fit(train)
    return model.transform(accounts).withColumn("probability", vector_to_array("chances")[1])


def area_under_roc(scored: DataFrame, score: str = "probability") -> float:
    """Share of pairs of a buyer and another account in which the buyer has the higher score."""
    rows = scored.select("label", F.col(score).cast("double").alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", metricName="areaUnderROC", numBins=0).evaluate(rows)


def next_month_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its label and the predicted chance that it orders in the coming month.

    The area under the ROC curve on the accounts held out of training is written to the log.
    """
    checkpoint_root(spark)
    scored = score_buyers(account_features(spark, root).checkpoint())
    held_out = scored.where(F.col("shopper_id") % HELD_OUT == 0)
    if held_out.agg(F.count_distinct("label")).first()[0] == 2:
        log.info("area under the ROC curve of accounts held out: %.4f", area_under_roc(held_out))
    return scored.select("shopper_id", "label", "probability")
