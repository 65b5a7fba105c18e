"""Evaluation of the A/B experiments in the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.jsonprops import is_json_object
from quarry.plans.common import typed_events


def _string_member(parsed: Column, path: str) -> Column:
    """The string at ``path`` of a parsed JSON value; null for numbers and everything else."""
    value = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(parsed, path, "string"))


def experiment_results(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, buyers after exposure, their rate and its significance per experiment and variant.

    An event whose properties name an experiment and a variant exposes its account.  Accounts
    exposed to several variants of an experiment are left out of it.  An account has converted if
    its latest purchase is not before its first exposure, so both sides shrink to a row per
    account before they are joined; replayed events change nothing.  ``z_score`` compares the
    rate with that of all other variants of the experiment together.
    """
    events = typed_events(spark, root, "user_id", "event_ts", "event_type", "props").where(F.col("user_id").isNotNull())
    parsed = F.try_parse_json("props")
    # As the result of a generator, the properties are parsed once and not again for the filters.
    exposures = (events.select("user_id", "event_ts", "props", F.explode_outer(F.array(F.struct(
                     _string_member(parsed, "$.ab.exp").alias("experiment"), _string_member(parsed, "$.ab.variant").alias("variant")))).alias("ab"))
                 .where(F.col("ab.experiment").isNotNull() & F.col("ab.variant").isNotNull()).where(is_json_object("props"))
                 .groupBy("user_id", "ab.experiment", "ab.variant").agg(F.min("event_ts").alias("exposed_at"))
                 .groupBy("user_id", "experiment").agg(F.count(F.lit(1)).alias("variants"), F.min("variant").alias("variant"), F.min("exposed_at").alias("exposed_at"))
                 .where(F.col("variants") == 1))
    purchases = events.where(F.col("event_type") == "purchase").groupBy("user_id").agg(F.max("event_ts").alias("last_purchase"))
    converted = F.count_if(F.col("last_purchase") >= F.col("exposed_at"))
    results = (exposures.join(purchases, "user_id", "left").groupBy("experiment", "variant")
               .agg(F.count(F.lit(1)).alias("n_accounts"), converted.alias("n_converted")))

    whole = Window.partitionBy("experiment")        # a row per variant
    n, c = F.col("n_accounts"), F.col("n_converted")
    others, p = F.col("all_accounts") - n, F.col("all_converted") / F.col("all_accounts")
    error = F.sqrt(p * (1 - p) * (1 / n + F.try_divide(F.lit(1.0), others)))
    z = F.try_divide(F.col("rate") - F.try_divide(F.col("all_converted") - c, others), error)
    return (results.withColumns({"rate": c / n, "all_accounts": F.sum(n).over(whole), "all_converted": F.sum(c).over(whole)})
            .select("experiment", "variant", "n_accounts", "n_converted", "rate", z.alias("z_score")))


EXPERIMENT_RESULTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_ts, lower(trim(event_type, ' ' || chr(9))) AS kind,
                  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract(props, '$.ab') END AS ab
           FROM web_events WHERE user_id IS NOT NULL),
     x AS (SELECT user_id, ab ->> '$.exp' AS experiment, count(DISTINCT ab ->> '$.variant') AS variants,
                  min(ab ->> '$.variant') AS variant, min(event_ts) AS exposed_at
           FROM e WHERE json_type(ab, '$.exp') = 'VARCHAR' AND json_type(ab, '$.variant') = 'VARCHAR' GROUP BY 1, 2),
     c AS (SELECT x.*, EXISTS (SELECT 1 FROM e WHERE e.user_id = x.user_id AND kind = 'purchase' AND event_ts >= exposed_at) AS bought
           FROM x WHERE variants = 1),
     r AS (SELECT experiment, variant, count(*) AS n_accounts, count(*) FILTER (WHERE bought) AS n_converted FROM c GROUP BY 1, 2),
     t AS (SELECT *, n_converted / n_accounts AS rate, sum(n_accounts) OVER w - n_accounts AS n, sum(n_converted) OVER w - n_converted AS k,
                  sum(n_converted) OVER w / sum(n_accounts) OVER w AS p FROM r WINDOW w AS (PARTITION BY experiment))
SELECT experiment, variant, n_accounts, n_converted, rate,
       CASE WHEN n > 0 AND p > 0 AND p < 1 THEN (rate - k / n) / sqrt(p * (1 - p) * (1 / n_accounts + 1 / n)) END AS z_score
FROM t
"""
