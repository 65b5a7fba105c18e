"""Customer segments from recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecalc import epoch_micros
from quarry.operators.asof import asof_join_broadcast
from quarry.operators.ranges import equal_share_bounds
from quarry.plans.common import fx_rates, orders_normalised
from quarry.session import checkpoint_root

SCORES = 5


def shopper_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buying account with its last order, orders and spend, each scored from 1 to 5.

    A score is 1 plus the number of whole fifths of the accounts that have a lower value, so
    accounts with equal values have equal scores.  Accounts are never ranked in one place: four
    bounds per figure, found from counts of its values, decide all scores.  Spend is summed in
    decimals, so it does not depend on the order of the sum.
    """
    checkpoint_root(spark)
    orders = asof_join_broadcast(
        orders_normalised(spark, root).where(F.col("shopper_id").isNotNull()).select("shopper_id", "placed_at", "currency", "total_amount"),
        fx_rates(spark, root), left_key="currency", right_key="currency", left_time="placed_at", right_time="rate_at", payload=["usd_per_unit"])
    usd = F.col("total_amount") * F.col("usd_per_unit").cast("decimal(24,12)")
    accounts = (orders.groupBy("shopper_id").agg(
        F.max("placed_at").alias("last_order_at"), F.count(F.lit(1)).alias("n_orders"),
        F.round(F.coalesce(F.sum(usd), F.lit(0)), 2).cast("decimal(22,2)").alias("spend_usd")).checkpoint())

    figures = {"r_score": epoch_micros("last_order_at"), "f_score": F.col("n_orders"), "m_score": F.col("spend_usd")}
    as_number = {name: c.cast("decimal(24,2)") for name, c in figures.items()}
    values = accounts.select(F.explode(F.array(*(F.struct(F.lit(name).alias("figure"), c.alias("value")) for name, c in as_number.items()))).alias("v"))
    bounds = {name: [] for name in figures}
    for row in equal_share_bounds(values.select("v.*"), "figure", "value", SCORES).collect():      # at most 15 rows
        bounds[row.figure].append((row.part, row.low))

    def score(name: str):
        steps = [F.when(as_number[name] >= F.lit(low), part + 1).otherwise(1) for part, low in bounds[name]]
        return F.greatest(F.lit(1), F.lit(1), *steps).cast("int").alias(name)

    return accounts.select("shopper_id", "last_order_at", "n_orders", "spend_usd", *map(score, figures))


_TRIM = "' ' || chr(9)"
_SCORE = "CAST(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER () AS INTEGER)"

SHOPPER_RFM_SCORES_SQL = f"""
WITH o AS (SELECT shopper_id, placed_at, upper(trim(currency, {_TRIM})) AS currency, total_amount FROM shop_orders WHERE shopper_id IS NOT NULL),
     f AS (SELECT DISTINCT upper(trim(currency, {_TRIM})) AS currency, rate_at, usd_per_unit FROM fx_rates),
     a AS (SELECT shopper_id, max(placed_at) AS last_order_at, count(*) AS n_orders,
                  CAST(round(coalesce(sum(total_amount * CAST(usd_per_unit AS DECIMAL(20,12))), 0), 2) AS DECIMAL(22,2)) AS spend_usd
           FROM o ASOF LEFT JOIN f ON o.currency = f.currency AND o.placed_at >= f.rate_at GROUP BY 1)
SELECT shopper_id, last_order_at, n_orders, spend_usd, {_SCORE.format("last_order_at")} AS r_score,
       {_SCORE.format("n_orders")} AS f_score, {_SCORE.format("spend_usd")} AS m_score
FROM a
"""
