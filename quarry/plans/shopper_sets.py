"""Set comparisons of the accounts that ordered in two months.

Each side is reduced to distinct accounts with a map-side combined aggregate before the
semi or anti join, so an account with very many orders (a reseller) costs one row per task,
not one row per order, in the shuffle.  The multiset forms use Spark's INTERSECT ALL and
EXCEPT ALL, which Spark itself plans as per-account counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import shop_orders


def _month_range(month: str) -> tuple[str, str]:
    y, m = (int(x) for x in month.split("-"))
    start = date(y, m, 1)
    end = date(y + (m == 12), m % 12 + 1, 1)
    return f"{start} 00:00:00", f"{end} 00:00:00"


def month_accounts(spark: SparkSession, root: str, month: str) -> DataFrame:
    """One row per order placed in ``month`` (``YYYY-MM``) by a known account: its shopper_id."""
    lo, hi = _month_range(month)
    t = F.col("placed_at")
    return (shop_orders(spark, root)
            .where(F.col("shopper_id").isNotNull() & (t >= F.to_timestamp_ntz(F.lit(lo))) & (t < F.to_timestamp_ntz(F.lit(hi))))
            .select("shopper_id"))


def shoppers_both_months(spark: SparkSession, root: str, first: str = "2025-01", second: str = "2025-02") -> DataFrame:
    """Accounts with at least one order in each of the two months."""
    a = month_accounts(spark, root, first).distinct()
    b = month_accounts(spark, root, second).distinct()
    return a.join(b, "shopper_id", "left_semi")


def shoppers_either_month(spark: SparkSession, root: str, first: str = "2025-01", second: str = "2025-02") -> DataFrame:
    """Accounts with at least one order in either month."""
    return month_accounts(spark, root, first).unionByName(month_accounts(spark, root, second)).distinct()


def shoppers_january_only(spark: SparkSession, root: str, first: str = "2025-01", second: str = "2025-02") -> DataFrame:
    """Accounts with an order in the first month and none in the second."""
    a = month_accounts(spark, root, first).distinct()
    b = month_accounts(spark, root, second).distinct()
    return a.join(b, "shopper_id", "left_anti")


def shopper_months_intersect_all(spark: SparkSession, root: str, first: str = "2025-01",
                                 second: str = "2025-02") -> DataFrame:
    """Multiset intersection: an account with a and b orders appears min(a, b) times."""
    return month_accounts(spark, root, first).intersectAll(month_accounts(spark, root, second))


def shopper_months_except_all(spark: SparkSession, root: str, first: str = "2025-01",
                              second: str = "2025-02") -> DataFrame:
    """Multiset difference: an account with a and b orders appears max(a - b, 0) times."""
    return month_accounts(spark, root, first).exceptAll(month_accounts(spark, root, second))


_JAN = ("SELECT shopper_id FROM shop_orders WHERE shopper_id IS NOT NULL "
        "AND placed_at >= TIMESTAMP '2025-01-01' AND placed_at < TIMESTAMP '2025-02-01'")
_FEB = ("SELECT shopper_id FROM shop_orders WHERE shopper_id IS NOT NULL "
        "AND placed_at >= TIMESTAMP '2025-02-01' AND placed_at < TIMESTAMP '2025-03-01'")

SHOPPERS_BOTH_MONTHS_SQL = f"{_JAN} INTERSECT {_FEB}"
SHOPPERS_EITHER_MONTH_SQL = f"{_JAN} UNION {_FEB}"
SHOPPERS_JANUARY_ONLY_SQL = f"{_JAN} EXCEPT {_FEB}"
SHOPPER_MONTHS_INTERSECT_ALL_SQL = f"{_JAN} INTERSECT ALL {_FEB}"
SHOPPER_MONTHS_EXCEPT_ALL_SQL = f"{_JAN} EXCEPT ALL {_FEB}"
