"""Array arithmetic on embedding columns with higher-order built-ins (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_alternating(c: Column | str, magnitude: float) -> Column:
    """Dot product with the vector whose j-th entry is +magnitude for even j, -magnitude for odd j.

    The vector is generated from its rule inside the expression, so nothing is shipped with
    the task and any embedding length works.
    """
    vec = _col(c)
    signed = F.transform(vec, lambda x, j: x.cast("double") * F.when(j % 2 == 0, F.lit(magnitude))
                         .otherwise(F.lit(-magnitude)))
    return F.aggregate(signed, F.lit(0.0), lambda acc, x: acc + x)


def dot_with(c: Column | str, weights: list[float]) -> Column:
    """Dot product with a fixed vector given as a list of weights."""
    vec = _col(c)
    w = F.array(*[F.lit(float(x)) for x in weights])
    products = F.zip_with(vec, w, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
