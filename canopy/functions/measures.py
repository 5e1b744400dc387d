"""Aggregate measures with stable numeric definitions.

Means are the exact decimal sum divided by the count in double precision, so
they do not depend on the order rows are combined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean(col: Column | str) -> Column:
    """``sum / count`` as a double; null when there is no non-null value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def mean_where(cond: Column, col: Column | str) -> Column:
    """Mean of ``col`` over rows meeting ``cond``."""
    c = F.col(col) if isinstance(col, str) else col
    return mean(F.when(cond, c))


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``left``.

    ``right`` comes from a global aggregate, so its size is exactly one row and a
    broadcast of it is safe.
    """
    key = "__one"
    return (
        left.withColumn(key, F.lit(1))
        .join(F.broadcast(right.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
