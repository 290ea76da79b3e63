"""Aggregate measures with the warehouse's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of(c: str | Column) -> Column:
    """Exact integer sum divided by the count of non-NULL values; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col)).cast("double")


def sum_of(c: str | Column) -> Column:
    """Sum of non-NULL values as BIGINT; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("long")


def rows() -> Column:
    """Row count, NULLs included."""
    return F.count(F.lit(1))
