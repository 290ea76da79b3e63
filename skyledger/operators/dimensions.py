"""Dimension builders: Type 1 (current rows), Type 2 (versions) and a calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import calendar_attributes
from skyledger.operators.keys import with_surrogate_key


def type1_dimension(source: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """All source rows, rebuilt in full, with a gap-free key in ``order_by`` order.

    Rows sharing an id are kept (not merged) and numbered by their remaining
    columns, so a repeated id yields several dimension rows.
    """
    return with_surrogate_key(source, key, order_by)


def type2_dimension(
    history: DataFrame,
    key: str,
    natural_key: str,
    attributes: Sequence[str],
    version_col: str = "updated_at",
) -> DataFrame:
    """Number history versions by (natural key, version time) and flag the open ones.

    The validity columns become ``effective_date`` / ``expiry_date``;
    ``is_current`` is true exactly when the version has no end.
    """
    keyed = with_surrogate_key(history, key, [natural_key, version_col])
    return keyed.select(
        key,
        natural_key,
        *attributes,
        F.col("valid_from").alias("effective_date"),
        F.col("valid_to").alias("expiry_date"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def calendar_dimension(bounds: DataFrame, lower: str = "lo", upper: str = "hi") -> DataFrame:
    """One row per day from ``lower`` to ``upper`` inclusive, with calendar attributes.

    ``bounds`` has one row.  No rows come out when either bound is NULL or the
    bounds are reversed.  The number of days is bounded by the calendar, not
    by the data volume.
    """
    lo, hi = F.col(lower), F.col(upper)
    days = bounds.select(F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("full_date"))
    return days.select(*calendar_attributes(F.col("full_date")))
