"""Reproducible sampling of stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(table: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row of a stored Parquet table on its own with probability ``fraction``.

    The draw hashes the seed with the row and its position in its file, so copies
    of a row are drawn apart, and the same files give the same sample wherever
    they lie and however Spark splits them into tasks.  Every subset of the rows,
    such as a stratum, is sampled at the same fraction.  ``table`` must come
    straight from a read.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.row_index"), *table.columns)
    uniform = F.shiftrightunsigned(drawn, 11) / F.lit(float(2**53))
    return table.filter(uniform < fraction)
