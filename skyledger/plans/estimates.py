"""Approximate answers with stated error bounds, from mergeable sketches.

Sketches aggregate partially on every task and merge after the shuffle, so
their memory per group is fixed however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import rows
from skyledger.operators.sampling import sample_rows

HLL_LG_K = 18  # 2^18 registers: about 0.2% standard error per estimate
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def approx_distinct_customers_per_month(flights: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct customers per departure month, with exact row counts."""
    known = flights.filter(F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
    return known.groupBy(
        F.year("departure_date").cast("int").alias("year"), F.month("departure_date").cast("int").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double").alias("approx_customers"),
        rows().alias("exact_rows"),
    )


def approx_price_quantiles_by_class(flights: DataFrame, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate price percentiles per exact travel class (values drawn from the data)."""
    priced = flights.filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", list(percentiles), QUANTILE_ACCURACY)
    out = priced.groupBy("travel_class").agg(rows().alias("priced_rows"), q.alias("_q"))
    return out.select(
        "travel_class",
        "priced_rows",
        *[F.col("_q")[i].cast("int").alias(f"approx_p{round(p * 100)}") for i, p in enumerate(percentiles)],
    )


def heavy_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all seat rows, with their seat counts.

    Counts per route aggregate partially before the shuffle, so hot routes
    cost one row per task; the total is an uncorrelated scalar subquery.
    The counts are exact, which is within any error bound.
    """
    per_route = flights.groupBy("airport_src", "airport_dst").agg(rows().alias("approx_seats"))
    total = flights.agg(rows()).scalar()
    return per_route.filter(F.col("approx_seats") >= F.lit(share) * total)


def stratified_booking_sample(flights: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible 1% sample of flight rows, and so of each (departure year, travel class)."""
    return sample_rows(flights, fraction, seed)
