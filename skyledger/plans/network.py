"""The airport network formed by booked flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, hop_distances, pagerank


def _node_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Booking rows whose two ends are both known airports, as (src, dst)."""
    ids = airports.select(F.col("airport_id").alias("_id")).distinct()
    e = flights.select(F.col("airport_src").alias("src"), F.col("airport_dst").alias("dst"))
    e = e.join(ids.withColumnRenamed("_id", "src"), "src", "left_semi")
    return e.join(ids.withColumnRenamed("_id", "dst"), "dst", "left_semi")


def route_connected_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports grouped into networks linked by booked flights, direction ignored."""
    edges = _node_edges(flights, airports).groupBy("src", "dst").agg(F.lit(1).alias("_one"))
    comp = connected_components(airports.select("airport_id"), edges, node="airport_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("airport_id", "component_id", "component_size")


def busiest_origin(flights: DataFrame, airports: DataFrame):
    """The airport with the most departing rows, wherever they go (lowest id on a tie), or None."""
    row = (
        flights.select(F.col("airport_src").alias("src"))
        .join(airports.select(F.col("airport_id").alias("src")), "src", "left_semi")
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("src").asc())
        .limit(1)
        .collect()
    )
    return row[0]["src"] if row else None


def airport_hop_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Fewest flights from the busiest departure airport to each airport."""
    edges = _node_edges(flights, airports).groupBy("src", "dst").agg(F.lit(1).alias("_one"))
    origin = busiest_origin(flights, airports)
    return hop_distances(airports.select("airport_id"), edges, origin, node="airport_id")


def airport_pagerank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """PageRank of airports in the seat-weighted route network (self-loops left out)."""
    weights = (
        _node_edges(flights, airports)
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return pagerank(airports.select("airport_id"), weights, node="airport_id")
