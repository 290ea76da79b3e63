"""Surrogate-key lookups for facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A frequent id is cut into pieces of at most this part of a task's fair share of the rows.
PARTS = 8
#: A dimension of more rows is packed (see ``packed_keys``) or hashed in pieces, so that the fact is never sorted for the join; others are broadcast.
HASHED_ROWS = 1_000_000
#: A packed row holds the keys of two to the power of this neighbouring ids.
RANGE_BITS = 9
#: Packing has to leave at most one row for so many ids; up to so many times ``HASHED_ROWS`` they then take the room of a plain broadcast.
PACKED = 32


def lookup_key(
    fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, dim_key: str, as_name: str, frequent: DataFrame | None = None,
    large: bool = False,
) -> DataFrame:
    """Left-join ``dim`` to add ``as_name`` = the key of the dim row whose ``dim_col`` equals ``fact_col``.

    No fact row is dropped: a NULL or unmatched id gives a NULL key.  A dim id
    that occurs on several rows repeats the fact row once per match.  Spark
    picks the join strategy from the dimension's size.  With ``large`` (see
    ``is_large``) both sides are shuffled and only the dimension's parts are hashed.

    ``frequent`` (see ``frequent_ids``) names ids that are too frequent for one
    task.  Their rows, those without an id included, are dealt over several
    pieces, and the dimension's row is repeated once for each piece.
    """
    probe = "__lookup_" + as_name
    right = dim.select(F.col(dim_col).alias(probe), F.col(dim_key).alias(as_name))
    if frequent is None:
        right = right.hint("shuffle_hash") if large else right
        return fact.join(right, fact[fact_col] == right[probe], "left").drop(probe)
    row = F.xxhash64(*fact.columns)
    pieces = F.broadcast(frequent)  # at most PARTS ids for each shuffle partition
    dealt = (
        fact.join(pieces, fact[fact_col].eqNullSafe(pieces["__id"]), "left")
        .withColumn("__piece", F.pmod(row, F.coalesce("__pieces", F.lit(1))).cast("int")).drop("__id", "__pieces")
    )
    repeated = (
        right.join(pieces, right[probe] == pieces["__id"], "left")
        .select(probe, as_name, F.explode(F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1)).alias("__other"))
    )
    repeated = repeated.hint("shuffle_hash") if large else repeated
    matches = (dealt[fact_col] == repeated[probe]) & (dealt["__piece"] == repeated["__other"])
    return dealt.join(repeated, matches, "left").drop(probe, "__piece", "__other")


def lookup_growing_key(fact: DataFrame, source: DataFrame, dim: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``key`` from a dimension that grows with the business, by the id ``column`` that both tables have.

    Up to ``HASHED_ROWS`` rows the dimension is broadcast, and beyond that its
    packed keys, so the fact stays where it is.  Only for a dimension that
    cannot be packed is the fact shuffled, its frequent ids dealt over tasks;
    they are counted in ``source``, the table that the fact's rows come from.
    """
    if not is_large(dim):
        return lookup_key(fact, F.broadcast(dim), column, column, key, key)
    packed = packed_keys(dim, column, key)
    if packed is None:
        return lookup_key(fact, dim, column, column, key, key, frequent_ids(source, column), large=True)
    found = fact.join(F.broadcast(packed), F.shiftright(fact[column], RANGE_BITS) == packed["__range"], "left")
    place = F.try_element_at("__places", _place(F.col(column)))
    return found.withColumn(key, F.col("__first") + place).drop("__range", "__first", "__places")


def _place(number: Column) -> Column:
    return number.bitwiseAND((1 << RANGE_BITS) - 1).cast("smallint")


def packed_keys(dim: DataFrame, column: str, key: str) -> DataFrame | None:
    """The keys of whole-number ids in one row for each range of ids: the range's first key, and how far each id's key is from it.

    Ids and keys that grow together take four bytes for each id instead of
    some eighty.  None if an id repeats, if too few ids share a range, if keys
    of neighbouring ids lie far apart, or if there are too many ids to broadcast.
    """
    ids = dim.filter(F.col(column).isNotNull()).groupBy(F.shiftright(column, RANGE_BITS).alias("__range"))
    checked = ids.agg(
        F.count(F.lit(1)).alias("n"), F.size(F.collect_set(_place(F.col(column)))).alias("different"), (F.max(key) - F.min(key)).alias("span")
    )
    size = checked.agg(
        F.count(F.lit(1)).alias("ranges"), F.sum("n").alias("ids"), F.sum("different").alias("different"), F.max("span").alias("span")
    ).first()
    if not size["ranges"] or size["ids"] != size["different"] or size["span"] >= 1 << 15:
        return None
    if size["ranges"] * PACKED > size["ids"] or size["ids"] > PACKED * HASHED_ROWS:
        return None
    pair = F.shiftleft(key, RANGE_BITS).bitwiseOR(F.col(column).bitwiseAND((1 << RANGE_BITS) - 1))
    return ids.agg(F.min(key).alias("__first"), F.collect_list(pair).alias("pairs")).select(
        "__range", "__first",
        F.map_from_arrays(
            F.transform("pairs", _place), F.transform("pairs", lambda p: (F.shiftright(p, RANGE_BITS) - F.col("__first")).cast("smallint"))
        ).alias("__places"),
    )


def is_large(dim: DataFrame) -> bool:
    """Whether a dimension, which should be checkpointed as it is counted, has over ``HASHED_ROWS`` rows."""
    return dim.count() > HASHED_ROWS


def frequent_ids(rows: DataFrame, column: str) -> DataFrame | None:
    """Ids of ``column``, NULL included, with more rows than a part of a task's fair share, and into how many pieces to cut them.

    None if there are none.  Their number is bounded by the shuffle partitions, whatever the data.
    """
    spark = rows.sparkSession
    most = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = -(-rows.count() // most)
    counted = rows.groupBy(F.col(column).alias("__id")).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > size)
    found = counted.select("__id", F.ceil(F.col("__n") / F.lit(max(1, size))).cast("int").alias("__pieces"))
    ids = found.collect()
    return spark.createDataFrame(ids, found.schema) if ids else None
