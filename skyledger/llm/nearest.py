"""Approximate nearest neighbours: probed lists with an adaptive scan of the dimensions.

Vectors are dealt out to lists by their nearest centroid, and a query looks into the
lists nearest to it.  Within a list all vectors are rotated at random, so that a few
dimensions already estimate the whole distance, and are read in blocks of columns.
After each block a hypothesis test compares the distance so far with that of the
query's k-th neighbour: candidates that are almost surely farther are given up early,
the rest are measured in full.

The largest inner product is the smallest distance once every vector has one more
component that brings it to the length of the longest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common import stage

#: The centroids are fitted on this many distinct vectors at most; every vector is indexed.
SAMPLE_VECTORS = 20_000
MAX_LISTS = 1024
#: Lists are split into groups of about this many vectors and queries.
_VECTORS_AT_ONCE = 20_000
_QUERIES_AT_ONCE = 5_000
_COLUMNS = 16
#: Allowed error of the estimated distance, in standard deviations.
_DOUBT = 2.1

_FOUND = "query_id long, ids array<long>, score double"


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: float = 0.85, seed: int = 7) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a query's own vec_id is not among its
    neighbours.  ``probes`` is the share of the lists that a query looks into, and it looks
    into more if they hold few vectors.  Vectors without clusters need a large share.  Returns query_id, rank (from 1), vec_id and
    score (the inner product in double precision); ties go to the smaller vec_id.

    Vectors that are null, zero, of unusual length, or hold null, NaN or infinite
    components take no part, nor do rows without vec_id.  Equal vectors are searched once
    and count with their ``k + 1`` smallest ids, which is all a result can need.
    """
    usable = vectors.select("vec_id", "embedding").filter(_usable(F.col("embedding"))).filter("vec_id is not null")
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = F.size("embedding") == sizes[0]["n"]
    of_one = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        usable.filter(usual).distinct().withColumn("_n", F.row_number().over(of_one)).filter(F.col("_n") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = stage(distinct, "distinct-vectors")
    index = _Index.fitted(distinct, seed)

    listed = stage(distinct.withColumn("list", index.nearest_list(F.col("embedding"))), "listed-vectors")
    held = {row["list"]: row["count"] for row in listed.groupBy("list").count().collect()}  # at most MAX_LISTS
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").filter(_usable(F.col("embedding"))).filter(usual)
    asked = asked.filter("query_id is not null").distinct()
    asked = stage(asked.withColumn("list", F.explode(index.probed_lists(F.col("embedding"), held, probes, 10 * k))), "probes")
    asking = {row["list"]: row["count"] for row in asked.groupBy("list").count().collect()}

    # A full list is searched in parts: each part of its vectors meets each part of its queries.
    parts = [(i, -(-n // _VECTORS_AT_ONCE), -(-asking.get(i, 1) // _QUERIES_AT_ONCE)) for i, n in held.items()]
    parts = F.broadcast(vectors.sparkSession.createDataFrame(parts, "list int, _v int, _q int"))
    own, every = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = listed.join(parts, "list").withColumn("v", own("embedding", F.col("_v"))).withColumn("q", every("_q"))
    right = asked.join(parts, "list").withColumn("q", own("query_id", F.col("_q"))).withColumn("v", every("_v"))
    found = (
        left.select("list", "v", "q", "embedding", "ids").groupBy("list", "v", "q")
        .cogroup(right.select("list", "v", "q", "query_id", "embedding").groupBy("list", "v", "q"))
        .applyInArrow(_search(index, k), _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


class _Index:
    """Centroids, rotation and the greatest length of a vector."""

    def __init__(self, centroids: np.ndarray, rotation: np.ndarray, longest: float):
        self.centroids, self.rotation, self.longest = centroids, rotation, longest

    @staticmethod
    def fitted(distinct: DataFrame, seed: int) -> "_Index":
        squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        n, square = distinct.agg(F.count(F.lit(1)), F.max(squares)).first()
        drawn = distinct.select("embedding").orderBy(F.xxhash64("embedding", F.lit(seed)), "embedding").limit(SAMPLE_VECTORS)
        random = np.random.default_rng(seed)
        longest = float(np.sqrt(square))
        sample = _levelled(_matrix(drawn.toArrow()["embedding"]), longest)
        lists = int(np.clip(np.sqrt(n) / 8, 1, min(MAX_LISTS, len(sample))))
        centroids = sample[random.choice(len(sample), lists, replace=False)]
        for _ in range(10):
            near = _distances(sample, centroids).argmin(axis=1)
            count = np.bincount(near, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, sample)
            centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1], sample.shape[1])))[0]
        return _Index(centroids, rotation, longest)

    def nearest_list(self, vector: Column) -> Column:
        @F.arrow_udf("int")
        def nearest(vectors: pa.Array) -> pa.Array:
            return pa.array(_distances(_levelled(_matrix(vectors), self.longest), self.centroids).argmin(axis=1), pa.int32())

        return nearest(vector)

    def probed_lists(self, vector: Column, held: dict[int, int], share: float, least: int) -> Column:
        """The nearest lists: this share of them, and as many more as it takes to see ``least`` vectors."""
        sizes = np.array([held.get(i, 0) for i in range(len(self.centroids))])
        most = int(np.ceil(share * len(sizes)))

        @F.arrow_udf("array<int>")
        def probed(vectors: pa.Array) -> pa.Array:
            order = _distances(self.query(_matrix(vectors)), self.centroids).argsort(axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = ((np.arange(len(sizes)) < most) | (before < least)) & (sizes[order] > 0)
            return pa.array([row[keep] for row, keep in zip(order, wanted)], pa.list_(pa.int32()))

        return probed(vector)

    def query(self, vectors: np.ndarray) -> np.ndarray:
        """Queries at the length of the longest vector, which keeps the order of their inner products."""
        scaled = vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        return np.hstack([scaled, np.zeros((len(vectors), 1))])


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, without the part that is the same for a row of ``a``."""
    return (b**2).sum(axis=1) - 2 * a @ b.T


def _search(index: _Index, k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids, scores = [], [], []
        if len(vectors) and len(queries):
            own, asked = _matrix(vectors["embedding"]), _matrix(queries["embedding"])
            columns = Columns(_levelled(own, index.longest) @ index.rotation)
            turned = index.query(asked) @ index.rotation
            members = vectors["ids"].combine_chunks()
            for query, vector, at in zip(queries["query_id"].to_pylist(), asked, turned):
                near = columns.near(at, k + 1)
                score = own[near] @ vector
                best = _best(score, k + 1)
                ids.append(members.take(pa.array(near[best])))
                query_ids += [query] * len(best)
                scores.append(score[best])
        found = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int64()))
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "ids": found.cast(pa.list_(pa.int64())), "score": score})

    return search


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """The k best scores and all that tie with the last one."""
    if len(score) <= k:
        return np.arange(len(score))
    return np.flatnonzero(score >= np.partition(score, -k)[-k])


class Columns:
    """Vectors of equal length in blocks of columns, with their squared length up to the end of each block."""

    def __init__(self, vectors: np.ndarray):
        cuts = range(0, vectors.shape[1], _COLUMNS)
        self.size = vectors.shape[1]
        self.blocks = [np.ascontiguousarray(vectors[:, c : c + _COLUMNS], np.float32) for c in cuts]
        self.lengths = np.cumsum([(b**2).sum(axis=1) for b in self.blocks], axis=0)

    def near(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k nearest to the query; the others are given up on the way."""
        query = query.astype(np.float32)
        parts = [query[c : c + _COLUMNS] for c in range(0, self.size, _COLUMNS)]
        lengths = np.cumsum([part @ part for part in parts])
        product = self.blocks[0] @ parts[0]
        rows = np.arange(len(product))
        if len(rows) <= k:
            return rows
        # The k most promising rows are measured in full: the k-th neighbour is no farther than the last of them.
        first = np.argpartition(self.lengths[0] - 2 * product, k - 1)[:k]
        whole = sum(block[first] @ part for block, part in zip(self.blocks, parts))
        limit = (self.lengths[-1][first] - 2 * whole).max() + lengths[-1]
        seen = len(parts[0])
        for n in range(1, len(parts)):
            product = product + (self.blocks[n] if len(rows) == len(self.blocks[n]) else self.blocks[n][rows]) @ parts[n]
            seen += len(parts[n])
            distance = self.lengths[n][rows] - 2 * product + lengths[n]
            # The share of the distance in ``seen`` of the rotated dimensions strays by this much.
            stray = _DOUBT * np.sqrt((1 - seen / self.size) / seen)
            may = distance * (self.size / seen) <= limit * (1 + stray) ** 2 + 1e-5 * lengths[-1]
            rows, product = rows[may], product[may]
        return rows
