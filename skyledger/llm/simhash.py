"""Near-duplicate documents by SimHash and BK-trees.

1. Each document gets a 64-bit fingerprint of its word shingles.  Documents
   with the same fingerprint are one entry from here on, so a text copied a
   million times costs no more than a single one.
2. The fingerprints are cut into five blocks of bits.  Two that differ in three
   bits at most agree in two blocks at least, so each of the ten pairs of blocks
   names a shard in which such a pair must meet.
3. Every shard is indexed as a BK-tree: a node's children are keyed by their
   Hamming distance to it.  A search follows only the edges whose key lies
   within the radius of its own distance to the node.  The trees of a task are
   built and searched level by level with NumPy.
4. A shard reports one link per fingerprint, to the least one it is connected
   with there, and not every pair.  Connected components join these links.

The more a text's copies differ, the more bits can flip, but these are the few
bits whose votes are close; so even a huge group of near copies has few
distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.common import stage
from skyledger.operators.graph import connected_components

_SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SHINGLES_AT_ONCE = 1 << 16
_QUERIES_AT_ONCE = 1 << 16
_BLOCK_BITS = (13, 13, 13, 13, 12)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, n, _SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + _SHINGLES_AT_ONCE], ends[k : k + _SHINGLES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(line[a:b], _SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def simhash(text: Column, words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return of(text)


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ by at most ``radius`` (0 to 3) bits, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group.  Null and empty texts have
    fingerprint 0 and are grouped like others.  A row without doc_id is grouped
    too, and has a null component_id if no other row of its group has a doc_id.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the shards find pairs that differ in 0 to 3 bits")
    prints = stage(docs.select("doc_id", simhash(F.col("text").cast("string"), words).alias("print")), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("_least")), "distinct-fingerprints")
    links = stage(_links(distinct.select("print"), radius), "fingerprint-links")
    ends = links.select(F.col("src").alias("print")).union(links.select("dst"))
    linked = connected_components(ends, links, node="print").withColumnRenamed("component_id", "_root")
    rooted = distinct.join(linked, "print", "left").withColumn("_root", F.coalesce("_root", "print"))
    groups = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    named = rooted.select("print", "_root").join(groups, "_root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints of a shard that lie within the radius."""
    blocks, shift = [], 64
    for i, bits in enumerate(_BLOCK_BITS):
        shift -= bits
        blocks.append(F.shiftrightunsigned("print", shift).bitwiseAND((1 << bits) - 1))
    pairs = combinations(range(len(blocks)), 2)
    keys = [F.shiftleft(F.lit(k).cast("long"), 26) + F.shiftleft(blocks[a], 13) + blocks[b] for k, (a, b) in enumerate(pairs)]
    shards = distinct.select(F.explode(F.array(*keys)).alias("shard"), "print")
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        shards.repartition(partitions, "shard")
        .sortWithinPartitions("shard", "print")
        .mapInArrow(_search(radius), "src long, dst long")
        .distinct()
    )


def _search(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, batch["shard"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            whole = np.searchsorted(shard, shard[-1])  # the last shard may go on in the next batch
            yield _linked(shard[:whole], prints[:whole], radius)
            shard, prints = shard[whole:], prints[whole:]
        yield _linked(shard, prints, radius)

    return search


def _linked(shard: np.ndarray, prints: np.ndarray, radius: int) -> pa.RecordBatch:
    """Each fingerprint with the least one that it is connected with in its shard, if there is a smaller one."""
    least = np.arange(len(prints))
    for a, b in BKForest(shard, prints.view(np.uint64)).pairs(radius):
        _union(least, a, b)
    moved = np.flatnonzero(least != np.arange(len(prints)))
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[least[moved]])], ["src", "dst"])


def _union(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i]; ``least`` points every member at its set's first one."""
    while True:
        x, y = least[a], least[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least[:] = least[least]


class BKForest:
    """One BK-tree per shard over distinct 64-bit fingerprints, in sorted order of shards.

    Node i is fingerprint i.  The edges lie in one sorted array of
    parent * 65 + distance, so the children within a range of distances are a slice.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        rows = np.arange(len(shard))
        new = np.ones(len(shard), bool)
        new[1:] = shard[1:] != shard[:-1]
        roots = rows[new]
        self.root = roots[np.cumsum(new) - 1] if len(rows) else rows
        edges, nodes = [], []
        parent = self.root
        left = rows != parent
        rows, parent = rows[left], parent[left]
        while len(rows):
            # Everything left below a node is dealt out by its distance; the first at each distance is the child.
            edge = parent * 65 + np.bitwise_count(prints[rows] ^ prints[parent])
            order = np.argsort(edge, kind="stable")
            rows, edge = rows[order], edge[order]
            new = np.ones(len(edge), bool)
            new[1:] = edge[1:] != edge[:-1]
            edges.append(edge[new])
            nodes.append(rows[new])
            parent = rows[new][np.cumsum(new) - 1]
            rows, parent = rows[~new], parent[~new]
        edge = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edge)
        self.edge, self.child = edge[order], (np.concatenate(nodes) if nodes else edge)[order]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of fingerprints of one shard within the radius, in portions."""
        for k in range(0, len(self.prints), _QUERIES_AT_ONCE):
            query = np.arange(k, min(k + _QUERIES_AT_ONCE, len(self.prints)))
            node = self.root[query]
            while len(query):
                distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (distance <= radius) & (node < query)
                yield query[near], node[near]
                first = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
                last = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), side="right")
                many = last - first
                query = np.repeat(query, many)
                at = np.arange(len(query)) + np.repeat(first - (np.cumsum(many) - many), many)
                node = self.child[at]


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Repeated rows count once.  Rows without doc_id cannot be told apart from each other and stay.
    """
    groups = near_duplicates(docs, words, radius)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter("doc_id is null")).select(*docs.columns)
