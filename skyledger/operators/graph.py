"""Iterative graph algorithms on DataFrames: components, hop distances, PageRank.

Each iteration is a join plus an aggregation.  Every iteration (or block of
iterations) ends in a reliable checkpoint in the shared folder, which cuts
the lineage and lets a lost executor be recovered from the last block.  The
convergence figure travels with the checkpoint job as an ``Observation``, so
an iteration costs one Spark job.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.sources.workspace import shared_dir


def _checkpoint_observed(df: DataFrame, name: str, metric) -> tuple[DataFrame, object]:
    obs = Observation(name)
    out = df.observe(obs, metric.alias("m")).checkpoint(eager=True)
    return out, obs.get["m"]


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct links in both directions, without self-loops."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id reachable from it (undirected).

    Min-label propagation with pointer jumping: each round a node takes the
    least label among itself and its neighbours, then the label of its label
    (labels are node ids of the same component and never exceed the node's
    own id, so this only shortens long chains); it stops when no label
    changes.  ``edges`` has columns ``src`` and ``dst``; ends that are not
    nodes are ignored.
    """
    shared_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("id")).distinct()
    links = (
        undirected_edges(edges)
        .join(ids.withColumnRenamed("id", "a"), "a", "left_semi")
        .join(ids.withColumnRenamed("id", "b"), "b", "left_semi")
        .checkpoint(eager=True)
    )
    labels = ids.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for i in count():
        offered = labels.join(links, labels["id"] == links["a"]).groupBy(F.col("b").alias("id")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offered, "id", "left").select(
            "id",
            F.col("label").alias("_before"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        parents = updated.select(F.col("id").alias("label"), F.col("label").alias("_grand"))
        jumped = updated.join(parents, "label", "left").select(
            "id", "_before", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
        )
        labels, moved = _checkpoint_observed(jumped, f"cc_{i}", F.count(F.when(F.col("label") < F.col("_before"), 1)))
        labels = labels.drop("_before")
        if not moved:
            break
    return labels.select(F.col("id").alias(node), F.col("label").alias("component_id"))


def hop_distances(nodes: DataFrame, edges: DataFrame, origin, node: str = "id") -> DataFrame:
    """Fewest directed edges from ``origin`` to each node; NULL when unreachable.

    Breadth-first search: each round expands the frontier by one hop through
    the distinct edges and drops nodes already reached.
    """
    shared_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("id")).distinct()
    links = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .distinct()
        .join(ids.withColumnRenamed("id", "a"), "a", "left_semi")
        .join(ids.withColumnRenamed("id", "b"), "b", "left_semi")
        .checkpoint(eager=True)
    )
    reached = ids.filter(F.col("id") == F.lit(origin)).select("id", F.lit(0).alias("hops")).checkpoint(eager=True)
    frontier = reached
    for i in count(1):
        nxt = (
            frontier.join(links, frontier["id"] == links["a"])
            .select(F.col("b").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(i).alias("hops"))
        )
        frontier, found = _checkpoint_observed(nxt, f"bfs_{i}", F.count(F.lit(1)))
        if not found:
            break
        reached = reached.unionByName(frontier).checkpoint(eager=True)
    return ids.join(reached, "id", "left").select(F.col("id").alias(node), F.col("hops").cast("int"))


def pagerank(
    nodes: DataFrame,
    weighted_edges: DataFrame,
    node: str = "id",
    damping: float = 0.85,
    tol: float = 1e-8,
    block: int = 6,
    edges_per_task: int = 500_000,
) -> DataFrame:
    """PageRank with uniform teleport and uniform redistribution of dangling mass.

    Solved in its linear-system form, x = d P'^T x + (1 - d)/N, where P' is
    the row-normalised weight matrix with empty rows for dangling nodes; the
    ranks are x scaled to sum to 1.  This form needs no global sum per
    iteration, so ``block`` iterations are chained in one plan before each
    checkpoint.  Stops when the largest relative change in a block's last
    iteration is below ``tol``; the remaining error is then about
    d / (1 - d) times that change.  ``weighted_edges`` has ``src``, ``dst``, ``w``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    weights = weighted_edges.select("src", "dst", F.col("w").cast("double").alias("weight")).checkpoint(eager=True)
    # Partitions sized to the edge count: a small graph iterates in few tasks.
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), weights.count() // edges_per_task + 1))
    # Nodes and transition probabilities are hash-partitioned once on the
    # node id; each iteration then joins without moving them and shuffles
    # only the per-node sums.
    ids = nodes.select(F.col(node).alias("id")).distinct().repartition(parts, "id").checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select(F.col("id").alias(node), F.lit(None).cast("double").alias("rank"))
    out_weight = weights.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    probs = (
        weights.join(out_weight, "src")
        .select(F.col("src").alias("id"), F.col("dst").alias("v"), (F.col("weight") / F.col("out_weight")).alias("p"))
        .repartition(parts, "id")
        .checkpoint(eager=True)
    )
    base = (1.0 - damping) / n

    zero = ids.select("id", F.lit(0.0).alias("c"))

    def step(x: DataFrame) -> DataFrame:
        # Every node receives at least a zero contribution, so one aggregation
        # per iteration yields all nodes.
        flow = x.join(probs, "id").select(F.col("v").alias("id"), (F.col("x") * F.col("p")).alias("c"))
        return flow.unionByName(zero).groupBy("id").agg((F.lit(base) + damping * F.sum("c")).alias("x"))

    x = ids.select("id", F.lit(base).alias("x"))
    for b in count():
        for _ in range(block - 2):
            x = step(x)
        x1 = step(x)
        x2 = step(x1)
        trio = (
            x2.join(x1.withColumnRenamed("x", "_x1"), "id").join(x.withColumnRenamed("x", "_x0"), "id")
            .withColumn("_d1", F.col("_x1") - F.col("_x0"))
            .withColumn("_d2", F.col("x") - F.col("_x1"))
        )
        # Aitken's delta-squared step per node removes the slowest geometric
        # error component; it is applied only where the last two changes
        # shrink with the same sign, and the stopping test always uses the
        # plain iterates, so it can speed up but not falsify convergence.
        ratio = F.try_divide(F.col("_d2"), F.col("_d1"))
        jump = F.when(
            (ratio > 0) & (ratio < 1),
            F.col("x") - F.try_divide(F.col("_d2") * F.col("_d2"), F.col("_d2") - F.col("_d1")),
        ).otherwise(F.col("x"))
        staged = trio.select("id", "x", jump.alias("_jump"), F.try_divide(F.abs(F.col("_d2")), F.col("x")).alias("_change"))
        staged, delta = _checkpoint_observed(staged, f"pagerank_{b}", F.max("_change"))
        if delta is None or delta < tol:
            x = staged.select("id", "x")
            break
        x = staged.select("id", F.col("_jump").alias("x"))
    total = x.agg(F.sum("x")).scalar()
    return x.select(F.col("id").alias(node), (F.col("x") / total).alias("rank"))
