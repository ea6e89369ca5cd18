"""Graph operators on edge DataFrames: connected components and weighted PageRank.

Both iterate joins of an edge list with a per-node table until a fixed point, and
checkpoint the per-node table every round (to the folder named by
``spark.checkpoint.dir``) so that the lineage stays one round deep and a lost
executor only costs the current round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpointed, shared_dir

#: Links that one task folds at a time; it bounds the task's memory, not the graph.
LINKS_PER_TASK = 1 << 18


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def folded(edges: DataFrame, most: int) -> DataFrame:
    """(src, dst): fewer links that connect the same nodes, each partition folded into stars.

    A partition hangs its nodes onto the smallest one they reach inside it, and starts anew
    whenever it has seen ``most`` links.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, seen = {}, 0

        def root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        def stars() -> pa.RecordBatch:
            pairs = [(node, root(node)) for node in list(parent) if root(node) != node]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], kinds[i]) for i in (0, 1)], ["src", "dst"])

        for batch in batches:
            kinds = [column.type for column in batch.columns]
            for pair in zip(*(column.to_pylist() for column in batch.columns)):
                low, high = sorted(map(root, pair))
                parent[high] = low
                seen += 1
                if seen == most:
                    yield stars()
                    parent, seen = {}, 0
        if seen:
            yield stars()

    return edges.mapInArrow(fold, edges.schema)


def connected_components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node id it connects to.

    Each round first folds the links inside each partition, then joins the parts by alternating
    stars: a large star hangs every larger neighbour of a node onto the smallest node around it,
    a small star does so with the smaller neighbours. Both keep components whole, and whole parts
    merge each round, so long chains fold in a logarithmic number of rounds. It ends when the
    links left fit one task, which finishes them, or when a round changes no edge.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e, before = checkpointed(e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))), None
    while True:
        state = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.crc32(F.concat_ws(",", "src", "dst")))).first()
        if state[0] <= links_per_task:
            e = checkpointed(folded(e.coalesce(1), links_per_task + 1))
            break
        if state == before:
            break
        before, e = state, checkpointed(folded(e, links_per_task))
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        near = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = both.join(near, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), "low")
        large = large.unionByName(near.where(F.col("src") > F.col("low"))).distinct()
        low = large.groupBy("src").agg(F.min("low").alias("least"))
        small = large.join(low, "src").select(F.col("low").alias("src"), F.col("least").alias("dst"))
        small = small.unionByName(low.select("src", F.col("least").alias("dst"))).where(F.col("src") > F.col("dst"))
        e = checkpointed(small.distinct())
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return e.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7, max_rounds: int = 300
) -> DataFrame:
    """(node, rank) solving r_i = (1 - d)/N + d * sum_j r_j * w_ij / W_j on an undirected weighted graph.

    ``edges`` has src, dst, weight with each undirected edge listed once; W_j is the total
    weight at node j. Every node has an edge, so no rank leaks and the ranks sum to 1.
    Power iteration stops when no rank changes by more than ``rel_tol`` of its value, a
    criterion that stays meaningful however small the ranks get on large graphs. Ranks are merged
    with the edges and never broadcast, which would send them through the driver twice a round.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    totals = checkpointed(e.groupBy("src").agg(F.sum("weight").alias("total")))
    out = checkpointed(e.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    n, grand = totals.agg(F.count(F.lit(1)), F.sum("total")).first()
    # Without teleport the walk on an undirected graph is stationary at weighted degree, so
    # mixing that with the uniform teleport share starts close to the answer.
    start = F.lit((1 - damping) / n) + F.lit(damping) * F.col("total") / F.lit(grand)
    ranks = checkpointed(totals.select(F.col("src").alias("node"), start.cast("double").alias("rank")))
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        incoming = (
            out.join(ranks.hint("merge"), out["src"] == ranks["node"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        updated = incoming.select(
            F.col("dst").alias("node"), (F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("rank")
        )
        # Keep the previous rank beside the new one so convergence is read from the checkpoint.
        paired = checkpointed(updated.join(ranks.withColumnRenamed("rank", "old").hint("merge"), "node"))
        delta = paired.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
        ranks = paired.select("node", "rank")
        if delta is None or delta < rel_tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return ranks.withMetadata("rank", {"rounds": rounds})
