"""Exact top-k search by inner product, with a uniform threshold in three phases.

A score is a sum of partial scores over slices of the dimensions.

1. Each block of vectors lists, for every query, the highest partial scores of each slice and
   adds up those vectors in full. The k-th highest sum found anywhere is a safe cutoff: at least
   k vectors reach it.
2. The cutoffs go back to the blocks with their queries. A vector that reaches the cutoff has a
   partial score of at least cutoff / slices somewhere, so only those entries are collected.
3. The entries are added up in full, and the k best per query are returned.

Vectors and queries meet block by block, so memory depends on the block sizes alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.sources.tables import read_table

SLICES = 4
BLOCK = 4096
QUERIES = 1024


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors (id, vector) as blocks (dims, ids, vectors), one row each."""
    for batch in batches:
        ids, vectors = batch.column("id").to_numpy(zero_copy_only=False), batch.column("vector")
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(sizes):
            own = np.flatnonzero(sizes == dims)
            flat = vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), dims)
            for first in range(0, len(own), BLOCK):
                part = slice(first, first + BLOCK)
                row = [int(dims), ids[own[part]].astype("<i8").tobytes(), flat[part].astype("<i8").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["dims", "ids", "vectors"])


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """One matrix (queries x vectors) for each slice of the dimensions."""
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    kind = np.float64 if limit < 2**53 else np.int64  # products of doubles are exact below 2^53
    cuts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return [(queries[:, c].astype(kind) @ vectors[:, c].astype(kind).T).astype(np.int64) for c in cuts]


def entries(k: int, choose: Callable) -> Callable:
    """For mapInArrow over pairs of blocks: (query_id, vec_id, score) of the k best chosen entries of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                asked = np.array(row["query_vectors"], np.int64).reshape(len(row["query_ids"]), row["dims"])
                ids = np.frombuffer(row["ids"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), row["dims"])
                parts = partial_scores(asked, vectors)
                total = sum(parts)
                found = ([], [], [])
                for q, (query, cutoff) in enumerate(zip(row["query_ids"], row["cutoffs"], strict=True)):
                    near = choose([p[q] for p in parts], cutoff)
                    near = near[ids[near] != query]
                    near = near[np.lexsort((ids[near], -total[q, near]))[:k]]
                    for column, values in zip(found, (np.full(len(near), query), ids[near], total[q, near]), strict=True):
                        column.append(values)
                arrays = [pa.array(np.concatenate(c), pa.int64()) for c in found]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    return run


def best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank (from 1), vec_id, score.

    Both tables hold (id long, vector array<long>). A query is not compared with the vector of
    its own id, nor with vectors of another length. Ties go to the smaller vec_id. Rows with a
    null id, a null vector or a null component take no part; a query with fewer than ``k``
    others gets them all.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    pack = lambda df: df.where(whole).mapInArrow(packed, "dims long, ids binary, vectors binary")
    queries = queries.where(whole).withColumn("dims", F.size("vector").cast("long"))
    groups = math.ceil(queries.count() / QUERIES) or 1
    shares = math.ceil(vectors.count() / (8 * BLOCK)) or 1
    asked = saved(
        queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")), "queries"
    )
    blocks = pack(vectors).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def against(cutoffs: DataFrame, choose: Callable) -> DataFrame:
        """The chosen entries of every block of vectors with every group of queries."""
        sides = cutoffs.groupBy("part", "dims").agg(F.collect_list(F.struct("id", "cutoff", "vector")).alias("q"))
        sides = sides.select(
            "part", "dims", F.col("q.id").alias("query_ids"), F.col("q.cutoff").alias("cutoffs"),
            F.flatten("q.vector").alias("query_vectors"),
            F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        )
        met = blocks.join(sides, ["part", "share", "dims"]).drop("part", "share")
        return met.mapInArrow(entries(k, choose), "query_id long, vec_id long, score long")

    def highest(parts: list[np.ndarray], _: int) -> np.ndarray:
        most = min(k + 1, len(parts[0]))  # one more, as the query's own vector may be among them
        return np.unique(np.concatenate([np.argpartition(-p, most - 1)[:most] for p in parts]))

    def sufficient(parts: list[np.ndarray], cutoff: int | None) -> np.ndarray:
        if cutoff is None:  # fewer than k vectors were found: all are needed
            return np.arange(len(parts[0]))
        return np.flatnonzero(np.any([p * len(parts) >= cutoff for p in parts], axis=0))

    first = against(asked.withColumn("cutoff", F.lit(None).cast("long")), highest)
    cutoffs = best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    return best(against(asked.join(cutoffs, "id", "left"), sufficient), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, over components in steps of 1/256."""
    table = read_table(spark, root, "embeddings")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(f"embedding is not null and {finite}").select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_k(vectors, vectors.where("id % 50 = 0"))
