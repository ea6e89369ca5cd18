"""Removing passages that an earlier document already holds, by De Bruijn compaction.

Every window of 13 consecutive words is an edge of a De Bruijn graph, leading from its first 12
words to its last 12. The passages that documents share are paths in that graph:

1. Windows are listed by their lowest run of four words, which a repeated window has in common
   with its copies. Windows whose lowest run stands in one document only are left out here.
2. The other windows become edges with their documents and successors. An edge that is always
   followed by the same next one, which follows nothing else, is joined to it; the coordinates
   in the first document that holds them put the edges of such an unbranched path in order, and
   it is compacted into its first edge.
3. A join with the places of first edges gives the repeated spans of all documents: a path runs
   on in full wherever it begins.

Only hashes, places and lengths are shuffled, apart from one pass of the texts to the places of
shared windows and one to the spans to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.llm.words import WordHasher, encoded, slices
from shoplake.sources.tables import read_table

WINDOW = 13
ANCHOR = 4


def row_key() -> Column:
    """Identifies a row of (doc_id, text); only equal rows share it."""
    return F.xxhash64("doc_id", "text")


def anchored_windows(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, row, doc_id, first, windows): runs of windows with the same lowest short run of words."""
    span = window - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = encoded(batch.column("text"))
            for start, end in slices(texts):
                words = hasher.words(texts[start:end])
                short = hasher.runs(words.hashes, ANCHOR)
                if len(short) < span:
                    continue
                lowest = short[: len(short) - span + 1].copy()
                for i in range(1, span):
                    np.minimum(lowest, short[i : i + len(lowest)], out=lowest)
                owner = np.repeat(np.arange(end - start), np.diff(words.bounds))[: len(lowest)]
                place = np.arange(len(lowest))
                inside = np.flatnonzero(place + window <= words.bounds[owner + 1])
                lowest, owner, place = lowest[inside], owner[inside], place[inside]
                if not len(lowest):
                    continue
                new = np.flatnonzero((lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1])) + 1
                heads = np.concatenate(([0], new))
                of = pa.array(owner[heads] + start)
                columns = [
                    pa.array(lowest[heads].view(np.int64)), batch.column("row").take(of), batch.column("doc_id").take(of),
                    pa.array(place[heads] - words.bounds[owner[heads]]), pa.array(np.diff(np.append(heads, len(lowest)))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "row", "doc_id", "first", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor long, row long, doc_id {kind}, first long, windows long")


def edges_at(docs: DataFrame, window: int) -> DataFrame:
    """(row, doc_id, first, edges): hashes of the consecutive windows in the ``ranges`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = encoded(batch.column("text"))
            for i, text in enumerate(texts):
                edges = hasher.runs(hasher.words([text]).hashes, window)
                shared = np.zeros(len(edges) + 2, np.int8)
                for r in batch.column("ranges")[i].as_py():
                    shared[r["first"] + 1 : r["first"] + r["windows"] + 1] = 1
                steps = np.diff(shared)
                firsts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
                of = pa.array(np.full(len(firsts), i))
                lists = pa.array([edges[a:b].view(np.int64) for a, b in zip(firsts, ends)], pa.list_(pa.int64()))
                columns = [batch.column("row").take(of), batch.column("doc_id").take(of), pa.array(firsts), lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "first", "edges"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, doc_id {kind}, first long, edges array<long>")


def compacted(edges: DataFrame) -> DataFrame:
    """(head, length, first_doc): the unbranched paths of the edges that several documents hold.

    ``edges`` has a row for each place: edge, next (null where none follows), doc_id, first. Two
    edges are joined where one is always followed by the other and both have as many places.
    Such a path stands in one piece in the first document that holds it, so the places there
    put its edges in order.
    """
    known = edges.groupBy("edge").agg(
        F.count(F.lit(1)).alias("places"), F.count("next").alias("followed"), F.min("next").alias("next"),
        F.max("next").alias("last"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        F.min_by("first", "doc_id").alias("place"),
    )
    known = known.where("first_doc < last_doc").withColumn("always", F.expr("if(followed = places and next = last, next, null)"))
    along = Window.partitionBy("first_doc").orderBy("place")
    before = lambda column: F.lag(column).over(along)
    joined = (before("always") == F.col("edge")) & (before("places") == F.col("places")) & (before("place") == F.col("place") - 1)
    marked = known.withColumn("starts", F.when(joined, 0).otherwise(1)).withColumn("path", F.sum("starts").over(along))
    heads = F.max(F.when(F.col("starts") == 1, F.col("edge")))  # each path has one edge that starts it
    return marked.groupBy("first_doc", "path").agg(heads.alias("head"), F.count(F.lit(1)).alias("length")).drop("path")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, doc_id, first, words, first_doc): word spans of ``docs`` (row, doc_id, text) that ``first_doc`` holds too.

    ``first_doc`` is the smallest doc_id with the span and smaller than the span's own.
    """
    known = docs.where("doc_id is not null")
    anchors = anchored_windows(known, window)
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = saved(shared.where("low < high").select("anchor"), "anchors")
    ranges = anchors.drop("doc_id").join(shared, "anchor", "left_semi")
    ranges = saved(ranges.groupBy("row").agg(F.collect_set(F.struct("first", "windows")).alias("ranges")), "ranges")
    places = saved(edges_at(known.join(ranges, "row"), window), "places")

    each = places.select("row", "doc_id", "first", "edges", F.posexplode("edges").alias("i", "edge"))
    each = each.select("row", "doc_id", (F.col("first") + F.col("i")).alias("first"), "edge", F.get("edges", F.col("i") + 1).alias("next"))
    paths = saved(compacted(each), "compacted")
    spans = each.drop("next").join(paths, each["edge"] == paths["head"]).where("first_doc < doc_id")
    return spans.select("row", "doc_id", "first", (F.col("length") + window - 1).alias("words"), "first_doc")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept.

    A word goes if it lies in a window of ``window`` words that also starts in a document with a
    smaller doc_id, as the documents came in; ``kept`` holds the others, joined by one space.
    Null text has no words. A document without an id neither loses words nor takes any from others.
    """
    docs = docs.select(row_key().alias("row"), "doc_id", "text")
    spans = repeated_spans(docs, window).groupBy("row").agg(F.collect_set(F.struct("first", "words")).alias("spans"))
    spans = saved(spans, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(encoded(batch.column("text")), batch.column("spans").to_pylist()):
                words = text.split()
                keep = np.ones(len(words), bool)
                for s in spans or ():
                    keep[s["first"] : s["first"] + s["words"]] = False
                left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
            made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "row", "left").mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
