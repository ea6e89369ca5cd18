"""Exact duplicate documents by content-defined chunk recipes.

Texts are equal when they are identical after replacing each run of white space by one
space. Each normalised text is cut into chunks after sentence ends, so a passage is cut alike
wherever it stands. Chunks are deduplicated to short identifiers, which are verified: the
distinct chunk texts are compared once, and no two of them may share an identifier. From then
on a document is its ordered list of identifiers, and only those lists are grouped and joined,
however long the documents are. Everything runs as built-in Spark functions.

Null text counts as empty, and all empty texts are equal. A null doc_id is larger than any
other. Rows that repeat a doc_id with an equal text are marked alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import SPACES
from shoplake.sources.tables import read_table

#: A chunk ends after the first sentence end beyond 256 characters, or at 4,096 characters.
CHUNK = r"(?s).{256,4094}?[.!?] |.{1,4096}"


def normalised(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space; null becomes empty."""
    runs = rf"[\x09-\x0D][{SPACES}]*|\x20[{SPACES}]+"  # a single space stays as it is
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, seed: int) -> list[Column]:
    """The two 64-bit halves of a chunk's identifier."""
    return [F.xxhash64(F.lit(2 * seed + half), chunk) for half in (0, 1)]


def verified_seed(docs: DataFrame, text: str = "text") -> int:
    """A seed under which no two different chunks of ``docs`` share an identifier.

    Chunks are combined before the shuffle, so a chunk that many documents hold moves once
    per task. With 128-bit identifiers the first seed practically always passes.
    """
    chunk = docs.select(F.explode(chunks(normalised(F.col(text)))).alias("chunk"))
    seed = 0
    while True:
        high, low = identifier(F.col("chunk"), seed)
        store = chunk.select(high.alias("high"), low.alias("low"), "chunk").distinct()
        if store.groupBy("high", "low").count().where("count > 1").isEmpty():
            return seed
        seed += 1


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id among equal texts, ``kept`` tells whether that is the
    row's own, and ``text_sha256`` is the digest of the normalised text. An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    seed = verified_seed(docs, text)
    clean = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("clean"))
    parts = clean.select("doc_id", F.sha2("clean", 256).alias("text_sha256"), chunks(F.col("clean")).alias("parts"))
    high, low = (F.transform("parts", part) for part in (lambda c: identifier(c, seed)[0], lambda c: identifier(c, seed)[1]))
    recipes = parts.select("doc_id", "text_sha256", F.concat(high, low).alias("recipe"))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest doc_id."""
    digest = "_text_sha256"
    keep = exact_duplicates(docs, doc_id, text).where("kept").select("doc_id", F.col("text_sha256").alias("digest"))
    marked = docs.withColumn(digest, F.sha2(normalised(F.col(text)), 256))
    same = marked[doc_id].eqNullSafe(keep["doc_id"]) & (marked[digest] == keep["digest"])
    return marked.join(keep, same, "left_semi").dropDuplicates([doc_id, digest]).drop(digest)


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(read_table(spark, root, "documents"))
