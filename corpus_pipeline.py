"""Prepare the landed documents for training: filter, deduplicate, mix and tokenise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import bpe, exact_dedup, mixing, quality, similar
from shoplake.llm.storage import saved
from shoplake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = quality.train_on_tables(spark, root)
    return docs.where(quality.score("text", model) >= quality.LEAST_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that each source has its share of the words; some are drawn twice."""
    return mixing.mix_sources(docs)


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode(docs, bpe.vocabulary_file())


STAGES = [
    ("good_documents", good_documents),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("tokenised", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the table ``documents`` below ``root``; each is written before the next reads it.

    Null texts count as empty, repeated rows as copies; an empty table gives an empty result. Other columns
    pass through, whatever their names.
    """
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
