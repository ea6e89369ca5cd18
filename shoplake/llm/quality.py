"""Quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: only documents marked good are trusted; the rest of the corpus
is a blend of good and bad ones in an estimated proportion (the class prior). A logistic model
over the shape of a text (how its words, marks and lines are spread, never which document or
source it is) minimises the non-negative unbiased risk: the part of the risk on bad documents
is the risk on unlabelled text less the good share of it, and is not let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import WordHasher, encoded, slices
from shoplake.sources.tables import read_table

#: Most rows of each kind that the model is fitted on; every document is scored.
FIT_ROWS = 20_000
FEATURES = 12
#: Documents with a lower score are rejected.
LEAST_SCORE = 0.7

LETTER, DIGIT, MARK, UPPER = range(4)
KINDS = np.zeros((4, 256), bool)
KINDS[LETTER, [*range(65, 91), *range(97, 123), *range(128, 256)]] = True
KINDS[DIGIT, 48:58] = True
KINDS[UPPER, 65:91] = True
KINDS[MARK] = ~(KINDS[LETTER] | KINDS[DIGIT])
KINDS[MARK, [0x20, *range(0x09, 0x0E), *b".,;:!?'\"-()"]] = False


def shape(texts: list[bytes], hasher: WordHasher) -> np.ndarray:
    """Features of whole texts, one row each; a text without words has zeros only."""
    rows = np.zeros((len(texts), FEATURES), np.float64)
    for first, last in slices(texts):
        words = hasher.words(texts[first:last])
        raw = np.frombuffer(words.data, np.uint8)
        sums = np.zeros((4, len(raw) + 1), np.int64)
        np.cumsum(KINDS[:, raw], axis=1, out=sums[:, 1:])
        for i in range(last - first):
            a, b = words.bounds[i], words.bounds[i + 1]
            if a == b:
                continue
            starts, ends, hashes = words.starts[a:b], words.ends[a:b], words.hashes[a:b]
            lengths, n = ends - starts, b - a
            chars = lengths.sum()
            letters, digits, marks, upper = (sums[:, ends[-1]] - sums[:, starts[0]]) / chars
            marked = sums[MARK, ends] > sums[MARK, starts]
            bare = marked & (sums[LETTER, ends] == sums[LETTER, starts])
            _, counts = np.unique(hashes, return_counts=True)
            lines = texts[first + i].count(b"\n") + 1
            rows[first + i] = (
                letters, digits, marks, upper, marked.mean(), bare.mean(),
                (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0.0,
                counts.max() / n if n > 9 else 0.0, len(counts) / n**0.9, min(lengths.mean(), 40) / 10,
                np.log1p(n) / 10, min(lines / n, 1.0),
            )
    return rows


def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        rows = shape(encoded(batch.column("text")), hasher)
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("good"), values], ["good", "features"])


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good, from 0 to 1."""
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.02) -> Model:
    """Minimise prior * R(good as good) + max(0, R(unlabelled as bad) - prior * R(good as bad)).

    Logistic loss, Adam steps on all rows at once. While the second part is below zero its
    gradient is turned round, which undoes the overfitting that made it negative.
    """
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    add_one = lambda x: np.hstack([np.ones((len(x), 1)), np.clip((x - centre) / scale, -8, 8)])
    p, u = add_one(good), add_one(unlabelled)
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        bad_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        as_good = prior * ((sp - 1) @ p) / len(p)
        as_bad = su @ u / len(u) - prior * (sp @ p) / len(p)
        gradient = as_good + as_bad if bad_risk >= 0 else -as_bad
        gradient = gradient + 1e-4 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(centre, scale, w)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows (all, if there are fewer), chosen by a hash of doc_id, so reruns agree."""
    part = most / max(rows.count(), 1)
    return rows if part >= 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(part * (1 << 32)))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit on about ``fit_rows`` documents marked good and as many of any kind.

    ``labels`` holds (doc_id, quality); the class prior is the share of quality 1 in it. Rows
    with a null in either column teach nothing. If no document is marked good, nothing can be
    learned, and the model rejects nothing: it gives every text a score of 1.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("q"))
    total, positive = known.agg(F.count(F.lit(1)), F.sum(F.when(F.col("q") == 1, 1).otherwise(0))).first()
    trusted = sampled(known.where("q = 1"), fit_rows).select("doc_id", F.lit(True).alias("good"))
    anything = sampled(docs, fit_rows).select(F.lit(False).alias("good"), "text")
    marked = docs.join(F.broadcast(trusted), "doc_id").select("good", "text")  # bounded by fit_rows
    rows = marked.unionByName(anything).mapInArrow(features_of, "good boolean, features array<double>").toPandas()
    good = rows["good"].to_numpy(bool)
    if not good.any():
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.array([30.0] + FEATURES * [0.0]))
    x = np.stack(rows["features"].to_list())
    return fit(x[good], x[~good], min(positive / total, 0.99))


def score(text: str, model: Model) -> Column:
    """The probability, 0 to 1, that the text is good; null and empty texts score as one without words."""

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(shape([(t or "").encode() for t in texts], WordHasher())))

    return F.pandas_udf(of_texts, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept out of training to measure the classifier on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def train_on_tables(spark: SparkSession, root: str) -> Model:
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return train(docs.where(~held_out()), labels.where(~held_out()))


def quality_scores_job(spark: SparkSession, root: str, threshold: float = LEAST_SCORE) -> DataFrame:
    scored = read_table(spark, root, "documents").select("doc_id", score("text", train_on_tables(spark, root)).alias("score"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
