"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order. A document's
virtual finish time is the source's words up to and including it, divided by the source's
target, so all sources reach their targets together at time 1. The queues are merged by
finish time and cut where the total budget is spent. A source that is wanted more than once
queues its documents again behind the first pass.

Running sums are taken in two steps, over totals of small ranges and then inside each range,
so that a source holding a third of all words is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.llm.words import WORD
from shoplake.sources.tables import read_table

ROWS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source of (source, source_size): its target in words.

    Sources in code point order, null last, take the ``weights`` in turn and divide ``share``
    times all words by them. A target stops at ``most`` times its source's words; the excess
    goes to the others by weight until none is above. There is one row per source, so these
    windows run over few rows.
    """
    cap = F.col("source_size") * F.lit(float(most))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    # Level: words per unit of weight. Sources fill up in the order of cap / weight; the first that
    # is not filled sets the level, and later ones would set a lower one.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(left / open_weight <= cap / F.col("weight"), left / open_weight)
    levels = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))
    return levels.select("source", "source_size", target.alias("target"))


def running_sum(rows: DataFrame, value: str, queue: list[str], spread: str, order: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of its queue up to its own ``order`` (ties count in full).

    ``spread`` numbers ranges of ``order``; each range is one group, whatever the queue holds.
    """
    keys = [*queue, spread]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*queue).orderBy(spread).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )
    same = [rows[k].eqNullSafe(starts[f"_{k}"]) for k in keys]
    inside = F.sum(value).over(Window.partitionBy(*keys).orderBy(order))
    return rows.join(starts, same).withColumn(name, F.col("_start") + inside).drop("_start", *[f"_{k}" for k in keys])


def ticket(seed: int, doc_id: str, text: str) -> Column:
    """A document's place in the shuffled queue; only equal rows share one."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: doc_id, ticket, source, size, source_size, target, times, taken.

    The mix holds ``share`` times the words of ``docs``, divided among the sources as in
    ``source_targets``. ``times`` is how often the mix takes the document (0 to ``most``) and
    ``taken`` the words that makes. Null text has no words and rows without a source form one
    source. Equal rows are taken alike, an empty table gives an empty plan, and reruns agree.
    """
    sized = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
            ticket(seed, doc_id, text).alias("ticket"),
        ),
        "mixing",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows, words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = math.ceil((rows + 1) / ROWS_PER_RANGE)

    place = (F.col("ticket") / F.lit(2.0**64) + F.lit(0.5)) * ranges
    served = running_sum(sized.withColumn("range", F.floor(place)), "size", ["source"], "range", "ticket", "served")
    targets = source_targets(per_source, weights, share, most).withColumnRenamed("source", "_source")
    queued = served.join(targets, served["source"].eqNullSafe(targets["_source"])).drop("_source", "range")
    finish = [
        F.coalesce(F.try_divide(F.col("served") + i * F.col("source_size"), F.col("target")), F.lit(0.0)) for i in range(most)
    ]
    queued = saved(queued.withColumn("finish", F.array(*finish)), "mixing")

    merged = queued.select("size", F.explode("finish").alias("finish"))
    merged = merged.withColumn("range", F.floor(F.col("finish") * ranges)).withColumn("all", F.lit(0))
    spent = running_sum(merged, "size", ["all"], "range", "finish", "spent").where(F.col("spent") <= share * words)
    end = spent.agg(F.max("finish")).first()[0]
    times = F.size(F.filter("finish", lambda f: f <= F.lit(end)))
    return queued.withColumn("times", times).withColumn("taken", times * F.col("size")).drop("served", "finish")


def mix_sources(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, seed=seed, doc_id=doc_id, text=text, **options).where("times > 0")
    plan = plan.select("doc_id", "ticket", "times").distinct()
    drawn = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), ticket(seed, doc_id, text).alias("own"))
    joined = drawn.join(plan, drawn["id"].eqNullSafe(plan["doc_id"]) & (F.col("own") == F.col("ticket")))
    return joined.select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")


def mix_plan_job(spark: SparkSession, root: str) -> DataFrame:
    plan = plan_mix(read_table(spark, root, "documents"))
    return plan.select("doc_id", F.col("size").cast("long"), "source_size", "target", F.col("taken").cast("long"))
