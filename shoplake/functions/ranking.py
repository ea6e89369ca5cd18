"""Order statistics without a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one task.
These helpers split the value range into buckets at approximate quantiles, rank
inside each bucket in parallel and add the exact count of all lower buckets. Only
the bucket boundaries (at most ``buckets`` values) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_bounds(df: DataFrame, value: str, buckets: int) -> list:
    """Sorted, distinct approximate quantile boundaries of ``value`` (at most buckets - 1)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(value, probs, 10000).alias("b")).first()
    bounds = row["b"] if row is not None and row["b"] is not None else []
    return sorted({b for b in bounds if b is not None})


def bucket_of(value: Column, bounds: list) -> Column:
    """Index of the range bucket holding ``value``: the number of boundaries below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < value))


def quantile_bounds_many(df: DataFrame, values: list[str], buckets: int) -> dict[str, list]:
    """``quantile_bounds`` for several columns in one pass over ``df``."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(*[F.percentile_approx(v, probs, 10000).alias(v) for v in values]).first()
    return {v: sorted({b for b in (row[v] or []) if b is not None}) for v in values}


def lower_count(df: DataFrame, value: str, out: str = "lower", buckets: int = 64, bounds: list | None = None) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly lower ``value``.

    ``value`` must be non-null. Equal values share one count, like SQL ``rank() - 1``.
    ``bounds`` may be given (any sorted boundaries); the count is exact regardless.
    Rows are first collapsed to distinct values with their multiplicity, so a value
    held by a third of all rows is a single row during ranking.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if bounds is None:
        bounds = quantile_bounds(counts, value, buckets)
    counts = counts.withColumn("_b", bucket_of(F.col(value), bounds))
    in_bucket = Window.partitionBy("_b").orderBy(value)
    counts = counts.withColumn("_in", F.sum("_n").over(in_bucket) - F.col("_n"))
    # One row per bucket: bounded by ``buckets``, so a global window here is cheap.
    per_bucket = counts.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.withColumn(
        "_off", F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bn")
    ).select("_b", "_off")
    ranked = counts.join(F.broadcast(offsets), "_b").select(value, (F.col("_off") + F.col("_in")).alias(out))
    return df.join(ranked, value)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which should be a total order).

    Spark plans ``row_number() <= k`` as a partial per-group limit before the shuffle,
    so a hot group contributes at most k rows per input partition to the exchange.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def max_before(df: DataFrame, order_col: str, value_col: str, out: str, buckets: int = 64) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    Rows go to range buckets of ``order_col``; inside a bucket a range window gives the
    maximum over smaller keys, and one row per bucket carries the maximum of all earlier
    buckets. Null when no smaller key exists. ``order_col`` must be an integer column.
    """
    bounds = quantile_bounds(df, order_col, buckets)
    rows = df.withColumn("_b", bucket_of(F.col(order_col), bounds))
    earlier_in_bucket = Window.partitionBy("_b").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max(value_col).over(earlier_in_bucket))
    per_bucket = rows.groupBy("_b").agg(F.max(value_col).alias("_bm"))
    per_bucket = per_bucket.select(
        "_b", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    rows = rows.join(F.broadcast(per_bucket), "_b")
    best = F.when(F.col("_in").isNull(), F.col("_before")).when(F.col("_before").isNull(), F.col("_in")).otherwise(
        F.greatest(F.col("_in"), F.col("_before"))
    )
    return rows.withColumn(out, best).drop("_b", "_in", "_before")


def lower_counts(df: DataFrame, key: str, measures: list[str], buckets: int = 64) -> DataFrame:
    """``lower_count`` for several measures in one pass: adds ``<measure>_lower`` for each.

    Rows are unpivoted to (measure, value) pairs, collapsed to distinct pairs with their
    multiplicity, ranked per (measure, bucket) and pivoted back per ``key`` (which must be
    unique in ``df``). Measures must be non-null and of one integral type.
    """
    bounds = quantile_bounds_many(df, measures, buckets)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("_m"), F.col(m).cast("long").alias("_v")) for m in measures]))
    long = df.select(key, pairs.alias("_p")).select(key, "_p._m", "_p._v")
    counts = long.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    bucket = None
    for m in measures:
        b = bucket_of(F.col("_v"), bounds[m])
        bucket = F.when(F.col("_m") == m, b) if bucket is None else bucket.when(F.col("_m") == m, b)
    counts = counts.withColumn("_b", bucket)
    in_bucket = Window.partitionBy("_m", "_b").orderBy("_v")
    counts = counts.withColumn("_in", F.sum("_n").over(in_bucket) - F.col("_n"))
    # At most ``buckets`` rows per measure: a window per measure over them is cheap.
    per_bucket = counts.groupBy("_m", "_b").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.withColumn(
        "_off",
        F.sum("_bn").over(Window.partitionBy("_m").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bn"),
    ).select("_m", "_b", "_off")
    ranked = counts.join(F.broadcast(offsets), ["_m", "_b"]).select("_m", "_v", (F.col("_off") + F.col("_in")).alias("_lower"))
    lowered = long.join(ranked, ["_m", "_v"]).groupBy(key).agg(
        *[F.max(F.when(F.col("_m") == m, F.col("_lower"))).alias(f"{m}_lower") for m in measures]
    )
    return df.join(lowered, key)
