"""Approximate answers with bounded memory: sketches, approximate quantiles and sampling.

Distinct counts use mergeable HLL sketches (exact at small cardinalities, bounded
size per group), so a product on a tenth of all lines costs one sketch per map task
instead of a distinct-value shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import year_range
from shoplake.sources.tables import read_tables

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_buyers_per_product(items: DataFrame, orders: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct buyers per product (HLL, relative standard error about 1.6%)."""
    buyers = orders.where(F.col("user_id").isNotNull()).select("id", "user_id")
    lines = items.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    joined = lines.join(buyers, lines["order_id"] == buyers["id"])
    return joined.groupBy("product_id").agg(approx_distinct("user_id", lg_k).alias("buyers_est"))


def approx_buyers_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    items, orders = read_tables(spark, root, "order_items", "shop_orders")
    return approx_buyers_per_product(items, orders)


def approx_order_total_quantiles(orders: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of header totals; each an input value within rank error n / accuracy."""
    values = orders.select(F.percentile_approx("total_amount", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value"))


def approx_order_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = read_tables(spark, root, "shop_orders")
    return approx_order_total_quantiles(orders)


def approx_heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    A frequent-items pass (bounded to 2 / share counters) proposes candidates that
    include every product above share / 2; a second pass counts only those candidates,
    so the reported counts are exact and no product below ``share`` is reported.
    """
    candidates = items.stat.freqItems(["product_id"], support=share / 2).first()[0]
    candidates = [c for c in candidates if c is not None]
    n = items.select(F.count(F.lit(1))).scalar()
    counted = (
        items.where(F.col("product_id").isin(candidates))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines_est"))
    )
    return counted.where(F.col("lines_est") >= n * F.lit(share))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    (items,) = read_tables(spark, root, "order_items")
    return approx_heavy_hitter_products(items)


def approx_monthly_active_buyers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per calendar month of order date (HLL, about 0.8% error)."""
    dated = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        approx_distinct("user_id", lg_k).alias("buyers_est")
    )


def approx_monthly_active_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = read_tables(spark, root, "shop_orders")
    return approx_monthly_active_buyers(orders)


def sampled_average_ticket(orders: DataFrame, year: int = 2024, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Mean order total of ``year`` from a Bernoulli sample, with a 95% confidence half-width."""
    sample = orders.sample(withReplacement=False, fraction=fraction, seed=seed)
    kept = sample.where(year_range(F.col("order_date"), year) & F.col("total_amount").isNotNull())
    total = F.col("total_amount").cast("double")
    n = F.count(F.lit(1))
    return kept.agg(
        n.alias("sample_rows"),
        F.when(n >= 2, F.avg(total)).alias("estimate"),
        F.when(n >= 2, F.lit(1.96) * F.stddev_samp(total) / F.sqrt(n)).alias("half_width_95"),
    )


def sampled_average_ticket_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = read_tables(spark, root, "shop_orders")
    return sampled_average_ticket(orders, seed=20240101)
