"""Pre-aggregations shared by several reports.

Reports join order lines to products, orders and users. Joining first and grouping
afterwards shuffles every line through each join; grouping lines by their join key
first (with map-side partial aggregation, which also absorbs hot keys such as the
gift-wrap product) shrinks each join input to one row per key. Tables may hold
repeated rows, and every repeated row must join again, so the dimension side is
grouped with a ``copies`` count that multiplies the line totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import line_cents

#: Rows that one task takes of a large table; they bound the memory of its sorts and hash tables.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` so that tasks do not grow with the table.

    Spark merges small shuffle partitions until there is one for each core, and a compressed one
    holds many rows. A table with more than ``ROWS_PER_TASK`` rows a core is dealt over a number of
    partitions that follows its rows, which Spark leaves as they are.
    """
    spark, count = rows.sparkSession, rows.count()
    if count <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return rows.repartition(key)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-count // ROWS_PER_TASK)), key)


def lines_by_product(items: DataFrame) -> DataFrame:
    """Per product_id: line rows, summed quantity (null if all null) and amount in cents."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("amount_cents"),
        )
    )


def lines_by_order(items: DataFrame) -> DataFrame:
    """Per order_id: line rows, summed quantity and amount in cents."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("amount_cents"),
        )
    )


def with_copies(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct ``cols`` with the number of rows carrying them (rows with a null first column dropped)."""
    return df.where(F.col(cols[0]).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
