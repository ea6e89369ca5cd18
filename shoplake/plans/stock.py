"""Stock changes between feed runs, compared with the units sold meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.details import checked_records
from shoplake.plans.common import dealt
from shoplake.sources.tables import read_tables


def stock_balance_between_runs(pages: DataFrame, products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and feed run after its first: previous_stock, stock, units_sold, net_inflow.

    A run's last record of a product counts, dated by the UTC day of its fetch. ``units_sold`` are the
    units ordered from the earlier record's day up to the day before the later one's. ``net_inflow`` is
    what the stock changed beyond that: above 0 goods came in, below 0 stock went missing. Repeated
    lines count once, and an order has its earliest date; lines without a date or quantity sell nothing.

    Sales are added up per product and day, and a running total over these days and the records gives
    the units of any interval as a difference, so lines never meet intervals and popular products
    are one short group like all others.
    """
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    last = F.max_by(F.struct("fetch_id", day.alias("day"), "stock"), F.struct("fetch_id", "pos")).alias("last")
    records = checked_records(pages, products).groupBy("product_id", "run_id").agg(last).select("product_id", "run_id", "last.*")

    dated = dealt(orders.where("id is not null and order_date is not null").select("id", "order_date"), "id").groupBy("id").agg(F.min("order_date").alias("day"))
    lines = items.where("quantity is not null and product_id is not null").select("id", "order_id", "product_id", "quantity")
    lines = dealt(lines, "order_id").join(dated.withColumnRenamed("id", "order_id"), "order_id").dropDuplicates(["order_id", "id"])
    sales = lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))

    steps = records.select("product_id", "day", "run_id", "fetch_id", "stock", F.lit(0).cast("long").alias("units")).unionByName(
        sales.join(records.select("product_id").distinct(), "product_id", "left_semi"), allowMissingColumns=True
    )
    # A record stands before the sales of its own day.
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("run_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    marks = steps.withColumn("sold", F.sum("units").over(so_far)).where("run_id is not null")
    in_order = Window.partitionBy("product_id").orderBy("fetch_id")
    before = lambda name: F.lag(name).over(in_order)
    sold = F.when(F.col("day") > before("day"), F.col("sold") - before("sold")).otherwise(0).cast("long")
    pairs = marks.select("product_id", "run_id", before("stock").alias("previous_stock"), "stock", sold.alias("units_sold"))
    inflow = F.col("stock").cast("long") - F.col("previous_stock") + F.col("units_sold")
    return pairs.where("previous_stock is not null").withColumn("net_inflow", inflow)


def stock_balance_between_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_balance_between_runs(*read_tables(spark, root, "feed_pages", "products", "order_items", "shop_orders"))


STOCK_BALANCE_BETWEEN_RUNS_SQL = """
WITH p AS (SELECT *, json_valid(body) AND json_type(body, '$.products') = 'ARRAY' AS usable FROM feed_pages WHERE http_status = 200),
r AS (SELECT fetch_id, run_id, CAST(fetched_at AS DATE) AS day, unnest(json_extract(body, '$.products[*]')) AS rec,
             generate_subscripts(json_extract(body, '$.products[*]'), 1) AS pos FROM p WHERE usable),
t AS (SELECT CAST(rec->>'id' AS BIGINT) AS product_id, run_id, fetch_id, pos, day, coalesce(CAST(rec->>'stock' AS INTEGER), 0) AS stock
      FROM r WHERE CAST(rec->>'id' AS BIGINT) IN (SELECT id FROM products)),
l AS (SELECT product_id, run_id, arg_max(stock, (fetch_id, pos)) AS stock, arg_max(day, (fetch_id, pos)) AS day, max(fetch_id) AS fetch_id
      FROM t GROUP BY product_id, run_id),
c AS (SELECT *, lag(stock) OVER w AS previous_stock, lag(day) OVER w AS previous_day FROM l WINDOW w AS (PARTITION BY product_id ORDER BY fetch_id)),
s AS (SELECT i.product_id, d.day, i.quantity FROM (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items) i
      JOIN (SELECT id, min(order_date) AS day FROM shop_orders GROUP BY id) d ON d.id = i.order_id)
SELECT c.product_id, c.run_id, c.previous_stock, c.stock, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units_sold,
       CAST(c.stock - c.previous_stock + coalesce(sum(s.quantity), 0) AS BIGINT) AS net_inflow
FROM c LEFT JOIN s ON s.product_id = c.product_id AND s.day >= c.previous_day AND s.day < c.day
WHERE c.previous_stock IS NOT NULL GROUP BY c.product_id, c.run_id, c.previous_stock, c.stock
"""
