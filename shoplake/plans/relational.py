"""The relational building blocks of the reports, each applied on its own to the shop tables.

Projections with renamed columns, equality/threshold/null/group filters, inner,
multi-way, outer, anti and semi joins, global and grouped aggregates, sorts and
top-k, and the scalar functions (rounding, exact multiplication, year, banding and
match labels). Spark provides each directly; these jobs show the exact semantics the
reports depend on, at the tables' full size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import year_range
from shoplake.functions.money import cents, from_cents, line_cents, rounded_mean
from shoplake.operators.warehouse import Warehouse
from shoplake.plans.common import dealt
from shoplake.plans.reports import CRITICAL_LABEL, LOW_LABEL, order_reconciliation, rating_band
from shoplake.schema import SHOP_TABLES
from shoplake.session import new_work_dir
from shoplake.sources.tables import read_table, read_tables


# ------------------------------------------------------------------ scans
def table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """A stored table read whole: every order header as landed."""
    return read_table(spark, root, "shop_orders")


TABLE_SCAN_SQL = "SELECT * FROM shop_orders"


def define_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the eight shop tables (idempotently) and compare each declared column with the landed one."""
    wh = Warehouse(spark, f"shop_defined_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "warehouse_defined"))
    wh.define_tables()
    wh.define_tables()
    rows = []
    for spec in SHOP_TABLES:
        declared = dict(wh.table(spec.name).dtypes)
        landed = dict(read_table(spark, root, spec.name).dtypes)
        for c in spec.column_names:
            rows.append((spec.name, c, declared.get(c), landed.get(c)))
    return spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, landed_type string")


# ----------------------------------------------------------- projections
def project_alias(orders: DataFrame) -> DataFrame:
    """Columns selected and renamed as the reports label them."""
    return orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("total_cabecera"))


def project_alias_job(spark: SparkSession, root: str) -> DataFrame:
    return project_alias(read_table(spark, root, "shop_orders"))


PROJECT_ALIAS_SQL = "SELECT id AS order_id, total_amount AS total_cabecera FROM shop_orders"


# --------------------------------------------------------------- filters
def filter_equals(orders: DataFrame, year: int = 2024) -> DataFrame:
    """Rows whose computed value equals a literal: the calendar year of the order date (as a date range)."""
    return orders.where(year_range(F.col("order_date"), year))


def filter_equals_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_equals(read_table(spark, root, "shop_orders"))


FILTER_EQUALS_SQL = "SELECT * FROM shop_orders WHERE year(order_date) = 2024"


def filter_threshold(details: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Rows at or above a decimal threshold."""
    return details.where(F.col("rating") >= F.lit(min_rating).cast("decimal(3,2)"))


def filter_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_threshold(read_table(spark, root, "product_details"))


FILTER_THRESHOLD_SQL = "SELECT * FROM product_details WHERE rating >= 4.0"


def filter_is_null(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Outer-join rows whose right side is missing: users with no order, via a null test."""
    o = orders.select(F.col("user_id"), F.col("id").alias("order_id"))
    joined = users.join(o, users["id"] == o["user_id"], "left")
    return joined.where(F.col("order_id").isNull()).select("name", "email")


def filter_is_null_job(spark: SparkSession, root: str) -> DataFrame:
    users, orders = read_tables(spark, root, "shop_users", "shop_orders")
    return filter_is_null(users, orders)


def filter_having(details: DataFrame, low: int = 30) -> DataFrame:
    """Groups filtered on their grouping key: products per stock level, for stock below ``low``."""
    return details.groupBy("stock").agg(F.count(F.lit(1)).alias("products")).where(F.col("stock") < low)


def filter_having_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_having(read_table(spark, root, "product_details"))


FILTER_HAVING_SQL = "SELECT stock, count(*) AS products FROM product_details GROUP BY stock HAVING stock < 30"


# ----------------------------------------------------------------- joins
def join_inner(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One-to-many inner join of order headers with their lines."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "order_date")
    return o.join(items.select("order_id", "product_id", "quantity"), "order_id")


def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    orders, items = read_tables(spark, root, "shop_orders", "order_items")
    return join_inner(orders, items)


JOIN_INNER_SQL = """
SELECT o.id AS order_id, o.user_id, o.order_date, oi.product_id, oi.quantity
FROM shop_orders o JOIN order_items oi ON o.id = oi.order_id
"""


def join_multiway(users: DataFrame, orders: DataFrame, items: DataFrame, details: DataFrame) -> DataFrame:
    """Four-table chain: users, their orders, the order lines and the lines' product details."""
    u = users.select(F.col("id").alias("user_id"), "name")
    o = orders.select(F.col("id").alias("order_id"), "user_id", "total_amount")
    i = items.select("order_id", "product_id")
    d = details.select("product_id", "rating")
    return u.join(o, "user_id").join(i, "order_id").join(d, "product_id").select(
        "user_id", "name", "order_id", "total_amount", "product_id", "rating"
    )


def join_multiway_job(spark: SparkSession, root: str) -> DataFrame:
    users, orders, items, details = read_tables(spark, root, "shop_users", "shop_orders", "order_items", "product_details")
    return join_multiway(users, orders, items, details)


JOIN_MULTIWAY_SQL = """
SELECT u.id AS user_id, u.name, o.id AS order_id, o.total_amount, oi.product_id, pd.rating
FROM shop_users u JOIN shop_orders o ON u.id = o.user_id
JOIN order_items oi ON o.id = oi.order_id JOIN product_details pd ON oi.product_id = pd.product_id
"""


def join_left_outer(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user row with each of its orders, or one row with no order."""
    o = orders.select("user_id", F.col("id").alias("order_id"), "order_date")
    return users.select(F.col("id").alias("uid"), "name").join(o, F.col("uid") == F.col("user_id"), "left").select(
        F.col("uid").alias("user_id"), "name", "order_id", "order_date"
    )


def join_left_outer_job(spark: SparkSession, root: str) -> DataFrame:
    users, orders = read_tables(spark, root, "shop_users", "shop_orders")
    return join_left_outer(users, orders)


JOIN_LEFT_OUTER_SQL = """
SELECT u.id AS user_id, u.name, o.id AS order_id, o.order_date
FROM shop_users u LEFT JOIN shop_orders o ON u.id = o.user_id
"""


def join_anti(users: DataFrame, orders: DataFrame) -> DataFrame:
    """User rows without a matching order (anti join against the distinct buyer ids)."""
    buyers = orders.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users.join(buyers, users["id"] == buyers["user_id"], "left_anti")


def join_anti_job(spark: SparkSession, root: str) -> DataFrame:
    users, orders = read_tables(spark, root, "shop_users", "shop_orders")
    return join_anti(users, orders)


JOIN_ANTI_SQL = "SELECT * FROM shop_users u WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)"


def join_semi(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order rows whose user exists, each kept once however many user rows match."""
    known = users.select(F.col("id").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    return orders.join(known, orders["user_id"] == known["uid"], "left_semi")


def join_semi_job(spark: SparkSession, root: str) -> DataFrame:
    orders, users = read_tables(spark, root, "shop_orders", "shop_users")
    return join_semi(orders, users)


JOIN_SEMI_SQL = "SELECT * FROM shop_orders o WHERE EXISTS (SELECT 1 FROM shop_users u WHERE u.id = o.user_id)"


# ------------------------------------------------------------ aggregates
def agg_global(orders: DataFrame) -> DataFrame:
    """One row over the whole table: row count, summed and averaged header totals."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        from_cents(F.sum(cents(F.col("total_amount")))).alias("total"),
        rounded_mean(F.sum(cents(F.col("total_amount"))), F.count("total_amount")).alias("mean_total"),
    )


def agg_global_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_global(read_table(spark, root, "shop_orders"))


AGG_GLOBAL_SQL = """
WITH t AS (SELECT count(*) AS n, sum(CAST(total_amount * 100 AS BIGINT)) AS s, count(total_amount) AS c FROM shop_orders)
SELECT n AS orders, CAST(s / 100 AS DECIMAL(38,2)) AS total,
       CAST(CASE WHEN c > 0 THEN (2 * s + CASE WHEN s < 0 THEN -c ELSE c END) // (2 * c) END / 100 AS DECIMAL(38,2)) AS mean_total
FROM t
"""


def agg_grouped(items: DataFrame) -> DataFrame:
    """Lines grouped by two columns (order and product): line count and units."""
    return items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )


def agg_grouped_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_grouped(read_table(spark, root, "order_items"))


AGG_GROUPED_SQL = """
SELECT order_id, product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM order_items GROUP BY order_id, product_id
"""


def agg_by_expression(details: DataFrame) -> DataFrame:
    """Groups keyed by a computed label: products per rating band."""
    return details.groupBy(rating_band(F.col("rating")).alias("rango_rating")).agg(F.count(F.lit(1)).alias("products"))


def agg_by_expression_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_by_expression(read_table(spark, root, "product_details"))


AGG_BY_EXPRESSION_SQL = """
SELECT CASE WHEN rating >= 4.5 THEN '4.5 - 5.0 (Excelente)' WHEN rating >= 4.0 THEN '4.0 - 4.4 (Muy Bueno)'
            WHEN rating >= 3.0 THEN '3.0 - 3.9 (Bueno)' ELSE '< 3.0 (Regular)' END AS rango_rating,
       count(*) AS products
FROM product_details GROUP BY 1
"""


def agg_count(items: DataFrame) -> DataFrame:
    """Rows per order, every row counted (repeats included)."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))


def agg_count_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_count(read_table(spark, root, "order_items"))


AGG_COUNT_SQL = "SELECT order_id, count(*) AS rows FROM order_items GROUP BY order_id"


def agg_count_distinct(items: DataFrame) -> DataFrame:
    """Exact distinct products per order next to a plain count."""
    return dealt(items.select("order_id", "product_id"), "order_id").groupBy("order_id").agg(
        F.count_distinct("product_id").alias("distinct_products"), F.count(F.lit(1)).alias("lines")
    )


def agg_count_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_count_distinct(read_table(spark, root, "order_items"))


AGG_COUNT_DISTINCT_SQL = """
SELECT order_id, count(DISTINCT product_id) AS distinct_products, count(*) AS lines FROM order_items GROUP BY order_id
"""


def agg_sum(items: DataFrame) -> DataFrame:
    """Sums of an integer, a decimal and their exact product, per product."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        from_cents(F.sum(cents(F.col("unit_price")))).alias("price_sum"),
        from_cents(F.sum(line_cents(F.col("quantity"), F.col("unit_price")))).alias("revenue"),
    )


def agg_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_sum(read_table(spark, root, "order_items"))


AGG_SUM_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(unit_price) AS DECIMAL(38,2)) AS price_sum,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM order_items GROUP BY product_id
"""


def agg_avg(orders: DataFrame) -> DataFrame:
    """Mean header total per user, rounded once to cents."""
    return orders.groupBy("user_id").agg(
        rounded_mean(F.sum(cents(F.col("total_amount"))), F.count("total_amount")).alias("mean_total")
    )


def agg_avg_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_avg(read_table(spark, root, "shop_orders"))


AGG_AVG_SQL = """
WITH t AS (SELECT user_id, sum(CAST(total_amount * 100 AS BIGINT)) AS s, count(total_amount) AS c FROM shop_orders GROUP BY user_id)
SELECT user_id, CAST(CASE WHEN c > 0 THEN (2 * s + CASE WHEN s < 0 THEN -c ELSE c END) // (2 * c) END / 100 AS DECIMAL(38,2)) AS mean_total
FROM t
"""


def agg_min(orders: DataFrame) -> DataFrame:
    """Earliest order date per user."""
    return orders.groupBy("user_id").agg(F.min("order_date").alias("first_order"))


def agg_min_job(spark: SparkSession, root: str) -> DataFrame:
    return agg_min(read_table(spark, root, "shop_orders"))


AGG_MIN_SQL = "SELECT user_id, min(order_date) AS first_order FROM shop_orders GROUP BY user_id"


# ----------------------------------------------------------- sorts, top-k
def sort_single(items: DataFrame) -> DataFrame:
    """Units per product sorted on that one aggregate, highest first (range-partitioned sort)."""
    units = items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return units.orderBy(F.col("units").desc_nulls_last(), "product_id")


def sort_single_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_single(read_table(spark, root, "order_items"))


SORT_SINGLE_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM order_items GROUP BY product_id
ORDER BY units DESC NULLS LAST, product_id
"""


def sort_multi(details: DataFrame) -> DataFrame:
    """Rows sorted on two keys in opposite directions: stock ascending, rating descending."""
    return details.orderBy(F.col("stock").asc(), F.col("rating").desc(), F.col("product_id").asc())


def sort_multi_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_multi(read_table(spark, root, "product_details"))


SORT_MULTI_SQL = "SELECT * FROM product_details ORDER BY stock ASC, rating DESC, product_id ASC"


def top_k(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k largest header totals, ties broken by id; planned as a per-partition top-k."""
    return orders.orderBy(F.col("total_amount").desc_nulls_last(), F.col("id").asc()).limit(k)


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k(read_table(spark, root, "shop_orders"))


TOP_K_SQL = "SELECT * FROM shop_orders ORDER BY total_amount DESC NULLS LAST, id LIMIT 10"


# -------------------------------------------------------- scalar functions
def fn_round(items: DataFrame) -> DataFrame:
    """Line amounts and 10% discounts rounded half away from zero to two places."""
    discounted = (F.col("unit_price") * F.lit(0.9).cast("decimal(2,1)"))
    return items.select("id", F.round(discounted, 2).cast("decimal(12,2)").alias("discounted_price"))


def fn_round_job(spark: SparkSession, root: str) -> DataFrame:
    return fn_round(read_table(spark, root, "order_items"))


FN_ROUND_SQL = "SELECT id, CAST(round(unit_price * 0.9, 2) AS DECIMAL(12,2)) AS discounted_price FROM order_items"


def fn_multiply(items: DataFrame) -> DataFrame:
    """Exact line amount: integer quantity times decimal unit price."""
    return items.select("id", from_cents(line_cents(F.col("quantity"), F.col("unit_price"))).alias("amount"))


def fn_multiply_job(spark: SparkSession, root: str) -> DataFrame:
    return fn_multiply(read_table(spark, root, "order_items"))


FN_MULTIPLY_SQL = "SELECT id, CAST(quantity * unit_price AS DECIMAL(38,2)) AS amount FROM order_items"


def fn_year(orders: DataFrame) -> DataFrame:
    """Calendar year of each order date."""
    return orders.select("id", F.year("order_date").alias("year"))


def fn_year_job(spark: SparkSession, root: str) -> DataFrame:
    return fn_year(read_table(spark, root, "shop_orders"))


FN_YEAR_SQL = "SELECT id, CAST(year(order_date) AS INTEGER) AS year FROM shop_orders"


def fn_case_bands(details: DataFrame, low: int = 30, critical: int = 10) -> DataFrame:
    """First matching label per row: the rating band and the stock alert level."""
    alert = F.when(F.col("stock") < critical, CRITICAL_LABEL).when(F.col("stock") < low, LOW_LABEL).otherwise("OK")
    return details.select("product_id", rating_band(F.col("rating")).alias("rango_rating"), alert.alias("alerta_stock"))


def fn_case_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return fn_case_bands(read_table(spark, root, "product_details"))


FN_CASE_BANDS_SQL = """
SELECT product_id,
       CASE WHEN rating >= 4.5 THEN '4.5 - 5.0 (Excelente)' WHEN rating >= 4.0 THEN '4.0 - 4.4 (Muy Bueno)'
            WHEN rating >= 3.0 THEN '3.0 - 3.9 (Bueno)' ELSE '< 3.0 (Regular)' END AS rango_rating,
       CASE WHEN stock < 10 THEN 'CRITICO' WHEN stock < 30 THEN 'BAJO' ELSE 'OK' END AS alerta_stock
FROM product_details
"""


def fn_case_match(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Match label per reconciled order: equal amounts at two places, or not."""
    return order_reconciliation(orders, items).select("order_id", "total_cabecera", "validacion")


def fn_case_match_job(spark: SparkSession, root: str) -> DataFrame:
    orders, items = read_tables(spark, root, "shop_orders", "order_items")
    return fn_case_match(orders, items)
