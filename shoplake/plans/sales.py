"""Sales analyses: revenue breakdowns, price deviation, stock cover and data gaps.

Line amounts are quantity x unit_price; a line with either null adds nothing to
amounts. Order lines are pre-aggregated by their join key before joining, and the
dimension side carries a ``copies`` count so repeated rows still count once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import MONEY, cents, from_cents, line_cents
from shoplake.functions.ranking import max_before, top_k_per_group
from shoplake.functions.text import fold
from shoplake.plans.common import lines_by_order, lines_by_product, with_copies
from shoplake.plans.reports import CRITICAL_LABEL, LOW_LABEL, order_reconciliation, stockout_risk, MATCH
from shoplake.sources.tables import read_tables


def _dated_orders(orders: DataFrame) -> DataFrame:
    return with_copies(orders.where(F.col("order_date").isNotNull()), "id", "order_date")


# ------------------------------------------------------------ revenue_by_month
def revenue_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders, units and line revenue per calendar month of the order date."""
    lines = lines_by_order(items)
    headers = _dated_orders(orders)
    joined = headers.join(lines, headers["id"] == lines["order_id"])
    return joined.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_distinct("id").alias("orders"),
        F.sum(F.col("units") * F.col("copies")).alias("units"),
        from_cents(F.sum(F.col("amount_cents") * F.col("copies"))).alias("revenue"),
    )


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    orders, items = read_tables(spark, root, "shop_orders", "order_items")
    return revenue_by_month(orders, items)


REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(DISTINCT o.id) AS orders, CAST(sum(oi.quantity) AS BIGINT) AS units,
       CAST(round(sum(oi.quantity * oi.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""


# --------------------------------------------------------- revenue_by_category
def revenue_by_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct products sold, units and line revenue per (category id, category name)."""
    sold = lines_by_product(items)
    cats = categories.select(F.col("id").alias("cat_id"), F.col("name").alias("category_name"))
    placed = products.select("id", "category_id").join(cats, F.col("category_id") == F.col("cat_id"))
    placed = placed.groupBy("id", "cat_id", "category_name").agg(F.count(F.lit(1)).alias("copies"))
    joined = placed.join(sold, placed["id"] == sold["product_id"])
    return joined.groupBy(F.col("cat_id").alias("category_id"), "category_name").agg(
        F.count("id").alias("products_sold"),
        F.sum(F.col("units") * F.col("copies")).alias("units"),
        from_cents(F.sum(F.col("amount_cents") * F.col("copies"))).alias("revenue"),
    )


def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    items, products, categories = read_tables(spark, root, "order_items", "products", "categories")
    return revenue_by_category(items, products, categories)


REVENUE_BY_CATEGORY_SQL = """
SELECT c.id AS category_id, c.name AS category_name, count(DISTINCT p.id) AS products_sold,
       CAST(sum(oi.quantity) AS BIGINT) AS units,
       CAST(round(sum(oi.quantity * oi.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN products p ON oi.product_id = p.id JOIN categories c ON p.category_id = c.id
GROUP BY c.id, c.name
"""


def _order_buyers(orders: DataFrame, items: DataFrame, users: DataFrame, user_cols: list) -> DataFrame:
    """Per-order line totals joined to the order rows and the buyer rows, with multiplicities."""
    lines = lines_by_order(items)
    headers = with_copies(orders.where(F.col("user_id").isNotNull()), "id", "user_id").withColumnRenamed(
        "copies", "order_copies"
    )
    buyers = users.select(F.col("id").alias("uid"), *user_cols)
    buyers = buyers.groupBy(*buyers.columns).agg(F.count(F.lit(1)).alias("user_copies"))
    return (
        lines.join(headers, lines["order_id"] == headers["id"])
        .join(buyers, F.col("user_id") == F.col("uid"))
        .withColumn("weighted_cents", F.col("amount_cents") * F.col("order_copies") * F.col("user_copies"))
    )


# ---------------------------------------------------------- revenue_by_country
def revenue_by_country(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and line revenue per buyer country (code trimmed and upper-cased)."""
    joined = _order_buyers(orders, items, users, [F.upper(F.trim(F.col("country_code"))).alias("country_code")])
    return joined.groupBy("country_code").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("id").alias("orders"),
        from_cents(F.sum("weighted_cents")).alias("revenue"),
    )


def revenue_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    items, orders, users = read_tables(spark, root, "order_items", "shop_orders", "shop_users")
    return revenue_by_country(items, orders, users)


REVENUE_BY_COUNTRY_SQL = """
SELECT upper(trim(u.country_code)) AS country_code, count(DISTINCT u.id) AS buyers,
       count(DISTINCT o.id) AS orders,
       CAST(round(sum(oi.quantity * oi.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id JOIN shop_users u ON o.user_id = u.id
GROUP BY 1
"""


# ---------------------------------------------------- revenue_by_shipping_zone
def country_zones(users: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct stored user country code with the shipping zone it matches (ignoring case,
    accents and surrounding spaces). Folding runs on distinct codes only."""
    codes = users.select("country_code").where(F.col("country_code").isNotNull()).distinct()
    codes = codes.withColumn("code_key", fold(F.col("country_code"), strip=True))
    zones = regions.select(fold(F.col("country_code"), strip=True).alias("zone_key"), "shipping_zone")
    return codes.join(zones, F.col("code_key") == F.col("zone_key"), "left").select("country_code", "shipping_zone")


def revenue_by_shipping_zone(items: DataFrame, orders: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct orders and line revenue per shipping zone of the buyer's country (null: no zone)."""
    zoned_users = users.select("id", "country_code").join(country_zones(users, regions), "country_code", "left")
    joined = _order_buyers(orders, items, zoned_users, ["shipping_zone"])
    return joined.groupBy("shipping_zone").agg(
        F.count_distinct("id").alias("orders"),
        from_cents(F.sum("weighted_cents")).alias("revenue"),
    )


def revenue_by_shipping_zone_job(spark: SparkSession, root: str) -> DataFrame:
    items, orders, users, regions = read_tables(spark, root, "order_items", "shop_orders", "shop_users", "shipping_regions")
    return revenue_by_shipping_zone(items, orders, users, regions)


REVENUE_BY_SHIPPING_ZONE_SQL = """
SELECT s.shipping_zone, count(DISTINCT o.id) AS orders,
       CAST(round(sum(oi.quantity * oi.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id JOIN shop_users u ON o.user_id = u.id
LEFT JOIN shipping_regions s
  ON lower(strip_accents(trim(u.country_code))) = lower(strip_accents(trim(s.country_code)))
GROUP BY 1
"""


# --------------------------------------------------------- unit_price_deviation
def unit_price_deviation(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines sold below, at and above the list price, and the range of prices paid."""
    paid = (
        items.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = products.where(F.col("price").isNotNull()).select("id", "price")
    joined = paid.join(listed, paid["product_id"] == listed["id"])
    zero = F.lit(0).cast("long")
    return joined.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("price"), F.col("n")).otherwise(zero)).alias("below_list"),
        F.sum(F.when(F.col("unit_price") == F.col("price"), F.col("n")).otherwise(zero)).alias("at_list"),
        F.sum(F.when(F.col("unit_price") > F.col("price"), F.col("n")).otherwise(zero)).alias("above_list"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def unit_price_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    items, products = read_tables(spark, root, "order_items", "products")
    return unit_price_deviation(items, products)


UNIT_PRICE_DEVIATION_SQL = """
SELECT oi.product_id, count(*) AS lines,
       count(*) FILTER (WHERE oi.unit_price < p.price) AS below_list,
       count(*) FILTER (WHERE oi.unit_price = p.price) AS at_list,
       count(*) FILTER (WHERE oi.unit_price > p.price) AS above_list,
       min(oi.unit_price) AS min_unit_price, max(oi.unit_price) AS max_unit_price
FROM order_items oi JOIN products p ON oi.product_id = p.id
WHERE oi.unit_price IS NOT NULL AND p.price IS NOT NULL
GROUP BY oi.product_id
"""


# ---------------------------------------------------------------- days_of_cover
def days_of_cover(details: DataFrame, items: DataFrame, orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Days each product's stock lasts at its unit sales rate over the last ``window_days`` days.

    The window ends on the latest order date, found by a scalar subquery within the same plan.
    """
    last_day = orders.select(F.max("order_date")).scalar()
    recent = orders.where(
        (F.col("order_date") <= last_day) & (F.col("order_date") >= F.date_sub(last_day, window_days - 1))
    )
    recent = recent.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    units = (
        items.select("order_id", "product_id", "quantity")
        .join(recent, F.col("order_id") == F.col("id"))
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity") * F.col("copies")).alias("units_90d"))
        .withColumnRenamed("product_id", "sold_id")
    )
    joined = details.select("product_id", "stock").join(units, F.col("product_id") == F.col("sold_id"), "left")
    units_90d = F.coalesce(F.col("units_90d"), F.lit(0).cast("long"))
    return joined.select(
        "product_id",
        "stock",
        units_90d.alias("units_90d"),
        F.when(units_90d > 0, F.col("stock") / (units_90d / F.lit(window_days))).cast("double").alias("days_of_cover"),
    )


def days_of_cover_job(spark: SparkSession, root: str) -> DataFrame:
    details, items, orders = read_tables(spark, root, "product_details", "order_items", "shop_orders")
    return days_of_cover(details, items, orders)


DAYS_OF_COVER_SQL = """
WITH last AS (SELECT max(order_date) AS d FROM shop_orders),
u AS (
  SELECT oi.product_id, sum(oi.quantity) AS units
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id, last
  WHERE o.order_date <= last.d AND o.order_date >= last.d - INTERVAL 89 DAY
  GROUP BY oi.product_id
)
SELECT pd.product_id, pd.stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d,
       CASE WHEN coalesce(u.units, 0) > 0 THEN pd.stock / (u.units / 90) END AS days_of_cover
FROM product_details pd LEFT JOIN u ON u.product_id = pd.product_id
"""


# ------------------------------------------------------ stockout_risk_by_category
def stockout_risk_by_category(products, details, categories, items) -> DataFrame:
    """Stock-out risk rows counted per category and alert level, with their units."""
    risk = stockout_risk(products, details, categories, items)
    return risk.groupBy("categoria").agg(
        F.count(F.when(F.col("alerta_stock") == CRITICAL_LABEL, 1)).alias("critico"),
        F.count(F.when(F.col("alerta_stock") == LOW_LABEL, 1)).alias("bajo"),
        F.sum("unidades_vendidas").alias("units"),
    )


def stockout_risk_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    products, details, categories, items = read_tables(spark, root, "products", "product_details", "categories", "order_items")
    return stockout_risk_by_category(products, details, categories, items)


# --------------------------------------------------- detail_coverage_by_category
def detail_coverage_by_category(products: DataFrame, details: DataFrame) -> DataFrame:
    """Share of each category's distinct products that have a stored details row."""
    placed = products.where(F.col("category_id").isNotNull()).select("category_id", "id").distinct()
    known = details.select("product_id").distinct()
    joined = placed.join(known, placed["id"] == known["product_id"], "left")
    return (
        joined.groupBy("category_id")
        .agg(F.count("id").alias("products"), F.count("product_id").alias("with_details"))
        .withColumn("coverage", F.col("with_details") / F.col("products"))
    )


def detail_coverage_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    products, details = read_tables(spark, root, "products", "product_details")
    return detail_coverage_by_category(products, details)


DETAIL_COVERAGE_BY_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT category_id, id FROM products WHERE category_id IS NOT NULL)
SELECT p.category_id, count(*) AS products,
       count(*) FILTER (WHERE p.id IN (SELECT product_id FROM product_details)) AS with_details,
       CAST(count(*) FILTER (WHERE p.id IN (SELECT product_id FROM product_details)) AS DOUBLE) / count(*) AS coverage
FROM p GROUP BY p.category_id
"""


# ---------------------------------------------------------- reconciliation_by_month
def reconciliation_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of the order date: reconciled orders, matches, mismatches and the total gap."""
    rec = order_reconciliation(orders, items)
    dates = orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("oid"), F.col("total_amount").alias("total"), "order_date"
    ).distinct()
    joined = rec.join(
        dates, (rec["order_id"] == dates["oid"]) & rec["total_cabecera"].eqNullSafe(dates["total"])
    )
    mismatch = F.col("validacion") != MATCH
    gap = F.when(mismatch, F.abs(F.col("total_calculado") - F.col("total_cabecera")))
    return joined.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(~mismatch, 1)).alias("matching"),
        F.count(F.when(mismatch, 1)).alias("mismatching"),
        F.coalesce(F.sum(gap), F.lit(0)).cast(MONEY).alias("gap"),
    )


def reconciliation_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    orders, items = read_tables(spark, root, "shop_orders", "order_items")
    return reconciliation_by_month(orders, items)


RECONCILIATION_BY_MONTH_SQL = """
WITH rec AS (
  SELECT o.id, o.total_amount AS cab, round(sum(oi.quantity * oi.unit_price), 2) AS calc
  FROM shop_orders o JOIN order_items oi ON o.id = oi.order_id
  GROUP BY o.id, o.total_amount
),
d AS (SELECT DISTINCT id, total_amount, order_date FROM shop_orders WHERE order_date IS NOT NULL)
SELECT CAST(year(d.order_date) AS INTEGER) AS year, CAST(month(d.order_date) AS INTEGER) AS month,
       count(*) AS checked,
       count(*) FILTER (WHERE rec.calc = rec.cab) AS matching,
       count(*) FILTER (WHERE rec.calc IS NULL OR rec.cab IS NULL OR rec.calc <> rec.cab) AS mismatching,
       CAST(coalesce(sum(abs(rec.calc - rec.cab)) FILTER (WHERE rec.calc <> rec.cab), 0) AS DECIMAL(38,2)) AS gap
FROM rec JOIN d ON rec.id = d.id AND rec.cab IS NOT DISTINCT FROM d.total_amount
GROUP BY 1, 2
"""


# ------------------------------------------------------------ orphan_line_revenue
def orphan_line_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue of order lines pointing to unknown orders, and to unknown products."""
    order_ids = orders.select(F.col("id").alias("known_id")).distinct()
    product_ids = products.select(F.col("id").alias("known_id")).distinct()

    def size(kind: str, lines: DataFrame) -> DataFrame:
        return lines.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.coalesce(from_cents(F.sum(line_cents(F.col("quantity"), F.col("unit_price")))), F.lit(0).cast(MONEY)).alias(
                "revenue"
            ),
        )

    unknown_order = items.join(order_ids, items["order_id"] == order_ids["known_id"], "left_anti")
    unknown_product = items.join(product_ids, items["product_id"] == product_ids["known_id"], "left_anti")
    return size("unknown_order", unknown_order).unionByName(size("unknown_product", unknown_product))


def orphan_line_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    items, orders, products = read_tables(spark, root, "order_items", "shop_orders", "products")
    return orphan_line_revenue(items, orders, products)


ORPHAN_LINE_REVENUE_SQL = """
SELECT 'unknown_order' AS kind, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue
FROM order_items oi WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = oi.order_id)
UNION ALL
SELECT 'unknown_product', count(*), CAST(sum(quantity) AS BIGINT),
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2))
FROM order_items oi WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = oi.product_id)
"""


# ------------------------------------------------------- top_products_per_category
def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by units within each category (ties by product id)."""
    sold = lines_by_product(items).where(F.col("units").isNotNull()).select("product_id", "units")
    placed = with_copies(products.where(F.col("category_id").isNotNull()), "id", "category_id")
    per_pair = (
        placed.join(sold, placed["id"] == sold["product_id"])
        .groupBy("category_id", "product_id")
        .agg(F.sum(F.col("units") * F.col("copies")).alias("units"))
    )
    ranked = top_k_per_group(per_pair, ["category_id"], [F.col("units").desc(), F.col("product_id").asc()], k)
    return ranked.select("category_id", "rank", "product_id", "units")


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    items, products = read_tables(spark, root, "order_items", "products")
    return top_products_per_category(items, products)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH u AS (
  SELECT p.category_id, oi.product_id, sum(oi.quantity) AS units
  FROM order_items oi JOIN products p ON oi.product_id = p.id
  WHERE p.category_id IS NOT NULL
  GROUP BY p.category_id, oi.product_id
  HAVING sum(oi.quantity) IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM u
)
SELECT category_id, rank, product_id, CAST(units AS BIGINT) AS units FROM r WHERE rank <= 3
"""


# ------------------------------------------------------------ category_growth_yoy
def category_growth_yoy(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per category and order year, with growth over the same category's previous year."""
    headers = orders.where(F.col("order_date").isNotNull()).groupBy("id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("order_copies")
    )
    per_product_year = (
        items.select("order_id", "product_id", line_cents(F.col("quantity"), F.col("unit_price")).alias("cents"))
        .join(headers, F.col("order_id") == F.col("id"))
        .groupBy("product_id", "year")
        .agg(F.sum(F.col("cents") * F.col("order_copies")).alias("cents"))
    )
    placed = with_copies(products.where(F.col("category_id").isNotNull()), "id", "category_id")
    revenue = (
        per_product_year.join(placed, F.col("product_id") == F.col("id"))
        .groupBy("category_id", "year")
        .agg(from_cents(F.sum(F.col("cents") * F.col("copies"))).alias("revenue"))
    )
    previous = revenue.select(
        F.col("category_id").alias("prev_category"), (F.col("year") + 1).alias("prev_year"), F.col("revenue").alias("prev")
    )
    joined = revenue.join(
        previous, (F.col("category_id") == F.col("prev_category")) & (F.col("year") == F.col("prev_year")), "left"
    )
    prev = F.col("prev").cast("double")
    growth = F.when(F.col("prev").isNotNull() & (F.col("prev") != 0), (F.col("revenue").cast("double") - prev) / prev)
    return joined.select("category_id", "year", "revenue", growth.alias("growth"))


def category_growth_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    items, orders, products = read_tables(spark, root, "order_items", "shop_orders", "products")
    return category_growth_yoy(items, orders, products)


CATEGORY_GROWTH_YOY_SQL = """
WITH r AS (
  SELECT p.category_id, CAST(year(o.order_date) AS INTEGER) AS year,
         CAST(round(sum(oi.quantity * oi.unit_price), 2) AS DECIMAL(38,2)) AS revenue
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.id JOIN products p ON oi.product_id = p.id
  WHERE o.order_date IS NOT NULL AND p.category_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT r.category_id, r.year, r.revenue,
       CASE WHEN q.revenue IS NOT NULL AND q.revenue <> 0
            THEN (CAST(r.revenue AS DOUBLE) - CAST(q.revenue AS DOUBLE)) / CAST(q.revenue AS DOUBLE) END AS growth
FROM r LEFT JOIN r q ON q.category_id = r.category_id AND q.year = r.year - 1
"""


# ---------------------------------------------------------- basket_size_histogram
def basket_size_histogram(items: DataFrame) -> DataFrame:
    """How many order ids have each number of order lines."""
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_lines"))
    return per_order.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("orders"))


def basket_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    (items,) = read_tables(spark, root, "order_items")
    return basket_size_histogram(items)


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT basket_lines, count(*) AS orders
FROM (SELECT order_id, count(*) AS basket_lines FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY basket_lines
"""


# ------------------------------------------------------- reconciliation_gap_reasons
SHIPPING_FEE = "4.99"
ROUNDING_TOLERANCE = "0.02"


def reconciliation_gap_reasons(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Why header totals miss their line sums: missing values, shipping on the header, cent rounding, other.

    Mismatching rows of the order reconciliation are classified by the gap header minus
    lines; one row per reason with the number of orders and the summed gap.
    """
    rec = order_reconciliation(orders, items).where(F.col("validacion") != MATCH)
    gap = F.col("total_cabecera") - F.col("total_calculado")
    reason = (
        F.when(F.col("total_cabecera").isNull(), "missing_header_total")
        .when(F.col("total_calculado").isNull(), "missing_line_amounts")
        .when(gap == F.lit(SHIPPING_FEE).cast("decimal(12,2)"), "shipping_on_header")
        .when(F.abs(gap) <= F.lit(ROUNDING_TOLERANCE).cast("decimal(12,2)"), "rounding")
        .otherwise("other")
    )
    return rec.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(gap), F.lit(0)).cast(MONEY).alias("gap_total")
    )


def reconciliation_gap_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    orders, items = read_tables(spark, root, "shop_orders", "order_items")
    return reconciliation_gap_reasons(orders, items)


RECONCILIATION_GAP_REASONS_SQL = """
WITH rec AS (
  SELECT o.total_amount AS cab, round(sum(oi.quantity * oi.unit_price), 2) AS calc
  FROM shop_orders o JOIN order_items oi ON o.id = oi.order_id
  GROUP BY o.id, o.total_amount
)
SELECT CASE WHEN cab IS NULL THEN 'missing_header_total'
            WHEN calc IS NULL THEN 'missing_line_amounts'
            WHEN cab - calc = 4.99 THEN 'shipping_on_header'
            WHEN abs(cab - calc) <= 0.02 THEN 'rounding'
            ELSE 'other' END AS reason,
       count(*) AS orders, CAST(coalesce(sum(cab - calc), 0) AS DECIMAL(38,2)) AS gap_total
FROM rec
WHERE cab IS NULL OR calc IS NULL OR cab <> calc
GROUP BY 1
"""


# ------------------------------------------------------------ late_arriving_orders
def late_arriving_orders(orders: DataFrame, min_days: int = 30) -> DataFrame:
    """Orders dated more than ``min_days`` before the latest order date among lower ids.

    Ids increase in arrival order, so such an order reached the shop late; late orders
    revise daily revenue and cohort figures for days already reported.
    """
    dated = orders.where(F.col("id").isNotNull() & F.col("order_date").isNotNull()).select("id", "user_id", "order_date")
    with_prior = max_before(dated, "id", "order_date", "latest_earlier_date")
    behind = F.datediff(F.col("latest_earlier_date"), F.col("order_date"))
    return with_prior.where(behind > min_days).select(
        F.col("id").alias("order_id"), "user_id", "order_date", "latest_earlier_date", behind.alias("days_behind")
    )


def late_arriving_orders_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = read_tables(spark, root, "shop_orders")
    return late_arriving_orders(orders)


LATE_ARRIVING_ORDERS_SQL = """
WITH d AS (
  SELECT id, user_id, order_date,
         max(order_date) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM shop_orders WHERE id IS NOT NULL AND order_date IS NOT NULL
)
SELECT id AS order_id, user_id, order_date, latest_earlier_date,
       CAST(latest_earlier_date - order_date AS INTEGER) AS days_behind
FROM d WHERE latest_earlier_date - order_date > 30
"""


# ------------------------------------------------------- discount_depth_by_category
def discount_depth_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines sold, lines below list price, their share, and mean and deepest discount.

    A line's discount is 1 - unit_price / price against each joined catalog row with a
    positive price. Lines are first counted per (product, unit price), which folds the
    many identical list-price lines of a hot product into one row.
    """
    paid = (
        items.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = products.where(F.col("category_id").isNotNull() & (F.col("price") > 0)).select("id", "price", "category_id")
    joined = paid.join(listed, paid["product_id"] == listed["id"])
    discount = F.lit(1.0) - F.col("unit_price").cast("double") / F.col("price").cast("double")
    below = F.col("unit_price") < F.col("price")
    return (
        joined.groupBy("category_id")
        .agg(
            F.sum("n").alias("lines"),
            F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).cast("long").alias("discounted_lines"),
            (F.sum(F.when(below, discount * F.col("n"))) / F.sum(F.when(below, F.col("n")))).alias("mean_discount"),
            F.max(F.when(below, discount)).alias("max_discount"),
        )
        .withColumn("discount_share", F.col("discounted_lines") / F.col("lines"))
        .select("category_id", "lines", "discounted_lines", "discount_share", "mean_discount", "max_discount")
    )


def discount_depth_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    items, products = read_tables(spark, root, "order_items", "products")
    return discount_depth_by_category(items, products)


DISCOUNT_DEPTH_BY_CATEGORY_SQL = """
WITH j AS (
  SELECT p.category_id, oi.unit_price < p.price AS below,
         1.0 - CAST(oi.unit_price AS DOUBLE) / CAST(p.price AS DOUBLE) AS discount
  FROM order_items oi JOIN products p ON oi.product_id = p.id
  WHERE oi.unit_price IS NOT NULL AND p.category_id IS NOT NULL AND p.price > 0
)
SELECT category_id, count(*) AS lines, count(*) FILTER (WHERE below) AS discounted_lines,
       (count(*) FILTER (WHERE below)) / count(*) AS discount_share,
       avg(discount) FILTER (WHERE below) AS mean_discount, max(discount) FILTER (WHERE below) AS max_discount
FROM j GROUP BY category_id
"""


# ------------------------------------------------------------------ refunds_by_month
def refunds_by_month(orders: DataFrame) -> DataFrame:
    """Per month of the order date: refund rows (negative header totals), their amount,
    the month's positive header revenue and the refunded share of it."""
    dated = orders.where(F.col("order_date").isNotNull())
    c = cents(F.col("total_amount"))
    per_month = dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.when(c < 0, 1)).alias("refund_orders"),
        F.coalesce(F.sum(F.when(c < 0, c)), F.lit(0)).alias("refund_cents"),
        F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).alias("gross_cents"),
    )
    return per_month.select(
        "year",
        "month",
        "refund_orders",
        from_cents(F.col("refund_cents")).alias("refund_amount"),
        from_cents(F.col("gross_cents")).alias("gross_revenue"),
        F.when(F.col("gross_cents") > 0, -F.col("refund_cents") / F.col("gross_cents")).alias("refund_share"),
    )


def refunds_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = read_tables(spark, root, "shop_orders")
    return refunds_by_month(orders)


REFUNDS_BY_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) FILTER (WHERE total_amount < 0) AS refund_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS DECIMAL(38,2)) AS refund_amount,
       CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CASE WHEN coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0) > 0
            THEN -CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS DOUBLE)
                 / CAST(sum(total_amount) FILTER (WHERE total_amount > 0) AS DOUBLE) END AS refund_share
FROM shop_orders WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""
