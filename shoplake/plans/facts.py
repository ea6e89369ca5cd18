"""The sales fact table, which reports read instead of joining, the share of guest checkouts, and kept delivery promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import cents, from_cents
from shoplake.functions.text import fold
from shoplake.operators.warehouse import Warehouse
from shoplake.sources.tables import read_tables

SALES_FACTS = "sales_facts"
SALES_FACTS_DDL = (
    "line_id bigint, order_id bigint, order_date date, user_id bigint, country_code string, product_id bigint, "
    "category_id bigint, list_price decimal(10,2), quantity int, unit_price decimal(10,2), amount decimal(21,2)"
)
#: Join keys that each parent row is copied to, so that a hot parent's rows are dealt over as many tasks.
SPREAD = 8


def with_parent(
    rows: DataFrame, row_id: str, reference: str, parents: DataFrame, spread: int = SPREAD, **columns: str
) -> DataFrame:
    """``rows`` with ``columns`` (new name = parent's column) of the parents whose id is in ``reference``.

    Of several values the smallest non-null one is taken, each column on its own; without a parent
    the columns are null. No row is lost or repeated. The shared guest account and the gift wrap
    are the parent of very many rows, so these are spread over ``spread`` keys. That repeats every
    parent as often, so parents of few rows each should have one key.
    """
    parents = parents.where("id is not null").groupBy(F.col("id").alias("_parent"))
    parents = parents.agg(*[F.min(source).alias(name) for name, source in columns.items()])
    if spread == 1:
        return rows.join(parents, rows[reference] == parents["_parent"], "left").drop("_parent")
    parents = parents.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("int")
    return rows.join(parents, (rows[reference] == parents["_parent"]) & (part == parents["_part"]), "left").drop("_parent", "_part")


def sales_facts(items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with its order's date and buyer, the buyer's country, and the product's category and price.

    Lines of unknown orders, buyers or products stay, with nulls. ``amount`` is quantity x unit_price,
    null if either is. Repeated rows in any table change nothing.
    """
    lines = items.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price").dropDuplicates(["line_id"])
    lines = with_parent(lines, "line_id", "order_id", orders, spread=1, order_date="order_date", user_id="user_id")
    lines = with_parent(lines, "line_id", "user_id", users, country_code="country_code")
    lines = with_parent(lines, "line_id", "product_id", products, category_id="category_id", list_price="price")
    lines = lines.withColumn("amount", F.col("quantity") * F.col("unit_price"))
    typed = [column.strip().split(" ") for column in SALES_FACTS_DDL.split(", ")]
    return lines.select(*[F.col(name).cast(kind) for name, kind in typed])


def store_sales_facts(wh: Warehouse) -> DataFrame:
    """Build the fact table from one version of the stored tables, in place of its previous content."""
    wh.define_tables(extra={SALES_FACTS: SALES_FACTS_DDL})
    base = wh.version()
    tables = [wh.table(name, base) for name in ("order_items", "shop_orders", "shop_users", "products")]
    wh.publish({SALES_FACTS: wh.stage(SALES_FACTS, sales_facts(*tables))}, base)
    return wh.table(SALES_FACTS)


SALES_FACTS_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM order_items),
o AS (SELECT id, min(order_date) AS order_date, min(user_id) AS user_id FROM shop_orders GROUP BY id),
u AS (SELECT id, min(country_code) AS country_code FROM shop_users GROUP BY id),
p AS (SELECT id, min(category_id) AS category_id, min(price) AS list_price FROM products GROUP BY id)
SELECT l.id AS line_id, l.order_id, o.order_date, o.user_id, u.country_code, l.product_id, p.category_id, p.list_price,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS amount
FROM l LEFT JOIN o ON o.id = l.order_id LEFT JOIN u ON u.id = o.user_id LEFT JOIN p ON p.id = l.product_id
"""


def guest_checkout_share(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Per month of the order date: orders and header revenue, and what guest accounts have of both.

    Orders are distinct ids; revenue sums every row, refunds included. Rows without a date are left out.
    """
    guests = flags.where("is_guest").select(F.col("user_id").alias("guest_id")).distinct()
    dated = orders.where("order_date is not null").join(guests, F.col("user_id") == F.col("guest_id"), "left")
    amount, is_guest = cents(F.col("total_amount")), F.col("guest_id").isNotNull()
    per_order = dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "id").agg(
        F.max(is_guest.cast("long")).alias("guest"), F.sum(amount).alias("amount"), F.sum(F.when(is_guest, amount)).alias("guest_amount")
    )
    total, guest_total = (F.coalesce(F.sum(name), F.lit(0)) for name in ("amount", "guest_amount"))
    months = per_order.groupBy("year", "month").agg(
        F.count("id").alias("orders"), F.sum("guest").alias("guest_orders"), total.alias("total"), guest_total.alias("guest_total")
    )
    return months.select(
        "year", "month", "orders", "guest_orders", (F.col("guest_orders") / F.col("orders")).alias("guest_order_share"),
        from_cents(F.col("total")).alias("revenue"), from_cents(F.col("guest_total")).alias("guest_revenue"),
        F.when(F.col("total") != 0, F.col("guest_total") / F.col("total")).alias("guest_revenue_share"),
    )


def guest_checkout_share_job(spark: SparkSession, root: str) -> DataFrame:
    return guest_checkout_share(*read_tables(spark, root, "shop_orders", "user_flags"))


GUEST_CHECKOUT_SHARE_SQL = """
WITH r AS (
  SELECT year(order_date) AS year, month(order_date) AS month, id, coalesce(total_amount, 0) AS amount,
         coalesce(user_id IN (SELECT user_id FROM user_flags WHERE is_guest), false) AS guest
  FROM shop_orders WHERE order_date IS NOT NULL
),
m AS (
  SELECT year, month, count(DISTINCT id) AS orders, count(DISTINCT id) FILTER (WHERE guest) AS guest_orders,
         sum(amount) AS revenue, coalesce(sum(amount) FILTER (WHERE guest), 0) AS guest_revenue
  FROM r GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, orders, guest_orders, guest_orders / orders AS guest_order_share,
       revenue, guest_revenue, CASE WHEN revenue <> 0 THEN guest_revenue::DOUBLE / revenue::DOUBLE END AS guest_revenue_share
FROM m
"""


def delivery_promise_by_zone(shipments: DataFrame, orders: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Per shipping zone: shipped orders, those delivered, and those delivered within the promised days.

    An order belongs to each zone of its buyers' country; the promise is the lowest one there. It is
    delivered when all its shipments are, and on time when each took no longer than promised.
    Shipments without both dates, or that arrive before they leave, are not delivered.
    """
    zones = regions.where("estimated_days is not null").select(
        fold("country_code", strip=True).alias("country"), "shipping_zone", "estimated_days"
    )
    buyers = users.select(F.col("id").alias("buyer"), fold("country_code", strip=True).alias("country"))
    promises = buyers.join(zones, "country").groupBy("buyer", "shipping_zone").agg(F.min("estimated_days").alias("promised"))
    promises = promises.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = orders.select("id", F.col("user_id").alias("buyer"), F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int").alias("part"))
    placed = placed.join(promises, ["buyer", "part"]).groupBy("id", "shipping_zone").agg(F.min("promised").alias("promised"))
    days = F.datediff("delivered_date", "shipped_date")
    sent = shipments.groupBy("order_id").agg(
        F.min(F.coalesce(days >= 0, F.lit(False))).alias("delivered"), F.max(days).alias("days")
    )
    counted = placed.join(sent, placed["id"] == sent["order_id"]).groupBy("shipping_zone").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if(F.col("delivered") & (F.col("days") <= F.col("promised"))).alias("on_time_orders"),
    )
    share = F.when(F.col("delivered_orders") > 0, F.col("on_time_orders") / F.col("delivered_orders"))
    return counted.withColumn("on_time_share", share)


def delivery_promise_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_promise_by_zone(*read_tables(spark, root, "shipments", "shop_orders", "shop_users", "shipping_regions"))


DELIVERY_PROMISE_BY_ZONE_SQL = """
WITH p AS (
  SELECT o.id, r.shipping_zone, min(r.estimated_days) AS promised
  FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
  JOIN shipping_regions r ON lower(strip_accents(trim(r.country_code))) = lower(strip_accents(trim(u.country_code)))
  WHERE r.estimated_days IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT p.id, p.shipping_zone, bool_and(coalesce(s.delivered_date >= s.shipped_date, false)) AS delivered,
         bool_and(coalesce(date_diff('day', s.shipped_date, s.delivered_date) <= p.promised, false)) AS in_time
  FROM p JOIN shipments s ON s.order_id = p.id GROUP BY ALL
)
SELECT shipping_zone, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
       count(*) FILTER (WHERE delivered AND in_time) AS on_time_orders,
       CASE WHEN delivered_orders > 0 THEN on_time_orders / delivered_orders END AS on_time_share
FROM d GROUP BY shipping_zone
"""
