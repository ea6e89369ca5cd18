"""The sales fact table and guest checkouts, compared with SQL and with rows worked out by hand."""

import datetime as dt
import os
import uuid
from decimal import Decimal
from shoplake.plans import facts
from shoplake.sources.tables import read_tables
from tests.oracle import assert_same_rows

DAY, ROOT = dt.date(2024, 5, 1), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_facts_equal_sql(spark):
    tables = read_tables(spark, ROOT, "order_items", "shop_orders", "shop_users", "products")
    assert_same_rows(facts.sales_facts(*tables), facts.SALES_FACTS_SQL, ROOT)
    assert_same_rows(facts.guest_checkout_share_job(spark, ROOT), facts.GUEST_CHECKOUT_SHARE_SQL, ROOT)
    assert_same_rows(facts.delivery_promise_by_zone_job(spark, ROOT), facts.DELIVERY_PROMISE_BY_ZONE_SQL, ROOT)


def test_guest_share_without_revenue_or_flags(spark):
    orders = [(1, 7, DAY, Decimal("5.00")), (1, 7, DAY, Decimal("-5.00")), (2, None, DAY, None), (3, 7, None, Decimal("9.00"))]
    orders = spark.createDataFrame(orders, "id bigint, user_id bigint, order_date date, total_amount decimal(10,2)")
    flags = spark.createDataFrame([(7, True), (8, None)], "user_id bigint, is_guest boolean")
    assert [tuple(r) for r in facts.guest_checkout_share(orders, flags).collect()] == [(2024, 5, 2, 1, 0.5, 0, 0, None)]
    assert facts.guest_checkout_share(orders.limit(0), flags).collect() == []


def test_facts_repeat_only_the_parents_of_many_rows(spark):
    tables = read_tables(spark, ROOT, "order_items", "shop_orders", "shop_users", "products")
    plan = facts.sales_facts(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2  # buyers and products, not the far more numerous orders
