import pytest

from shoplake.plans import relational as rel
from tests.oracle import assert_same_rows

NAMES = [
    "table_scan", "project_alias", "filter_equals", "filter_threshold", "filter_having",
    "join_inner", "join_multiway", "join_left_outer", "join_anti", "join_semi", "agg_global", "agg_grouped",
    "agg_by_expression", "agg_count", "agg_count_distinct", "agg_sum", "agg_avg", "agg_min", "sort_single",
    "sort_multi", "top_k", "fn_round", "fn_multiply", "fn_year", "fn_case_bands",
]
ORDERED = {"sort_single", "sort_multi", "top_k"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_building_block_matches_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    job = getattr(rel, f"{name}_job")
    sql = getattr(rel, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, root), sql, root, ordered=name in ORDERED)


def test_define_tables_matches_landed_types(spark, sf001):
    rows = rel.define_tables_job(spark, sf001).collect()
    assert len(rows) == 33
    mismatched = {(r.table_name, r.column_name) for r in rows if r.declared_type != r.landed_type}
    assert mismatched == {("shop_users", "created_at")}  # landed as text, declared as a date


def test_users_without_orders_by_set_difference(spark, odd):
    rows = lambda name: spark.read.parquet(f"{odd}/{name}.parquet").collect()
    buyers = {o.user_id for o in rows("shop_orders") if o.id is not None}
    expected = sorted(((u.name, u.email) for u in rows("shop_users") if u.id is None or u.id not in buyers), key=repr)
    assert sorted((tuple(r) for r in rel.filter_is_null_job(spark, odd).collect()), key=repr) == expected


def test_match_label_tells_equal_totals_from_others(spark):
    # Orders 1 and 2 are made up: the lines of the first add up to its total, those of the second do not.
    orders = spark.sql("select * from values (1L, 1L, date'2024-01-01', 5.00BD), (2L, 1L, date'2024-01-01', 5.01BD) t(id, user_id, order_date, total_amount)")
    items = spark.sql("select * from values (1L, 1L, 1L, 2, 2.50BD), (2L, 2L, 1L, 2, 2.50BD) t(id, order_id, product_id, quantity, unit_price)")
    labels = {r.order_id: r.validacion for r in rel.fn_case_match(orders, items).collect()}
    assert labels[1] != labels[2]
