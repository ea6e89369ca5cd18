import pytest
from pyspark.sql import functions as F

from shoplake.plans import approx as a


@pytest.fixture(params=["sf001", "sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_buyers_per_product_error(spark, root):
    items = spark.read.parquet(f"{root}/order_items.parquet")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    exact = {
        r.product_id: r.n
        for r in items.join(orders.where("user_id is not null"), items.order_id == orders.id)
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = {r.product_id: r.buyers_est for r in a.approx_buyers_per_product_job(spark, root).collect()}
    assert set(got) == set(exact)
    close = 0
    for p, n in exact.items():
        err = abs(got[p] - n)
        assert err <= 0.25 * n
        if n <= 100:
            assert err <= 1
        close += err <= 0.10 * n
    assert close >= 0.99 * len(exact)


def test_quantiles_rank_error(spark, root):
    totals = sorted(
        r.total_amount for r in spark.read.parquet(f"{root}/shop_orders.parquet").where("total_amount is not null").collect()
    )
    n = len(totals)
    for r in a.approx_order_total_quantiles_job(spark, root).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks and any(abs(k - r.quantile * n) <= 0.01 * n for k in ranks)


def test_heavy_hitters(spark, root):
    items = spark.read.parquet(f"{root}/order_items.parquet")
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_est for r in a.approx_heavy_hitter_products_job(spark, root).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    for p, c in got.items():
        assert exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n


def test_monthly_buyers(spark, root):
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").where("user_id is not null and order_date is not null")
    exact = {
        (r.y, r.m): r.n
        for r in orders.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = {(r.year, r.month): r.buyers_est for r in a.approx_monthly_active_buyers_job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n <= 100 else 0.05 * n)


def test_sampled_ticket_arithmetic(spark, root):
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    kept = (
        orders.sample(withReplacement=False, fraction=0.01, seed=11)
        .where("order_date between '2024-01-01' and '2024-12-31' and total_amount is not null")
        .toPandas()
    )
    r = a.sampled_average_ticket(orders, seed=11).first()
    assert r.sample_rows == len(kept)
    if len(kept) >= 2:
        values = kept.total_amount.astype(float)
        assert r.estimate == pytest.approx(values.mean())
        assert r.half_width_95 == pytest.approx(1.96 * values.std(ddof=1) / len(kept) ** 0.5)
    else:
        assert r.estimate is None and r.half_width_95 is None


def test_sampled_ticket_coverage(spark):
    """The 95% interval, doubled, should hold the exact mean for nearly every sample."""
    import os

    orders = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "shop_orders.parquet")).cache()
    exact = (
        orders.where("order_date between '2024-01-01' and '2024-12-31' and total_amount is not null")
        .agg(F.avg(F.col("total_amount").cast("double")))
        .first()[0]
    )
    held = 0
    for seed in range(20):
        r = a.sampled_average_ticket(orders, seed=seed).first()
        held += abs(r.estimate - exact) <= 2 * r.half_width_95
    assert held >= 18
