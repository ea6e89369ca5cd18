import pytest
from shoplake.plans import sales as s


def test_stockout_risk_by_category_counts_the_risk_report(spark, odd):
    risk = s.stockout_risk(*(spark.read.parquet(f"{odd}/{t}.parquet") for t in ("products", "product_details", "categories", "order_items")))
    expected = {}
    for r in risk.collect():
        low, units = expected.setdefault(r.categoria, [0, 0])
        expected[r.categoria] = [low + 1, units + (r.unidades_vendidas or 0)]
    got = {r.categoria: [r.critico + r.bajo, r.units or 0] for r in s.stockout_risk_by_category_job(spark, odd).collect()}
    assert got == expected
