"""Stored tables changed by feed updates, order exports and account merges."""

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from shoplake.plans import stock
from shoplake.schema import SPECS
from tests.oracle import assert_same_rows

DAY = dt.date(2024, 5, 1)


def rows(df):
    return Counter(map(tuple, df.collect()))


def shop(spark, **tables):
    return {name: spark.createDataFrame(data, SPECS[name].ddl()) for name, data in tables.items()}


def feed(spark, *products):
    body = json.dumps({"products": list(products), "total": len(products)})
    page = [(1, 1, 0, 30, dt.datetime(2025, 10, 1), 200, body)]
    return spark.createDataFrame(page, "fetch_id long, run_id long, request_skip int, request_limit int, fetched_at timestamp, http_status int, body string")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stock_balance_matches_sql(spark, size):
    root = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same_rows(stock.stock_balance_between_runs_job(spark, root), stock.STOCK_BALANCE_BETWEEN_RUNS_SQL, root)
