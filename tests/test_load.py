import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from shoplake.plans.pipeline import ROW_COUNT_AUDIT_SQL, row_count_audit_job
from shoplake.sources.fetch import function_transport, paged_fetch, read_log, resume_fetch
from tests.oracle import assert_same_rows


def scratch(spark, purpose):
    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/tests/{purpose}/{uuid.uuid4().hex}"


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_row_count_audit_matches_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(row_count_audit_job(spark, root), ROW_COUNT_AUDIT_SQL, root)


def _assign_brute(rows):
    counter, out = 0, []
    for rid, src in sorted(rows, key=lambda r: r[1]):
        if rid is None or rid == 0:
            counter += 1
            out.append((counter, src))
        else:
            counter = max(counter, rid)
            out.append((rid, src))
    return sorted(out)


CLEAN = {
    "countries": "code,name,region,population\nAA,Alfa,Americas,3000000000\n",
    "categories": "id,slug,name\n1,tools,Tools\n2,toys,Toys\n",
    "shop_users": "id,name,email,country_code,created_at\n1,Ana,a1@example.com,AA,2023-01-01\n2,Luis,l@example.com,AA,2023-01-02\n",
    "products": "id,name,price,category_id\n1,Hammer,10.00,1\n2,Kite,20.005,2\n",
    "shop_orders": "id,user_id,order_date,total_amount\n1,1,2024-01-01,40.00\n2,3,2024-02-01,5.00\n",
    "order_items": "id,order_id,product_id,quantity,unit_price\n1,1,1,2,10.00\n2,1,2,1,20.00\n",
    "shipping_regions": "country_code,region,shipping_zone,estimated_days\nAA,Americas,AMER,3\n",
}


def write_exports(files):
    base = tempfile.mkdtemp(prefix="run-")
    return {name: write_file(os.path.join(base, f"{name}.csv"), text) for name, text in files.items()}


def _pages(spark, pages):
    rows = [(i + 1, 1, skip, 30, dt.datetime(2025, 10, 1), 200, json.dumps(body)) for i, (skip, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "fetch_id long, run_id long, request_skip int, request_limit int, fetched_at timestamp, http_status int, body string")


def test_paged_fetch_and_resume(spark):
    catalog = [{"id": i, "stock": i % 7, "rating": 4.5} for i in range(1, 71)]
    marker = os.path.join(tempfile.mkdtemp(prefix="run-"), "failed-once")

    def fake_service(skip, limit):
        # Made-up stand-in for the remote feed: page 30 fails the first time it is asked for.
        if skip == 30 and not os.path.exists(marker):
            open(marker, "w").close()
            return 503, "<html>busy</html>"
        return 200, json.dumps({"products": catalog[skip : skip + limit], "total": len(catalog), "skip": skip})

    log = scratch(spark, "log")
    transport = function_transport(fake_service, max_parallel=1)
    rows = paged_fetch(spark, transport, log).collect()
    usable = sorted(r.request_skip for r in rows if r.http_status == 200)
    assert usable == [0, 30, 60]
    assert len({r.fetch_id for r in rows}) == len(rows) == 4
    before = read_log(spark, log).count()
    resume_fetch(spark, transport, log)
    assert read_log(spark, log).count() == before  # nothing left to fetch


def test_resume_fetches_only_missing_pages(spark):
    catalog = [{"id": i, "stock": 1} for i in range(1, 91)]

    def flaky(skip, limit):
        # Made-up stand-in for the remote feed: page 60 is always unavailable.
        if skip == 60:
            return 503, "<html>busy</html>"
        return 200, json.dumps({"products": catalog[skip : skip + limit], "total": len(catalog)})

    def healthy(skip, limit):
        return 200, json.dumps({"products": catalog[skip : skip + limit], "total": len(catalog)})

    log = scratch(spark, "log")
    paged_fetch(spark, function_transport(flaky, max_parallel=1), log, max_attempts=2)
    before = sorted((r.fetch_id, r.request_skip, r.http_status) for r in read_log(spark, log).collect())
    assert [s for _, s, status in before if status == 200] == [0, 30]
    resume_fetch(spark, function_transport(healthy, max_parallel=1), log)
    after = sorted((r.fetch_id, r.request_skip, r.http_status) for r in read_log(spark, log).collect())
    assert after[: len(before)] == before  # old pages untouched
    assert [(s, status) for _, s, status in after[len(before) :]] == [(60, 200)]


@pytest.mark.parametrize("total,requests", [(0, 1), (30, 1), (31, 2), (194, 7)])
def test_request_count_follows_total(spark, total, requests):
    catalog = [{"id": i} for i in range(1, total + 1)]

    def service(skip, limit):
        return 200, json.dumps({"products": catalog[skip : skip + limit], "total": total})

    log = scratch(spark, "log")
    rows = paged_fetch(spark, function_transport(service, max_parallel=2), log).collect()
    assert len(rows) == requests
    assert sorted(r.request_skip for r in rows) == [30 * i for i in range(requests)]


def test_changed_total_is_an_error(spark):
    from shoplake.sources.fetch import FeedChanged

    def shifting(skip, limit):
        # Made-up stand-in for a feed that grows while it is being read.
        return 200, json.dumps({"products": [{"id": skip + 1}], "total": 40 if skip == 0 else 41})

    with pytest.raises(FeedChanged):
        paged_fetch(spark, function_transport(shifting, max_parallel=1), scratch(spark, "log"))
