"""Fetching the offset-paginated product-details feed into the page log.

Requests are rows of a DataFrame, so pages are fetched by executors in parallel
(capped by ``max_parallel`` partitions to respect the service's rate limits). The
network call is a *transport*: a function from a requests DataFrame
(run_id, request_skip, request_limit) to the same rows plus fetched_at, http_status
and body. Responses are appended to the Parquet page log as soon as they arrive and
always read back from it, so a task retry or a second action never refetches a page.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.ranking import lower_count
from shoplake.session import checkpointed
from shoplake.sources.feed import PAGE_SIZE, parse_pages

LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, request_skip int, request_limit int, "
    "fetched_at timestamp, http_status int, body string"
)
RESPONSE_SCHEMA = "run_id bigint, request_skip int, request_limit int, fetched_at timestamp, http_status int, body string"
FEED_FIELDS = ("id", "stock", "rating", "weight")
Transport = Callable[[DataFrame], DataFrame]


class FeedChanged(RuntimeError):
    """The feed reported different totals within one pass, so its pages do not form one snapshot."""


def http_page_fetcher(base_url: str, fields=FEED_FIELDS, timeout: float = 30.0) -> Callable[[int, int], tuple[int, str]]:
    """GET one page: ``base_url?limit=..&skip=..&select=..``; returns (status, body). Network errors give 599."""

    def fetch_page(skip: int, limit: int) -> tuple[int, str]:
        url = f"{base_url}?limit={limit}&skip={skip}&select={','.join(fields)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 599, str(err)

    return fetch_page


def function_transport(fetch_page: Callable[[int, int], tuple[int, str]], max_parallel: int = 8) -> Transport:
    """A transport calling ``fetch_page(skip, limit)`` for each request inside executor Python workers."""

    def fetch(batches):
        for pdf in batches:
            results = [fetch_page(int(s), int(n)) for s, n in zip(pdf["request_skip"], pdf["request_limit"])]
            yield pdf.assign(
                fetched_at=pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)),
                http_status=[r[0] for r in results],
                body=[r[1] for r in results],
            )[["run_id", "request_skip", "request_limit", "fetched_at", "http_status", "body"]]

    def transport(requests: DataFrame) -> DataFrame:
        return requests.repartition(max_parallel).mapInPandas(fetch, RESPONSE_SCHEMA)

    return transport


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except Exception as err:  # an empty log has no files yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _append(spark: SparkSession, log_path: str, transport: Transport, requests: DataFrame, first_id: int) -> None:
    """Fetch ``requests`` (carrying a 0-based ``seq``) and append them with fetch ids first_id + seq."""
    responses = transport(requests)
    responses = responses.join(requests.select("run_id", "request_skip", "seq"), ["run_id", "request_skip"])
    responses.select(
        (F.lit(first_id) + F.col("seq")).cast("long").alias("fetch_id"),
        "run_id",
        "request_skip",
        "request_limit",
        "fetched_at",
        "http_status",
        "body",
    ).write.mode("append").parquet(log_path)
    # File listings are cached per path; later reads of the log must see the new files.
    spark.catalog.refreshByPath(log_path)


def _next_fetch_id(spark: SparkSession, log_path: str) -> int:
    top = read_log(spark, log_path).agg(F.max("fetch_id")).first()[0]
    return 1 if top is None else top + 1


def _requests(spark: SparkSession, run_id: int, skips: DataFrame, page_size: int) -> DataFrame:
    """Requests for ``skips`` (one column request_skip) numbered 0.. in skip order via their grid position."""
    return skips.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("request_skip").cast("int").alias("request_skip"),
        F.lit(page_size).cast("int").alias("request_limit"),
    )


def fetch_requests(spark: SparkSession, transport: Transport, log_path: str, requests: DataFrame, max_attempts: int = 3) -> None:
    """Fetch (run_id, request_skip, request_limit) rows, retrying pages that are not usable.

    Each round reads the log exactly once: two scans of one path inside a plan count as
    the same scan, and Spark would reuse the older one's results. The requests are
    checkpointed first so that their plan holds no scan of the log either.
    """
    requests = checkpointed(requests)
    for _ in range(max_attempts):
        usable = parse_pages(read_log(spark, log_path)).where(F.col("usable")).select("run_id", "request_skip").distinct()
        pending = requests.join(usable, ["run_id", "request_skip"], "left_anti")
        if pending.isEmpty():
            return
        keyed = pending.withColumn("_key", F.col("run_id") * (1 << 31) + F.col("request_skip"))
        ordered = checkpointed(lower_count(keyed, "_key", "seq").drop("_key"))
        _append(spark, log_path, transport, ordered, _next_fetch_id(spark, log_path))


def paged_fetch(
    spark: SparkSession,
    transport: Transport,
    log_path: str,
    run_id: int | None = None,
    page_size: int = PAGE_SIZE,
    max_attempts: int = 3,
) -> DataFrame:
    """Fetch every page of one pass over the feed into the page log; returns that run's log rows.

    Page 0 comes first and fixes the run's total; the remaining pages are requested
    together. Failed or unusable pages are retried up to ``max_attempts`` times.
    """
    log = read_log(spark, log_path)
    if run_id is None:
        top = log.agg(F.max("run_id")).first()[0]
        run_id = 1 if top is None else top + 1
    first = spark.range(1).select(F.lit(0).alias("request_skip"))
    fetch_requests(spark, transport, log_path, _requests(spark, run_id, first, page_size), max_attempts)
    parsed = parse_pages(read_log(spark, log_path)).where(
        (F.col("run_id") == run_id) & (F.col("request_skip") == 0) & F.col("usable")
    )
    total = parsed.agg(F.max_by("total", "fetch_id")).first()[0]
    if total is None:
        raise RuntimeError(f"run {run_id}: the first page never succeeded")
    n_pages = -(-int(total) // page_size)
    if n_pages > 1:
        rest = spark.range(1, n_pages).select((F.col("id") * page_size).alias("request_skip"))
        fetch_requests(spark, transport, log_path, _requests(spark, run_id, rest, page_size), max_attempts)
    fetched = read_log(spark, log_path).where(F.col("run_id") == run_id)
    totals = parse_pages(fetched).where(F.col("usable")).agg(F.count_distinct("total_text")).first()[0]
    if totals > 1:
        raise FeedChanged(f"run {run_id}: the feed's total changed between pages; pages are kept in the log")
    return fetched


def resume_fetch(spark: SparkSession, transport: Transport, log_path: str, max_attempts: int = 3) -> DataFrame:
    """Fetch only the page requests a stopped or failed run still needs, appending them to the log."""
    from shoplake.operators.details import resume_feed_fetch

    needed = resume_feed_fetch(read_log(spark, log_path))
    fetch_requests(spark, transport, log_path, needed, max_attempts)
    return read_log(spark, log_path)
