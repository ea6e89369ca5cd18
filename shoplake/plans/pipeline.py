"""The shop's load jobs: strict reload, quarantining reload and the row-count audit.

The strict job replaces the seven CSV-sourced tables and product_details together or
not at all: every input is typed and written to a staging folder once (one pass over
the CSV), checks run on the staged Parquet, and one version record lets the tables consist
of their staged folders only when every check passed. The quarantining job instead sets rejected rows aside,
naming the first rule each breaks, and publishes the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.details import checked_records, latest_details
from shoplake.operators.load import cast_to_spec
from shoplake.operators.quality import first_broken_rule, row_flags
from shoplake.operators.warehouse import Warehouse
from shoplake.plans import reports
from shoplake.schema import CSV_TABLES, SHOP_TABLES, SPECS
from shoplake.sources.csv import csv_scan_by_name
from shoplake.sources.feed import known_records, typed_records
from shoplake.sources.tables import read_table

OK, EMPTY = "[OK]", "[EMPTY]"
QUARANTINE = "quarantine"
QUARANTINE_DDL = "table_name string, row_key string, rule string, copies bigint"


class LoadRejected(RuntimeError):
    """The strict load found blocking violations; no table was changed."""

    def __init__(self, report_rows: list):
        self.report_rows = report_rows
        bad = [r["table_name"] for r in report_rows if r["violations"]]
        super().__init__(f"blocking violations in: {', '.join(bad)}")


# -------------------------------------------------------------- row_count_audit
def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, labelled [OK] when non-empty and [EMPTY] otherwise. Never fails on empty tables."""
    frames = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()
    ]
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    return counts.withColumn("status", F.when(F.col("row_count") > 0, OK).otherwise(EMPTY))


def row_count_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return row_count_audit({t.name: read_table(spark, root, t.name) for t in SHOP_TABLES})


ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS row_count, "
    f"CASE WHEN count(*) > 0 THEN '[OK]' ELSE '[EMPTY]' END AS status FROM {t.name}"
    for t in SHOP_TABLES
)


# ---------------------------------------------------------------- manifest load
def read_exports(spark: SparkSession, csv_paths: dict[str, str]) -> dict[str, DataFrame]:
    """Typed rows of each CSV export (with a ``violation`` flag for failed casts).

    Fails before anything is written when a file or a declared column is missing.
    """
    typed = {}
    for name in CSV_TABLES:
        spec = SPECS[name]
        strings = csv_scan_by_name(spark, csv_paths[name], spec.column_names)
        typed[name] = cast_to_spec(strings, spec)
    return typed


def stage_exports(wh: Warehouse, typed: dict[str, DataFrame]) -> dict[str, str]:
    return {name: wh.stage(name, df.drop("violation")) for name, df in typed.items()}


def check_staged(spark: SparkSession, staged: dict[str, str]) -> list:
    """Per table: rows read, rows breaking a blocking rule, rows with an orphan reference.

    A failed cast leaves a null in a required column, so it counts under the null rule.
    """
    tables = {name: spark.read.parquet(path) for name, path in staged.items()}
    frames = []
    for name in CSV_TABLES:
        flagged = row_flags(tables[name], SPECS[name], tables)
        bad = F.col("_key") | F.col("_unique") | F.col("_null") | F.col("_domain")
        frames.append(
            flagged.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(bad).alias("violations"),
                F.count_if(F.col("_orphan")).alias("orphans"),
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b), frames).collect()
    return [r.asDict() for r in rows]


def manifest_load(spark: SparkSession, wh: Warehouse, csv_paths: dict[str, str]) -> DataFrame:
    """Load the seven CSV exports and replace the seven tables together only if no row breaks a blocking rule."""
    wh.define_tables()
    staged = stage_exports(wh, read_exports(spark, csv_paths))
    report = check_staged(spark, staged)
    loaded = all(r["violations"] == 0 for r in report)
    if loaded:
        wh.publish(staged)
    rows = [(r["table_name"], r["rows_read"], r["violations"], r["orphans"], loaded) for r in report]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, violations bigint, orphans bigint, loaded boolean"
    )


def split_staged(spark: SparkSession, path: str, spec) -> DataFrame:
    """Distinct typed rows (with ``copies``) read back from staging, each with its first broken rule or null."""
    distinct = spark.read.parquet(path)
    flagged = row_flags(distinct, spec, None)
    return flagged.select(*distinct.columns, first_broken_rule().alias("rule"))


# ---------------------------------------------------------------------- run_all
def run_all(spark: SparkSession, wh: Warehouse, csv_paths: dict[str, str], pages: DataFrame) -> DataFrame:
    """The whole strict job: define tables, reload seven exports, rebuild details from the feed, audit.

    Nothing is published unless the exports and the feed pass their checks; on failure
    ``LoadRejected`` or ``FeedRejected`` is raised and the published tables stay as they were.
    """
    wh.define_tables()
    staged = stage_exports(wh, read_exports(spark, csv_paths))
    report = check_staged(spark, staged)
    if any(r["violations"] for r in report):
        raise LoadRejected(report)
    products = spark.read.parquet(staged["products"])
    staged["product_details"] = wh.stage("product_details", latest_details(checked_records(pages, products)))
    wh.publish(staged)
    return row_count_audit(wh.tables(*[t.name for t in SHOP_TABLES]))


def run_all_with_quarantine(spark: SparkSession, wh: Warehouse, csv_paths: dict[str, str], pages: DataFrame) -> DataFrame:
    """Nightly job that quarantines bad rows instead of failing, then publishes and audits.

    The seven exports are split into clean distinct rows and rejected rows (first rule
    broken); product_details is rebuilt from the feed against the published products,
    quarantining records that would fail the strict job (rule 'feed') and skipping pages
    without a usable attempt. Re-running on the same input produces identical tables.
    """
    wh.define_tables(extra={QUARANTINE: QUARANTINE_DDL})
    staged, rejects = {}, []
    for name in CSV_TABLES:
        spec = SPECS[name]
        text = csv_scan_by_name(spark, csv_paths[name], spec.column_names)
        # Distinct rows are judged as exported text, so rows that differ only in text that
        # fails to convert stay distinct; one staging write is one pass over the export.
        distinct = text.groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("copies"))
        typed = cast_to_spec(distinct, spec, keep_raw=(spec.key,), carry=("copies",)).drop("violation")
        split = split_staged(spark, wh.stage(f"{name}_split", typed), spec)
        staged[name] = wh.stage(name, split.where(F.col("rule").isNull()).select(*spec.column_names))
        rejects.append(
            split.where(F.col("rule").isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(f"{spec.key}_raw").alias("row_key"), "rule", "copies"
            )
        )
    products = spark.read.parquet(staged["products"])
    records = typed_records(pages)
    no_id = records.where(F.col("product_id").isNull())
    known = known_records(records.where(F.col("product_id").isNotNull()), products)
    feed_rejects = no_id.unionByName(known.where(~F.col("valid"))).select(
        F.lit("product_details").alias("table_name"),
        F.col("product_id").cast("string").alias("row_key"),
        F.lit("feed").alias("rule"),
        F.lit(1).cast("long").alias("copies"),
    )
    staged["product_details"] = wh.stage("product_details", latest_details(known.where(F.col("valid"))))
    staged[QUARANTINE] = wh.stage(QUARANTINE, reduce(lambda a, b: a.unionByName(b), rejects + [feed_rejects]))
    wh.publish(staged)
    return row_count_audit(wh.tables(*[t.name for t in SHOP_TABLES], QUARANTINE))


# --------------------------------------------------------------- nightly_reports
#: The business reports of each night and the tables they read.
REPORTS = {
    reports.sales_volume: ["shop_orders"],
    reports.priciest_products: ["products"],
    reports.first_order_dates: ["shop_users", "shop_orders"],
    reports.average_ticket: ["shop_orders"],
    reports.best_sellers: ["products", "order_items"],
    reports.inactive_users: ["shop_users", "shop_orders"],
    reports.order_reconciliation: ["shop_orders", "order_items"],
    reports.sales_by_rating_band: ["products", "product_details", "order_items"],
    reports.top_spenders: ["shop_users", "shop_orders", "order_items", "product_details"],
    reports.stockout_risk: ["products", "product_details", "categories", "order_items"],
}


def nightly_reports(spark: SparkSession, wh: Warehouse, csv_paths: dict[str, str], pages: DataFrame) -> DataFrame:
    """Load the shop tables with quarantine, then store all ten business reports: report, row_count.

    The reports read one version of the tables, whatever is published while they run, and appear
    together, each as a table under its name that replaces the previous night's.
    """
    run_all_with_quarantine(spark, wh, csv_paths, pages)
    version, staged, rows = wh.version(), {}, []
    for report, names in REPORTS.items():
        name = report.__name__
        staged[name] = wh.stage(name, report(*[wh.table(n, version) for n in names]))
        rows.append((name, spark.read.parquet(staged[name]).count()))
    wh.publish(staged)
    return spark.createDataFrame(rows, "report string, row_count bigint")
