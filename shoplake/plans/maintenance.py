"""Jobs that change stored tables: feed updates, order exports and merged user accounts.

Each reads the latest published version, stages what changes and publishes it at once, so a job that
dies leaves the tables as they were and running it again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.details import checked_records, enrich_details, latest_details, merge_details
from shoplake.operators.warehouse import Warehouse
from shoplake.plans.baskets import user_identity_clusters

ACCOUNT_MAP = "account_map"
ACCOUNT_MAP_DDL = "user_id bigint, surviving_id bigint"


def replace_details(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Rebuild the stored product_details from the saved feed pages; its previous content goes.

    Raises ``FeedRejected``, changing nothing, if a page has no usable attempt or a record is invalid.
    """
    base = wh.version()
    new = enrich_details(pages, wh.table("products", base))
    wh.publish({"product_details": wh.stage("product_details", new)}, base)
    return wh.table("product_details")


def update_details(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge the last feed record per known product into the stored product_details.

    Stored rows that the feed does not mention stay, also those of products no longer in the catalog.
    The same failures as in ``replace_details`` leave the table unchanged.
    """
    base = wh.version()
    stored, products = wh.table("product_details", base), wh.table("products", base)
    new = merge_details(stored, latest_details(checked_records(pages, products)))
    wh.publish({"product_details": wh.stage("product_details", new)}, base)
    return wh.table("product_details")


def load_changed_orders(wh: Warehouse, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Merge an export of new and changed orders into the stored headers and lines.

    ``orders`` and ``items`` hold the exported headers and all lines of these orders. Each exported
    order replaces the stored one with all its lines, so lines that the export lacks are cancelled;
    every other stored row stays. Headers and lines change together, and only the files that hold
    exported orders are written anew. Merging the same export again changes no row.
    """
    base, exported = wh.version(), orders.select("id")
    wh.publish(
        {
            "shop_orders": wh.stage_merge("shop_orders", "id", exported, orders),
            "order_items": wh.stage_merge("order_items", "order_id", exported, items),
        },
        base,
    )
    return wh.tables("shop_orders", "order_items")


def merge_user_accounts(wh: Warehouse) -> dict[str, DataFrame]:
    """Merge the accounts of one person into the one with the smallest id and give it their orders.

    Accounts belong together as in ``user_identity_clusters``. Publishes shop_users without the merged
    accounts, shop_orders with surviving user ids (null and unknown ids stay; no row is lost) and
    ``account_map``, one row per account that was merged away. Merging again changes no order.
    """
    wh.define_tables(extra={ACCOUNT_MAP: ACCOUNT_MAP_DDL})
    base = wh.version()
    users, orders = wh.table("shop_users", base), wh.table("shop_orders", base)
    clusters = user_identity_clusters(users).where("user_id <> cluster_id")
    merged = wh.stage(ACCOUNT_MAP, clusters.select("user_id", F.col("cluster_id").alias("surviving_id")))
    moved = wh.spark.read.schema(ACCOUNT_MAP_DDL).parquet(merged).withColumnRenamed("user_id", "merged_id")
    # The shared guest account holds many orders, but merged accounts are few: their size decides the join.
    owners = orders.join(moved, orders["user_id"] == moved["merged_id"], "left")
    owners = owners.withColumn("user_id", F.coalesce("surviving_id", "user_id")).select(*orders.columns)
    left = users.join(moved, users["id"] == moved["merged_id"], "left_anti")
    earlier = wh.table(ACCOUNT_MAP, base)
    # Accounts merged in earlier runs may now lead to an account that was merged in this one.
    earlier = earlier.join(moved, earlier["surviving_id"] == moved["merged_id"], "left").select(
        earlier["user_id"], F.coalesce(moved["surviving_id"], earlier["surviving_id"]).alias("surviving_id")
    )
    whole_map = earlier.unionByName(moved.withColumnRenamed("merged_id", "user_id")).distinct()
    wh.publish(
        {
            "shop_users": wh.stage("shop_users", left),
            "shop_orders": wh.stage("shop_orders", owners),
            ACCOUNT_MAP: wh.stage(ACCOUNT_MAP, whole_map),
        },
        base,
    )
    return wh.tables("shop_users", "shop_orders", ACCOUNT_MAP)
