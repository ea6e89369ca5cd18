"""Co-purchase analyses: product pairs, association rules, product communities and centrality.

A pair co-occurs in an order when both products are on its lines. Lines are first
reduced to distinct (order, product) pairs; pairs are then formed within each order,
which is the support of every pair count. Large orders are split into chunks so that
no single task forms all pairs of one basket (see ``pair_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import fold
from shoplake.operators.graph import connected_components, weighted_pagerank
from shoplake.plans.common import dealt
from shoplake.sources.tables import read_table


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the order lines."""
    return (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def pair_counts(items: DataFrame, min_orders: int = 1, max_chunk: int = 256) -> DataFrame:
    """(product_a, product_b, orders): distinct orders holding both, product_a < product_b.

    Pairs are formed within each order. An order with k distinct products is split into
    ceil(k / max_chunk) hash chunks and every pair of chunks becomes its own join key, so
    a basket far larger than usual spreads its k(k-1)/2 pairs over many tasks instead of
    one; ordinary baskets are a single chunk. Pairs are then counted with map-side
    partial aggregation.
    """
    lines = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id")
    lines = dealt(lines, "order_id").distinct()
    sized = lines.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    sized = sized.withColumn("chunks", F.ceil(F.col("k") / max_chunk).cast("int")).withColumn(
        "chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int")
    )
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = sized.select(
        "order_id", F.col("product_id").alias("product_a"), F.col("chunk").alias("chunk_a"), every_chunk.alias("chunk_b")
    )
    right = sized.select(
        F.col("order_id").alias("o2"),
        F.col("product_id").alias("product_b"),
        every_chunk.alias("c_a"),
        F.col("chunk").alias("c_b"),
    )
    pairs = left.join(
        right,
        (left["order_id"] == right["o2"])
        & (left["chunk_a"] == right["c_a"])
        & (left["chunk_b"] == right["c_b"])
        & (left["product_a"] < right["product_b"]),
    )
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders) if min_orders > 1 else counts


# -------------------------------------------------------- products_bought_together
def products_bought_together(items: DataFrame, k: int = 100) -> DataFrame:
    """The k product pairs found together in the most orders (ties by product_a, then product_b)."""
    return pair_counts(items).orderBy(F.col("orders").desc(), "product_a", "product_b").limit(k)


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_table(spark, root, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
ORDER BY orders DESC, product_a, product_b
LIMIT 100
"""


# ------------------------------------------------------------ association_rules
def association_rules(
    items: DataFrame, min_support: float = 0.001, min_pair_orders: int = 2, min_confidence: float = 0.2
) -> DataFrame:
    """Rules A -> B with support, confidence and lift, for pairs in enough orders and confident enough."""
    b = baskets(items)
    n = b.select(F.count_distinct("order_id")).scalar()
    singles = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    pairs = pair_counts(items, min_pair_orders).where(F.col("orders") >= n * F.lit(min_support))
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders")
    )
    ca = singles.select(F.col("product_id").alias("antecedent"), F.col("c").alias("c_a"))
    cb = singles.select(F.col("product_id").alias("consequent"), F.col("c").alias("c_b"))
    rules = both.join(ca, "antecedent").join(cb, "consequent")
    confidence = F.col("orders") / F.col("c_a")
    return rules.where(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        F.col("orders").alias("pair_orders"),
        (F.col("orders") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("c_b") / n)).alias("lift"),
    )


def association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return association_rules(read_table(spark, root, "order_items"))


ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS ab
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY 1, 2
)
SELECT p.a AS antecedent, p.b AS consequent, p.ab AS pair_orders, p.ab / n.n AS support,
       p.ab / ca.c AS confidence, (p.ab / ca.c) / (cb.c / n.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cb ON cb.product_id = p.b, n
WHERE p.ab >= 2 AND p.ab >= 0.001 * n.n AND p.ab / ca.c >= 0.2
"""


# ------------------------------------------------------- copurchase_components
def copurchase_edges(items: DataFrame, min_orders: int = 2) -> DataFrame:
    return pair_counts(items, min_orders).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("orders").alias("weight")
    )


def copurchase_components(items: DataFrame) -> DataFrame:
    """Products joined by pairs bought together in two or more orders, grouped into connected components."""
    comps = connected_components(copurchase_edges(items))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def copurchase_components_job(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_components(read_table(spark, root, "order_items"))


# ----------------------------------------------------- product_rank_copurchase
def product_rank_copurchase(items: DataFrame) -> DataFrame:
    """Stationary random-walk score (PageRank, damping 0.85) on the weighted co-purchase graph."""
    ranks = weighted_pagerank(copurchase_edges(items))
    return ranks.select(F.col("node").alias("product_id"), "rank")


def product_rank_copurchase_job(spark: SparkSession, root: str) -> DataFrame:
    return product_rank_copurchase(read_table(spark, root, "order_items"))


# -------------------------------------------------------- user_identity_clusters
def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Accounts linked by a shared folded email, or a shared folded name with the same sign-up text.

    Each group of accounts sharing a key is linked as a star to its smallest id (never
    as all pairs), and clusters are the connected components of those links.
    """
    u = users.where(F.col("id").isNotNull())
    by_email = u.where(F.col("email").isNotNull()).select("id", fold(F.col("email"), strip=True).alias("k"))
    by_name = u.where(F.col("name").isNotNull() & F.col("created_at").isNotNull() & (F.col("created_at").cast("string") != "")).select(
        "id", F.concat_ws("\u0001", fold(F.col("name"), strip=True), F.col("created_at").cast("string")).alias("k")
    )
    keyed = by_email.withColumn("kind", F.lit("e")).unionByName(by_name.withColumn("kind", F.lit("n"))).distinct()
    anchors = keyed.groupBy("kind", "k").agg(F.min("id").alias("anchor"))
    links = keyed.join(anchors, ["kind", "k"]).where(F.col("id") != F.col("anchor")).select(
        F.col("id").alias("src"), F.col("anchor").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def user_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return user_identity_clusters(read_table(spark, root, "shop_users"))
