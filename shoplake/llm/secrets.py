"""Finding credentials in texts, and linking the parts of multipart ones.

Three kinds are plain enough to report alone: assignments (``password = ...``), access
identifiers (``AKIA...``) and long hexadecimal strings. Others are weak: a bare string of 40
letters and digits may be a secret key or nothing at all, and most web addresses are no
endpoint of anything. These are reported only when complementary parts stand together: an
interval join keeps a bare string that has an access identifier within its scope, and an
address that has such a linked key within its scope. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed: pattern, group and its least length.
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
)
ACCESS = (r"AKIA[A-Z0-9]+", 0, 20)
HEX = (r"[0-9a-f]{24,}", 0, 24)
KEY = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40)
ENDPOINT = (r"(?i:https?|s3)://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+", 0, 8)
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "key": KEY, "endpoint": ENDPOINT}
#: Characters within which the parts of one credential stand.
SCOPE = 400


def spans(text: Column, kind: str) -> Column:
    """Array of (start, kind, end) of the matches in ``text``, in characters, end exclusive.

    A match starts behind all earlier matches and the text between them.
    """
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x))
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x))
    steps = F.arrays_zip(between.alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,kind:int,end:int>>))")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        found = F.when(x["value"] >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(steps, none, step, lambda state: state["found"])
    nothing = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def listed(found: Column) -> Column:
    """``kind:start:end`` of all spans in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(found), one), ",")


def within(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Rows of ``parts`` (row, span) with one of ``others`` at most ``scope`` characters away.

    Both sides are cut into cells of ``scope`` characters, so only neighbours are compared, and
    no pairs come out. A part that lies in several cells comes out once for each that it shares.
    """
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))
    wide = others.select(
        F.col("row").alias("_row"), (F.col("span.start") - scope).alias("_from"), (F.col("span.end") + scope).alias("_to")
    )
    wide = wide.withColumn("_cell", cells(F.col("_from"), F.col("_to")))
    parts = parts.withColumn("cell", cells(F.col("span.start"), F.col("span.end")))
    near = (F.col("row") == F.col("_row")) & (F.col("cell") == F.col("_cell"))
    near &= (F.col("span.start") <= F.col("_to")) & (F.col("span.end") >= F.col("_from"))
    return parts.join(wide, near, "left_semi").drop("cell")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, base, linked.

    Both are arrays of (start, kind, end), kind being the place in ``KINDS``. ``base`` holds the
    plain kinds, ``linked`` the weak parts that complement each other. Null and empty texts hold
    none; equal rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.concat(*[spans(text, kind) for kind in ("assign", "access", "hex")])
    weak = F.when(text.rlike(ACCESS[0]), F.concat(spans(text, "key"), spans(text, "endpoint")))
    row = F.concat_ws("-", F.xxhash64("doc_id", text), F.crc32(text), F.length(text)).alias("row")
    found = saved(docs.select("doc_id", row, plain.alias("base"), weak.alias("weak")), "secrets")

    hopeful = found.where(F.size("weak") > 0)
    parts = hopeful.select("row", F.explode(F.concat("base", "weak")).alias("span"))
    of = lambda kind: parts.where(F.col("span.kind") == list(KINDS).index(kind))
    keys = within(of("key"), of("access"), scope)
    linked = keys.unionByName(within(of("endpoint"), keys, scope))
    linked = linked.groupBy("row").agg(F.collect_set("span").alias("linked"))
    return found.join(linked, "row", "left").select("doc_id", "base", F.coalesce("linked", F.slice("base", 1, 0)).alias("linked"))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each plain kind, their digest, and all spans."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == list(KINDS).index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "linked")).alias("spans"),
    )
