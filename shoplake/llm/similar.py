"""Near-duplicate documents: an exact Jaccard join on word shingles, and its groups.

The join is size-aware. Two sets that are similar enough share elements among their rarest
ones, so only those are listed:

* light (small) sets list every pair of their rarest elements, which hardly ever meet by chance;
* heavy (large) sets, for which pairs would be too many, list single elements, and so do the
  small sets that are large enough to match a heavy one. These inverted lists are then scanned.

The boundary is the size at which listing and scanning cost least, from the size counts and
element frequencies of the whole corpus.

A list may hold a third of all documents, so texts are compared only where it can matter:

* equal sets are linked at once, and one of them stands in the lists for all;
* each member of a list is compared with one of them, the pivot, which unites large groups;
* members that are still in different groups are compared by short sketches of their sets, which
  bound from below in how many elements two sets differ. Only pairs within the bound need their texts.

No link is lost, and no group is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import discard, saved
from shoplake.llm.words import WordHasher, encoded, mix, slices
from shoplake.operators.graph import connected_components
from shoplake.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
#: Counters that estimate how frequent elements are; their number bounds what the driver holds.
COUNTERS = 1 << 18
#: Largest size that the boundary between light and heavy sets may take.
LIGHTEST = 64
#: Times that lists compare their members with one of them before the rest are compared in pairs.
ROUNDS = 2
#: Shingles of the members whose sketches one block compares; a small set counts as ``LEAST_SHINGLES``.
BLOCK_SHINGLES = 1 << 20
LEAST_SHINGLES = 256


def shingle_sets(texts: list[bytes], hasher: WordHasher, k: int = SHINGLE) -> Iterator[np.ndarray]:
    """The distinct k-word shingles of each text as sorted hashes; a shorter text is one shingle."""
    for first, last in slices(texts):
        words = hasher.words(texts[first:last])
        runs = hasher.runs(words.hashes, k)
        for a, b in zip(words.bounds, words.bounds[1:]):
            if b - a >= k:
                yield np.unique(runs[a : b - k + 1])
            else:
                yield hasher.runs(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def fewest_common(size: int, percent: int) -> int:
    """Elements that a set of this size shares with any set that is similar enough."""
    return -(-size * percent // 100)


def array_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def corpus_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences per counter of hashed elements, and the number of sets of each size up to LIGHTEST."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(lower=True), np.zeros(COUNTERS + LIGHTEST + 1, np.int64)
        for batch in batches:
            for s in shingle_sets(encoded(batch.column("text")), hasher):
                np.add.at(counts, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
                if len(s) <= LIGHTEST:
                    counts[COUNTERS + len(s)] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found, counts = rows.toPandas(), np.zeros(COUNTERS + LIGHTEST + 1, np.int64)
    counts[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts[:COUNTERS], counts[COUNTERS:]


def light_boundary(frequencies: np.ndarray, sizes: np.ndarray, percent: int) -> int:
    """The largest size of a light set: where rows listed plus rows scanned are fewest.

    A scan meets as many other sets as a rare element has: the occurrences that the lowest
    counters hold beyond an even spread.
    """
    rare = np.sort(frequencies)[: max(1, len(frequencies) * (100 - percent) // 100)]
    scan = 1 + max(0.0, float(rare.var() / max(rare.mean(), 1)))
    singles = [s - fewest_common(s, percent) + 1 for s in range(len(sizes))]

    def cost(boundary: int) -> float:
        pairs = sum(sizes[s] * math.comb(singles[s] + 1, 2) for s in range(2, boundary + 1))
        lists = sum(sizes[s] * singles[s] for s in range(1, len(sizes)) if 100 * s >= percent * (boundary + 1))
        return pairs + lists * (1 + scan)

    return min(range(len(sizes)), key=cost)


def ranks(elements: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Sort keys of elements: rarest first, and the same order everywhere."""
    return level[(elements % np.uint64(COUNTERS)).astype(np.int64)] | (elements >> np.uint64(8))


def parities(elements: np.ndarray) -> bytes:
    """Whether an odd number of elements falls into each of two to four bins per element, as bits.

    Two sets differ in at least as many elements as their bits do. The number of bins is a power of
    two, so that halves of a longer sketch fold into a shorter one.
    """
    bins = 1 << max(6, (2 * len(elements)).bit_length())
    counts = np.bincount((elements & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of elements in which the sets of two sketches differ at least."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def listings(docs: DataFrame, percent: int, boundary: int, shared: Broadcast) -> DataFrame:
    """(doc_id, n_shingles, own, mark, sketch, keys): the lists that each document stands in.

    ``own`` is small if most shingles of the document are frequent, so that it has little of its own.
    Equal sets have the same ``mark``; for ``sketch`` see ``parities``.
    """

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, level = WordHasher(lower=True), shared.value
        for batch in batches:
            sizes, own_parts, marks, sketches, keys = [], [], [], [], []
            for s in shingle_sets(encoded(batch.column("text")), hasher):
                n = len(s)
                sizes.append(n)
                marks.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(parities(s))
                prefix = n - fewest_common(n, percent) + 1
                ranked = ranks(s, level)
                own_parts.append(-int(1000 * (ranked >> np.uint64(56)).mean()) if n else 0)
                if 0 < prefix + 1 < n:
                    ranked = np.partition(ranked, prefix)[: prefix + 1]
                ranked = np.sort(ranked)
                alone = n == 1 or 100 * n >= percent * (boundary + 1)
                own = ranked[:prefix] if alone else ranked[:0]
                if 1 < n <= boundary:
                    i, j = np.triu_indices(min(prefix + 1, n), 1)
                    own = np.concatenate([own, mix(ranked[i] ^ mix(ranked[j]))])
                keys.append(own)
            numbers = [pa.array(column, pa.int64()) for column in (sizes, own_parts, marks)]
            columns = [batch.column("doc_id"), *numbers, pa.array(sketches, pa.binary()), array_column(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "own", "mark", "sketch", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, own long, mark long, sketch binary, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(list_keys, schema)


def possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (src, dst) that may match as far as the ``sketches`` (doc_id, n_shingles, sketch) tell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("of_src").to_numpy() + batch.column("of_dst").to_numpy()
            apart = map(least_difference, batch.column("sketch_src").to_pylist(), batch.column("sketch_dst").to_pylist())
            apart = np.fromiter(apart, np.int64, len(sizes))
            yield batch.select(["src", "dst"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * sizes))

    def side(name: str) -> DataFrame:
        return sketches.toDF(name, f"of_{name}", f"sketch_{name}")

    return pairs.join(side("src"), "src").join(side("dst"), "dst").mapInArrow(run, pairs.select("src", "dst").schema)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``block``; they stand together, but may begin in one batch and end in another."""
    held = []
    for batch in batches:
        marks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(marks)]
        for first, last in zip(cuts, cuts[1:]):
            if held and last > first and held[-1].column("block")[0].as_py() != marks[first]:
                yield pa.Table.from_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """One row for each sketch, all folded to the length of the shortest."""
    width = min(map(len, sketches)) // 8
    rows = np.zeros((len(sketches), width), np.uint64)
    for row, sketch in zip(rows, sketches):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width), axis=0)
    return rows


def pairs_apart(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(src, dst): members of one list (key, doc_id, component, n_shingles) in different groups that may match.

    Long lists are split into chunks, and each two chunks are a block of their own, so that no task
    holds a whole list. A pair is a row only if its sketches allow a match.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES)))
    chunks = members.groupBy("key").agg(F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("chunks"))
    rows = members.join(chunks, "key").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    block = F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")
    side = F.signum(F.col("chunk") - F.col("other")).cast("int").alias("side")
    rows = rows.select(block, side, "doc_id", "component").join(sketches, "doc_id")
    rows = rows.select("block", "side", "doc_id", F.xxhash64("component").alias("component"), "n_shingles", "sketch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            table = table.sort_by("side")
            side, component, sizes = (table.column(name).to_numpy() for name in ("side", "component", "n_shingles"))
            if (component == component[0]).all():
                continue
            rows, ids = sketch_matrix(table.column("sketch").to_pylist()), table.column("doc_id").combine_chunks()
            within, upper = side[0] == side[-1] == 0, int(np.searchsorted(side, 1))
            for i in range(len(side) if within else upper):
                start = i + 1 if within else upper
                apart = np.bitwise_count(rows[start:] ^ rows[i]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * (sizes[start:] + sizes[i])
                found = start + np.flatnonzero(near & (component[start:] != component[i]))
                if len(found):
                    pair = [ids.take(pa.array(np.full(len(found), i))), ids.take(pa.array(found))]
                    yield pa.RecordBatch.from_arrays(pair, ["src", "dst"])

    kind = members.schema["doc_id"].dataType.simpleString()
    found = rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, f"src {kind}, dst {kind}")
    return found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def matching_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (src, dst) whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, last, centre = WordHasher(lower=True), None, None
        for batch in batches:
            found = []
            for own, text in zip(shingle_sets(encoded(batch.column("text_dst")), hasher), batch.column("text_src").to_pylist()):
                if text != last:  # the pairs of one document often stand in a row
                    last, centre = text, next(shingle_sets([text.encode()], hasher))
                common = len(np.intersect1d(own, centre, assume_unique=True))
                found.append(common > 0 and 100 * common >= percent * (len(own) + len(centre) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(found, pa.bool_()))

    ids = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = saved(docs.where("text is not null").select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    met = pairs.join(side("dst"), "dst").join(side("src"), "src")
    links = saved(met.mapInArrow(run, pairs.select("src", "dst").schema), "links")
    discard(texts)
    return links


def united(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) joined by more ``links`` (src, dst)."""
    stars = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return saved(connected_components(stars.unionByName(links)), "groups")


def pairs_with_pivots(members: DataFrame, turn: int) -> DataFrame:
    """(src, dst): one member of each list, another in each ``turn``, and the members in other groups."""
    # What a pivot has of its own sets it apart from all members alike: first take the one with the least.
    order = F.struct(F.col("own") if turn == 0 else F.lit(0), F.xxhash64("doc_id", F.lit(turn)), "doc_id", "component")
    pivots = members.groupBy("key").agg(F.min(order).alias("pivot"))
    pairs = members.join(pivots, "key").where("component <> pivot.component")
    return pairs.select(F.col("pivot.doc_id").alias("src"), F.col("doc_id").alias("dst")).distinct()


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when 100 * common shingles >= ``percent`` * all shingles of both;
    letters A to Z count as lower case. ``component_id`` is the smallest doc_id that links lead
    to. Documents without words are linked with nothing. Rows that repeat a doc_id count as one
    document with the links of each; a null doc_id has no links and stays null.
    """
    frequencies, sizes = corpus_counts(docs)
    level = np.minimum(8 * np.log2(frequencies + 1.0), 255).astype(np.uint64) << np.uint64(56)
    level = docs.sparkSession.sparkContext.broadcast(level)  # COUNTERS numbers
    keyed = saved(listings(docs, percent, light_boundary(frequencies, sizes, percent), level), "listings")
    listed = saved(keyed.select("doc_id", "n_shingles"), "sizes")
    rows = keyed.where("doc_id is not null and n_shingles > 0")
    # Equal sets are linked at once, and only the first document of each stands in lists.
    firsts = rows.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first < last").drop("last")
    copies = saved(rows.select("doc_id", "n_shingles", "mark").join(firsts, ["n_shingles", "mark"]).where("doc_id <> first"), "copies")
    members = rows.select("doc_id", "n_shingles", "own", "mark", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low < high").select("key")
    together = members.join(shared, "key").join(copies.select("doc_id", "mark"), ["doc_id", "mark"], "left_anti")
    together = saved(together.drop("mark"), "members")
    sketches = saved(rows.select("doc_id", "n_shingles", "sketch").join(together.select("doc_id").distinct(), "doc_id"), "sketches")
    discard(keyed)
    # Similar sets are of similar size: split each list into classes of size, two for each member.
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    split = together.withColumn("size_class", F.explode(F.array(size_class, size_class + 1)))
    split = split.select("doc_id", "own", "n_shingles", F.xxhash64("key", "size_class").alias("key"))
    members = saved(split.join(distinct_lists(split), "key"), "members")
    discard(together)
    groups = saved(connected_components(copies.select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))), "groups")
    for turn in range(ROUNDS):
        pairs = pairs_with_pivots(lists_apart(with_components(members, groups)), turn)
        pairs = saved(possible_pairs(pairs, sketches, percent), "pairs")
        groups = united(groups, matching_pairs(pairs, docs, percent))
    pairs = saved(pairs_apart(lists_apart(with_components(members, groups)), sketches, percent), "pairs")
    groups = united(groups, matching_pairs(pairs, docs, percent))
    discard(members)
    discard(sketches)
    result = listed.join(groups, listed["doc_id"] == groups["node"], "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def with_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the group that each document is in so far; one without links is its own group."""
    placed = members.join(groups, members["doc_id"] == groups["node"], "left").drop("node")
    return placed.withColumn("component", F.coalesce("component", "doc_id"))


def lists_apart(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (key, component, ...) whose list spans several groups."""
    lists = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(lists.where("low < high").select("key"), "key")


def distinct_lists(members: DataFrame) -> DataFrame:
    """Keys of the lists that hold several documents; of lists with the same members, one key.

    Near copies stand together in dozens of lists. Lists are told apart by their length, ends and
    120 bits of hashes; the summed ones are short, so that no list is long enough to overflow them.
    """
    mark = F.xxhash64("doc_id")
    same = [
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(mark).alias("marks"),
        F.sum(F.shiftrightunsigned(mark, 36)).alias("upper"), F.sum(mark.bitwiseAND(F.lit((1 << 28) - 1))).alias("lower"),
    ]
    lists = members.groupBy("key").agg(*same).where("low < high")
    return lists.groupBy("n", "low", "high", "marks", "upper", "lower").agg(F.min("key").alias("key")).select("key")


def similar_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_groups(read_table(spark, root, "documents"))


def drop_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id."""
    others = similar_groups(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
