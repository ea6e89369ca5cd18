"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pieces (words with their leading space, numbers, marks, white space), and
each piece is merged on its own. The merge with the lowest rank comes first, leftmost among
equals. A segment tree over the ranks of neighbouring pairs holds the next merge at its root;
each merge updates the few ranks beside it, so a piece of n bytes takes O(n log n) steps even
where a text is one unbroken run of letters.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.tables import read_table

PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces whose ids a task remembers at once; the memory is emptied when full.
REMEMBERED = 300_000
NODE = 64
NONE = 1 << 60
SPARK = {"array<int>": T.ArrayType(T.IntegerType()), "string": T.StringType()}
ARROW = {"array<int>": pa.list_(pa.int32()), "string": pa.string()}


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {chr(b if b in printable else next(rest)): b for b in range(256)}


class RankTree:
    """Segment tree over the ranks of neighbouring pairs; its root knows the leftmost lowest one.

    A node spans 64 entries of the level below, which Python searches at once.
    """

    def __init__(self, ranks: list[int]):
        self.levels = [ranks]
        while len(ranks) > NODE:
            ranks = [min(ranks[i : i + NODE]) for i in range(0, len(ranks), NODE)]
            self.levels.append(ranks)

    def lowest(self) -> int | None:
        """Place of the leftmost lowest rank, or None if no pair can be merged."""
        rank = min(self.levels[-1], default=NONE)
        if rank == NONE:
            return None
        place = self.levels[-1].index(rank)
        for level in self.levels[-2::-1]:
            place = level.index(rank, NODE * place)
        return place

    def set(self, place: int, rank: int) -> None:
        """Change one rank; a place behind the last pair is left out."""
        below = self.levels[0]
        if place >= len(below):
            return
        below[place] = rank
        for level in self.levels[1:]:
            place //= NODE
            level[place] = min(below[NODE * place : NODE * (place + 1)])
            below = level


class Tokenizer:
    """Vocabulary and merges of a byte-level BPE model."""

    def __init__(self, vocabulary: dict[str, int], merges: list, added: dict[str, int]):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in vocabulary.items()}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.merges = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = as_bytes(a), as_bytes(b)
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_json(cls, content: str) -> Tokenizer:
        """From the text of a tokenizer.json file."""
        spec = json.loads(content)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in added}
        return cls(vocabulary, spec["model"]["merges"], added)

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ids = [self.single[b] for b in piece]
        merges, nothing = self.merges, (NONE, 0)
        get = merges.get
        ranks = [get(pair, nothing)[0] for pair in zip(ids, ids[1:])]
        n = len(ids)
        if n <= NODE:  # the root is the only node, and closes up after each merge
            while ranks and (rank := min(ranks)) != NONE:
                left = ranks.index(rank)
                del ranks[left]
                ids[left] = merges[ids[left], ids.pop(left + 1)][1]
                if left < len(ranks):
                    ranks[left] = get((ids[left], ids[left + 1]), nothing)[0]
                if left:
                    ranks[left - 1] = get((ids[left - 1], ids[left]), nothing)[0]
            return ids
        tree = RankTree(ranks)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (left := tree.lowest()) is not None:
            right = after[left]
            ids[left] = merges[ids[left], ids[right]][1]
            ids[right] = -1
            end = after[left] = after[right]
            if end < n:
                before[end] = left
                tree.set(right, NONE)
                tree.set(left, get((ids[left], ids[end]), nothing)[0])
            else:
                tree.set(right, NONE)
                tree.set(left, NONE)
            if (start := before[left]) >= 0:
                tree.set(start, get((ids[start], ids[left]), nothing)[0])
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; added tokens that stand in it are taken as such."""
        ids: list[int] = []
        known = self.known
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                ids.append(self.added[part])
                continue
            pieces = PIECE.findall(part)
            for piece in set(pieces).difference(known):
                known[piece] = tuple(self.merged(piece.encode()))
            ids.extend(chain.from_iterable(map(known.__getitem__, pieces)))
            if len(known) > REMEMBERED:
                known.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def vocabulary_file(path: str | None = None) -> str:
    """The content of ``path``, by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def each_value(docs: DataFrame, content: str, column: str, name: str, kind: str, action) -> DataFrame:
    """``docs`` with ``name``: ``action(tokenizer, value)`` of every value of ``column``."""
    columns = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(content)  # the vocabulary, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_json(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                made = pa.array([action(tokenizer, x) for x in part.column(column).to_pylist()], ARROW[kind])
                rest = [part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*rest, made], [*columns, name])

    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField(name, SPARK[kind])])
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, content: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of every whole text (none for null or empty).

    ``content`` is the text of a tokenizer.json file. A column that is already called ``ids``
    is replaced.
    """
    return each_value(docs, content, text, ids, "array<int>", lambda t, x: t.encode(x or ""))


def decode(docs: DataFrame, content: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text`` spelled out from token ids; null ids give an empty text."""
    return each_value(docs, content, ids, text, "string", lambda t, x: t.decode(x or []))


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    content = vocabulary_file()
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), content).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(listed, 256)})
    return decode(counted, content).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
