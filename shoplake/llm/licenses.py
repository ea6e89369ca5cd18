"""Finding license notices in texts by patience alignment.

A notice is looked for around the rarest of the words that it cannot do without. The words there
are aligned with the notice: words that occur once on both sides are anchors, the longest series
of anchors in the same order is kept, and the gaps between them are aligned in the same way. The
share of the notice's words that find a partner is its coverage, so notices with changed, missing
or added words are still found. The words that tell one license from another stand in braces in
the notice: all of them must find a partner, with no word between them that makes another license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.notices import known_notices
from shoplake.sources.tables import read_table

LEAST_COVERAGE = 0.8
TOKEN = re.compile(r"\w+|(?<=\w)\+")
#: Words that make another license of a name they are put into, as numbers do.
VARIANTS = frozenset(
    "affero attribution clear derivative derivatives derivs documentation lesser library nc nd no noderivatives noderivs "
    "non noncommercial sa share sharealike".split()
)
NUMBER = re.compile(r"v?\d+")
#: Other words that may stand between two words of a name.
MOST_BETWEEN = 4


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in a, in b) of equal words, rising on both sides."""
    pairs: list[tuple[int, int]] = []
    open_gaps = [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
        kept = rising(anchors)
        pairs += kept
        ends = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
        if kept:
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``anchors`` that also rises on the second side (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for n, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [j], [n]
    kept, n = [], piles[-1] if piles else -1
    while n >= 0:
        kept.append(anchors[n])
        n = below[n]
    return kept[::-1]


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower().replace("licence", "license"))


class Notice:
    def __init__(self, license_id: str, text: str, coverage: float):
        self.license_id, self.coverage = license_id, coverage
        self.words: list[str] = []
        self.names: list[range] = []
        for i, part in enumerate(re.split("[{}]", text)):
            start = len(self.words)
            self.words += tokens(part)
            if i % 2:
                self.names.append(range(start, len(self.words)))
        if not self.names:
            raise ValueError(f"no name in braces in a notice of {license_id}: {text[:80]}")
        spare = int(len(self.words) * (1 - coverage) + 1e-9)
        needed = [i for name in self.names for i in name] if spare else range(len(self.words))
        #: Words that stand in every text with this notice, with their place in it.
        self.needed = {self.words[i]: i for i in reversed(needed)}

    def named(self, pairs: list[tuple[int, int]], words: list[str], goes_on: Callable[[int], bool]) -> bool:
        """Whether ``words`` hold each name in full, and not as a part of another one."""
        partner = dict(pairs)
        for name in self.names:
            places = [partner.get(i, -1) for i in name]
            if -1 in places or goes_on(places[-1]):
                return False
            before = words[places[0] - 1] if places[0] and places[0] - 1 not in partner.values() else ""
            if before in VARIANTS:
                return False
            for i, j in zip(places, places[1:]):
                between = words[i + 1 : j]
                if len(between) > MOST_BETWEEN or any(w in VARIANTS or NUMBER.fullmatch(w) for w in between):
                    return False
        return True

    def found(
        self, words: list[str], at: Mapping[str, list[int]], goes_on: Callable[[int], bool]
    ) -> Iterator[tuple[int, int, float]]:
        """(first word, last word, coverage) of each place in ``words`` where the notice stands.

        ``at`` has the places of each needed word; ``goes_on`` tells whether a name that ends with
        a word goes on behind it.
        """
        size, done = len(self.words), -1
        slack = size // 4 + 1
        seed = min(self.needed, key=lambda w: (len(at[w]), -len(w), w))
        for place in at[seed]:
            if place <= done:
                continue
            first = max(place - self.needed[seed] - slack, done + 1)
            near = words[first : first + size + 2 * slack]
            pairs = align(self.words, near)
            if len(pairs) >= self.coverage * size and self.named(pairs, near, lambda i: goes_on(first + i)):
                done = first + pairs[-1][1]
                yield first + pairs[0][1], done, len(pairs) / size


def scan(text: str, notices: Mapping[frozenset[str], list[Notice]]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of the notices in a text, in characters; the best where some overlap.

    ``notices`` are listed by the words they need.
    """
    there = set(tokens(text))
    near = [n for needed, those in notices.items() if needed <= there for n in those]
    if not near:
        return []
    spans = [m.span() for m in TOKEN.finditer(text)]
    words = [text[a:b].lower().replace("licence", "license") for a, b in spans]
    at: dict[str, list[int]] = {word: [] for n in near for word in n.needed}
    for i, word in enumerate(words):
        if word in at:
            at[word].append(i)

    def goes_on(i: int) -> bool:
        if i + 1 == len(words):
            return False
        link, word = text[spans[i][1] : spans[i + 1][0]], words[i + 1]
        if link == ".":
            return bool(NUMBER.fullmatch(word)) and word != "0"
        return word == "+" if not link else link == "-" and (word in VARIANTS or bool(NUMBER.fullmatch(word)))

    hits = []
    for notice in near:
        for first, last, coverage in notice.found(words, at, goes_on):
            hits.append((coverage * len(notice.words), notice.license_id, coverage, spans[first][0], spans[last][1]))
    chosen: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (h[3], -h[0], -h[2], h[1])):
        if not chosen or hit[3] >= chosen[-1][4]:
            chosen.append(hit)
        elif hit[0] > chosen[-1][0]:
            chosen[-1] = hit
    return [h[1:] for h in chosen]


def license_notices(
    docs: DataFrame, notices: Mapping[str, list[str]] | None = None, least_coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """One row per notice found in ``docs`` (doc_id, text): doc_id, license, coverage, start, end, notice.

    ``start`` and ``end`` count characters and ``notice`` is the text between them. Null and
    empty texts hold none; repeated rows are reported each. ``notices`` are listed by license, with
    the words that name it in braces; by default they are those of ``known_notices``.
    """
    listed = sorted((known_notices() if notices is None else notices).items())
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "string", "double", "long", "long", "string"]
    names = ["doc_id", "license", "coverage", "start", "end", "notice"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[frozenset[str], list[Notice]] = {}
        for notice in (Notice(i, text, least_coverage) for i, texts in listed for text in texts):
            known.setdefault(frozenset(notice.needed), []).append(notice)
        for batch in batches:
            rows = [
                (doc_id, *hit, text[hit[2] : hit[3]])
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for hit in scan(text or "", known)
            ]
            types = [batch.schema.field("doc_id").type, pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def license_notices_job(spark: SparkSession, root: str) -> DataFrame:
    return license_notices(read_table(spark, root, "documents"))
