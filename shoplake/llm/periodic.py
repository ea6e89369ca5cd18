"""Finding and collapsing stretches of text that repeat with a period, by a sparse diagonal DP.

Words that equal the word ``lag`` places before them form diagonals in the table of a text against
itself. A run of period q is a diagonal of lag q that is long enough. The table is never filled:
reading on, each block of words is looked up among the earlier ones, every hit lengthens the active
diagonal of its lag, and a diagonal that ends with sufficient length gives a run.

A run of period q >= 6 has at least q matching words. So for lags of about 2b to 4b it is enough to
look up every b-th block of b words: a long enough diagonal holds at least one of them whole. That
keeps the work for a text of n words at n log n comparisons, also where all its words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import WordHasher, Words, encoded, slices

#: A run has at least this many words, and at least two periods.
SHORTEST = 12
#: Comparisons done at once; it bounds the memory, not the text.
AT_ONCE = 1 << 22


def diagonals(hashes: np.ndarray, block: int, lags: tuple[int, int], starts: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """(lag, first, last) of the blocks that continue a diagonal without a gap, for lags in the given range.

    ``starts`` has, for each place in ``hashes``, where its document starts.
    """
    low, high = lags
    of_block = hasher.runs(hashes, block)
    places = np.arange(0, len(of_block), block)
    places = places[(places - starts[places] >= low) & (starts[places] == starts[places + block - 1])]
    earlier = sliding_window_view(np.concatenate([np.zeros(high, np.uint64), of_block]), high - low + 1)
    found = []
    step = max(1, AT_ONCE // (high - low + 1))
    for i in range(0, len(places), step):
        here = places[i : i + step]
        row, column = np.nonzero(earlier[here] == of_block[here][:, None])
        place, lag = here[row], high - column
        inside = place - lag >= starts[place]
        found.append(np.stack([lag[inside], place[inside]]))
    lag, place = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    order = np.lexsort((place, lag))
    lag, place = lag[order], place[order]
    new = np.flatnonzero(np.concatenate([[True], (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + block)])) if len(lag) else lag
    last = np.append(new[1:], len(lag)) - 1 if len(lag) else lag
    return np.stack([lag[new], place[new], place[last] + block])


def extended(found: np.ndarray, block: int, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """The diagonals from their first to their last matching word; each side grows by less than a block."""
    lag, first, last = found
    up, down = hasher.word_powers.upto(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    alike = lambda a, b, n: (sums[a + n] - sums[a]) * down[a] == (sums[b + n] - sums[b]) * down[b]
    low, high = starts[first], ends[first]
    for step in [1 << i for i in reversed(range((block - 1).bit_length()))]:
        more = np.flatnonzero(last + step <= high)
        more = more[alike(last[more], last[more] - lag[more], step)]
        last[more] += step
        more = np.flatnonzero(first - step - lag >= low)
        more = more[alike(first[more] - step, first[more] - step - lag[more], step)]
        first[more] -= step
    return np.stack([lag, first, last])


def runs_of(words: Words, hasher: WordHasher) -> np.ndarray:
    """Columns (start, end, period) of the runs of all documents in ``words``, by start and period.

    A run ends where neither neighbouring word keeps its period, and its period is the smallest.
    """
    sizes = np.diff(words.bounds)
    starts, ends = np.repeat(words.bounds[:-1], sizes), np.repeat(words.bounds[1:], sizes)
    found, block, lags = [np.zeros((3, 0), np.int64)], 3, (1, 6)
    while len(sizes) and max(SHORTEST, 2 * lags[0]) <= sizes.max():
        some = extended(diagonals(words.hashes, block, lags, starts, hasher), block, words.hashes, starts, ends, hasher)
        lag, first, last = some
        enough = last - first + lag >= np.maximum(SHORTEST, 2 * lag)
        found.append(np.stack([first - lag, last, lag])[:, enough])
        block = 4 if block == 3 else 2 * block
        lags = 2 * block - 1, 4 * block - 2
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch with period q also has the periods 2q, 3q, ...: the first row of a stretch has the smallest.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])]) if len(start) else np.zeros(0, bool)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return np.stack([start[order], end[order], period[order]])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs, kept.

    ``runs`` lists (start, length, period) in words from 0, by start and then period: stretches of at
    least 12 words and two periods that no neighbouring word extends. ``kept`` has the words, joined by
    one space, without those that a run repeats: each run keeps its first period. Null and empty texts
    have no runs and keep an empty text; repeated rows, null ids and other columns change nothing.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = encoded(batch.column("text"))
            lists, kept = [[] for _ in texts], [b" ".join(text.split()) for text in texts]
            for low, high in slices(texts):
                words = hasher.words(texts[low:high])
                start, end, period = found = runs_of(words, hasher)
                owner = np.searchsorted(words.bounds, start, "right") - 1
                cuts = np.flatnonzero(np.diff(owner)) + 1
                for mine in np.split(np.arange(len(owner)), cuts) if len(owner) else ():
                    doc = owner[mine[0]]
                    first = words.bounds[doc]
                    steps = np.zeros(words.bounds[doc + 1] - first + 1, np.int64)
                    np.add.at(steps, start[mine] + period[mine] - first, 1)
                    np.add.at(steps, end[mine] - first, -1)
                    own = texts[low + doc].split()
                    kept[low + doc] = b" ".join(own[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0))
                    lists[low + doc] = [
                        {"start": s, "length": e - s, "period": p} for s, e, p in (found[:, mine] - [[first], [first], [0]]).T.tolist()
                    ]
            columns = [batch.column("doc_id"), pa.array(lists, pa.list_(kind)), pa.array(kept).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "kept"])

    of_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {of_id}, runs array<struct<start: long, length: long, period: long>>, kept string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs``: its number of runs, the longest one, and digests of all runs and of the kept words.

    Of runs of equal length, the longest is the one with the smallest start, then period; a document
    without runs has nulls there. ``exponent_milli`` is a thousandth of how often the period fits.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * length div period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")
