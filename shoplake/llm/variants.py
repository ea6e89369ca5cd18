"""Grouping spelling variants: words that differ in one letter, found with variable-length grams.

Grams that many words hold tell little, so a dictionary lists them, and a word's gram at each place
is the shortest one that is not in it. Such a gram depends on its own letters alone. One edit of a
word therefore affects only the grams that cover its place: all others stand in both words, at the
same distance from the start or the end. For every place of a word that bound gives the grams that any
near word edited there must share, and one joint key for all of them merges their lists at once.
The words on a merged list agree but for a few letters around the edit; comparing those settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import saved

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is taken for a variant of one that occurs at least this many times as often.
RATIO = 10
#: Grams have 2 to 4 letters; the end of a word counts as one.
SHORTEST, LONGEST = 2, 4
#: Grams in more than a 20th of all words are extended. At most 20 * 2 * letters per word can be.
EXTENDED = 20
WORDS_PER_TASK = 50_000
END = "$"
#: Kinds of edit: a letter is inserted before the place, or the letter there goes or changes. In a row
#: of equal letters it makes no difference which one goes: only the first is marked as going.
INSERTED, GOES, CHANGES = 0, 1, 2


def counted_words(docs: DataFrame) -> DataFrame:
    """(word, n): words of ``docs`` (text) with at least 7 letters that occur twice, A to Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{LEAST_LETTERS},}}+"), F.lit(0))).alias("run"))
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams of ``words`` that are extended; EXTENDED bounds their number, however many words there are."""
    marked, grams = F.concat("word", F.lit(END)), []
    for size in range(SHORTEST, LONGEST):
        places = F.sequence(F.lit(1), F.length(marked) - size + 1)
        grams.append(F.array_distinct(F.transform(places, lambda i: F.substring(marked, i, F.lit(size)))))
    counts = words.select(F.explode(F.concat(*grams)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return {r["gram"] for r in counts.where(F.col("n") > words.count() / EXTENDED).collect()}


def edits(word: str, frequent: set[str]) -> Iterator[tuple[str, int, int]]:
    """(key, place, kind) of every edit of ``word``; the key holds the letters of all grams it leaves untouched."""
    marked, end, untouched = word + END, [], 0
    for i in range(len(word)):
        size = SHORTEST
        while size < LONGEST and i + size < len(marked) and marked[i : i + size] in frequent:
            size += 1
        end.append(i + size)
    gram = 0
    for i in range(len(word) + 1):
        while gram < len(end) and end[gram] <= i:
            untouched, gram = end[gram], gram + 1
        before = f"{i} {word[:untouched]} "
        yield before + word[i:], i, INSERTED
        if i < len(word):
            yield before + word[i + 1 :], i, CHANGES if i and word[i] == word[i - 1] else GOES


def merged_lists(words: DataFrame) -> DataFrame:
    """(list, word, n, place, kind): for each edit of each word, the list of its untouched grams."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [(key, of, place, kind) for of, word in enumerate(part.column("word").to_pylist())
                        for key, place, kind in edits(word, frequent.value)]
                keys, of, places, kinds = zip(*rows)
                part = part.take(pa.array(of))
                columns = [pa.array(keys), part.column("word"), part.column("n"), pa.array(places, pa.int32()), pa.array(kinds, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n", "place", "kind"])

    tasks = words.count() // WORDS_PER_TASK + 1
    listed = words.select("word", "n").repartition(tasks).mapInArrow(run, "key string, word string, n long, place int, kind int")
    return listed.select(F.xxhash64("key").alias("list"), "word", "n", "place", "kind")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n) that differ by one letter, once."""
    lists = saved(merged_lists(words), "lists")
    a, b = lists.where(F.col("kind") != INSERTED).alias("a"), lists.alias("b")
    place, changes = F.col("a.place"), F.col("b.kind") != INSERTED
    same = (F.col("a.list") == F.col("b.list")) & (place == F.col("b.place")) & (F.col("a.word") != F.col("b.word"))
    same &= changes | (F.col("a.kind") == GOES)
    same &= F.substring("a.word", F.lit(1), place) == F.substring("b.word", F.lit(1), place)
    rest = lambda word, skipped: F.substring(word, place + 1 + skipped, F.length(word))
    same &= rest("a.word", F.lit(1)) == rest("b.word", F.when(changes, 1).otherwise(0))
    pair = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    both = F.when(changes, F.array(pair("a", "b"))).otherwise(F.array(pair("a", "b"), pair("b", "a")))
    return a.join(b, same).select(F.inline(both))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (word, form, ...) with ``root``: where following the forms from the word ends.

    A form is ten times as frequent as its word, so only a few steps can follow each other. Each round
    doubles the steps taken.
    """
    steps = saved(words.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = saved(longer, "roots")
        steps = longer.drop("next")
        if longer.where("next is not null").isEmpty():
            break
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs`` (text): word, form, root, n, n_near, form_n.

    Words are runs of at least 7 letters that occur at least twice; A to Z count as lower case. Two
    words are near if one inserted, deleted or replaced letter tells them apart; a word has ``n_near``
    such words. Its ``form`` is the most frequent of them (of equals, the first by code points) if that
    occurs ``form_n`` >= 10 * ``n`` times. Null texts have no words; without any words the result is empty.
    """
    words = saved(counted_words(docs), "words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    enough = -F.col("best.col1") >= RATIO * F.col("n")
    formed = words.join(found, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.col1")).alias("form_n"),
    )
    return with_roots(saved(formed, "formed")).select("word", "form", "root", "n", "n_near", "form_n")
