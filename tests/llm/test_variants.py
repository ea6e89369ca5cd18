"""Spelling variants of made-up words, against a comparison of all pairs."""

import random
import re
from collections import Counter

from shoplake.llm.variants import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def test_variants_match_a_comparison_of_all_pairs(spark):
    random.seed(8)
    stems = ["".join(random.choices("abé", k=random.randint(6, 10))) for _ in range(60)]
    words = []
    for stem in stems + ["aaaaaaaa", "aaaaaaaaa", "ending", "endings"]:
        for _ in range(6):
            at = random.randint(0, len(stem))
            change = random.choice([stem[:at] + "b" + stem[at:], stem[:at] + stem[at + 1 :], stem[:at] + "A" + stem[at + 1 :]])
            words += [change] * random.choice([1, 2, 30, 400])
    random.shuffle(words)
    rows = [(i, ", ".join(words[i::50]) + "5x", "x") for i in range(50)] + [(None, None, None), (60, "", None), (61, "short été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for _, text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected, form = {}, {}
    for w, n in counts.items():
        others = sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x))
        if others and counts[others[0]] >= 10 * n:
            form[w] = others[0]
        expected[w] = [form.get(w), None, n, len(others), counts.get(form.get(w))]
    for w in expected:
        root = w
        while root in form:
            root = form[root]
        expected[w][1] = root
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(form) > 20 and sorted(got) == sorted((w, *row) for w, row in expected.items())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("once onlyonce",)], "text string")).collect() == []
