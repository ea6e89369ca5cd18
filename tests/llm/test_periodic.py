"""Periodic runs in made-up texts, against a search of every lag."""

import random

from shoplake.llm.periodic import collapse_runs, run_report


def runs_by_search(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - i + lag >= max(12, 2 * lag):
                found.setdefault((i - lag, end), lag)
            i = end + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def texts():
    random.seed(3)
    for n in [0, 1, 11, 12, 13, 60, 60, 200, 200, 900]:
        for letters in ["a", "ab", "abc", "abcdefghijklmnopqrst"]:
            words = random.choices(letters, k=n)
            yield words
            if n:
                start, period = random.randrange(n), random.randint(1, n)
                yield [words[i] if i < start else words[start + (i - start) % min(period, n - start)] for i in range(n)]


def test_runs_match_a_search_of_every_lag(spark):
    rows = [(i, "  \n".join(words), "x") for i, words in enumerate(texts())]
    rows += [(None, "é " * 30, None), (-1, None, None), (-2, " \t", None), (-3, "a " * 50_000, None), (-3, "a " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in collapse_runs(docs).collect()), key=repr)
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if i == -3 else runs_by_search(words)
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        expected.append((i, runs, " ".join(word for j, word in enumerate(words) if j not in gone)))
    assert got == sorted(expected, key=repr)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 7 + "y " + "c d " * 7), (2, "once only")], "doc_id long, text string")
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(report[1])[1:6] == (2, 1, 14, 2, 7000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).collect() == []
