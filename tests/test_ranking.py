import random

from shoplake.functions.ranking import lower_count, lower_counts, max_before


def test_lower_count_brute_force(spark):
    rnd = random.Random(3)
    # Made-up values: one value holds a third of the rows, the rest spread out.
    values = [7] * 400 + [rnd.randint(-50, 500) for _ in range(800)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row long, v long").repartition(6)
    got = {r.row: r.lower for r in lower_count(df, "v", "lower", buckets=5).collect()}
    for i, v in enumerate(values):
        assert got[i] == sum(1 for w in values if w < v)


def test_max_before_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(1, 300), rnd.randint(0, 1000)) for _ in range(900)]  # repeated keys on purpose
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = sorted((r.k, r.v, r.prior) for r in max_before(df, "k", "v", "prior", buckets=7).collect())
    expected = sorted((k, v, max((w for j, w in rows if j < k), default=None)) for k, v in rows)
    assert got == expected


def test_lower_counts_brute_force(spark):
    rnd = random.Random(8)
    # Made-up measures: a heavily repeated value in each, plus a wide spread.
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, rnd.randint(0, 40)]), rnd.randint(-1000, 1000)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k long, a long, b long").repartition(4)
    got = {r.k: (r.a_lower, r.b_lower) for r in lower_counts(df, "k", ["a", "b"], buckets=6).collect()}
    for k, a, b in rows:
        assert got[k] == (sum(1 for _, x, _ in rows if x < a), sum(1 for _, _, y in rows if y < b))
