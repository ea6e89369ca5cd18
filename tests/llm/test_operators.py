"""Corpus operators on small made-up rows, against brute force, round trips or held-out accuracy."""

import hashlib
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import bpe, exact_dedup, licenses, mixing, quality, repeats, secrets, similar, topk, warc
from shoplake.llm.notices import TEXTS
from shoplake.session import new_work_dir

SCHEMA = "doc_id long, text string, source string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=RNG.randint(1, 6))) for _ in range(400)]


def words(n, seed):
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def rows():
    base, long = words(120, 1), words(6000, 2)
    near = base[:60] + ["changed"] + base[61:]
    return [
        (7, " ".join(base), "a"),
        (3, "  ".join(base), "b"),
        (9, "\t".join(near), "a"),
        (12, " ".join(base), None),
        (4, " ".join(words(30, 3) + base[20:45] + words(30, 4)), "b"),
        (5, " ".join(long), "é"),
        (6, " ".join(long[:3000]) + "\n" + " ".join(long[3000:]), "a"),
        (8, "", "b"),
        (10, None, "a"),
        (11, "Tiny text", "c"),
        (13, "tiny TEXT", "c"),
        (None, " ".join(base), "a"),
        (14, "漢字 " * 20, "a"),
        (14, "漢字 " * 20, "a"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_exact_duplicates_match_grouping_by_text(docs, rows):
    groups = {}
    clean = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, text, _ in rows:
        groups.setdefault(clean(text), []).append(i)
    expected = []
    for i, text, _ in rows:
        own = groups[clean(text)]
        keep = min(x for x in own if x is not None)
        expected.append((i, keep, len(own), i == keep, hashlib.sha256(clean(text).encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    kept = [r["doc_id"] for r in exact_dedup.drop_exact_duplicates(docs).collect()]
    assert sorted(kept) == sorted({e[0] for e in expected if e[3]})


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for i, text, _ in rows:
        w = split(text)
        for j in range(len(w) - 12):
            if i is not None:
                key = tuple(w[j : j + 13])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, text, _ in rows:
        w = split(text)
        keep = [True] * len(w)
        for j in range(len(w) - 12):
            if i is not None and first[tuple(w[j : j + 13])] < i:
                keep[j : j + 13] = [False] * 13
        left = [x for x, k in zip(w, keep) if k]
        expected.append((i, len(w), len(w) - len(left), b" ".join(left).decode()))
    got = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_similar_groups_match_brute_force(spark):
    base = words(60, 10)
    rows = [(i, " ".join(w)) for i, w in enumerate([base, *(words(n, n) for n in (1, 2, 4, 5, 6, 7, 9))])]
    for i in range(20, 80):  # edits at different places: copies match the first text, not each other
        w = list(base)
        for place in random.Random(i).sample(range(60), i % 3):
            w[place] = f"new{i}"
        rows.append((i, " ".join(w)))
    rows += [(90, rows[1][1].upper()), (91, rows[3][1]), (92, None), (93, ""), (94, " ".join(words(9, 9) + ["end"]))]
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {tuple(r) for r in similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, len(sets[i]), root(i)) for i in sets}


def test_sketches_bound_the_difference_of_two_sets():
    draw = np.random.default_rng(3)
    for size, kept in [(1, 0), (3, 2), (40, 36), (146, 100), (1700, 1650), (1700, 0), (5000, 3300)]:
        a = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        b = np.unique(np.concatenate([a[:kept], draw.integers(0, 1 << 63, size * 5 // 4 - kept, np.uint64)]))
        least = similar.least_difference(similar.parities(a), similar.parities(b))
        assert least <= len(np.setxor1d(a, b))
        if size >= 100 and kept < size * 7 // 10:  # sets far apart are told apart without their elements
            assert 180 * least > 20 * (len(a) + len(b))


def test_similar_groups_do_not_depend_on_pivots_or_block_size(spark, monkeypatch):
    base, rows = words(100, 70), []
    for i in range(120):  # most variants are too far from each other; chains of small edits link some
        w = list(base)
        for place in random.Random(i // 3).sample(range(100), 6) + random.Random(i).sample(range(100), i % 3):
            w[place] = f"new{place}"
        rows.append((i, " ".join(w)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(similar.similar_groups(docs).collect())
    assert 1 < len({r["component_id"] for r in expected}) < 120
    monkeypatch.setattr(similar, "ROUNDS", 0)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 20 * similar.LEAST_SHINGLES)
    assert sorted(similar.similar_groups(docs).collect()) == expected


def test_mix_reaches_targets_and_agrees_on_rerun(spark):
    rows = [(i, " ".join(words(20 + i % 30, i)), f"s{i % 3}" if i % 2 else "s0") for i in range(600)] + [(601, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    total = sum(r["size"] for r in plan)
    for source in {r["source"] for r in plan} - {None}:
        own = [r for r in plan if r["source"] == source]
        assert own[0]["target"] <= 2 * own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 100
    assert abs(sum(r["taken"] for r in plan) - 1.5 * total) < 200
    assert max(r["times"] for r in plan) <= 2
    assert sorted(mixing.plan_mix(docs).collect(), key=repr) == sorted(plan, key=repr)
    assert mixing.mix_sources(docs).count() == sum(r["times"] for r in plan)


def test_quality_is_learned_from_good_and_unlabelled_texts(spark):
    good = [(i, " ".join(words(80, i)) + ".", "a") for i in range(300)]
    bad = [(i, " ### ".join(words(40, i)), "a") for i in range(300, 360)]
    docs = spark.createDataFrame([*good, *bad, (400, None, "a"), (401, "", "a")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in docs.withColumn("score", quality.score("text", quality.train(docs, labels))).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = range(1, 360, 2)
    assert np.mean([(scores[i] >= 0.7) == (i < 300) for i in held_out]) > 0.95


def test_pipeline_keeps_the_documents_that_are_predicted_good(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, str(i / 20), "a") for i in range(21)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(quality, "train_on_tables", lambda *_: None)
    monkeypatch.setattr(quality, "score", lambda text, _: F.col(text).cast("double"))
    predicted = quality.quality_scores_job(spark, str(tmp_path)).where("predicted = 1")
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in predicted.collect()} == set(range(14, 21))


def test_tokens_match_the_reference_library_and_decode_to_the_text(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    content = bpe.vocabulary_file()
    library, own = tokenizers.Tokenizer.from_str(content), bpe.Tokenizer.from_json(content)
    odd = ["a" * 500, "x<|endoftext|>y", "it's  \n\t 12½ ３", "\x00\x1c\x85é漢😀", " "]
    for text in odd:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text)) == text
    found = bpe.decode(bpe.encode(docs, content), content).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in found) and len(found) == len(rows)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    table = [(i, [int(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)]
    table += [(i, table[0][1]) for i in range(300, 320)] + [(500, None), (501, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (502, [1, 2]), (550, [])]
    vectors = spark.createDataFrame(table, "id long, vector array<long>")
    got = {tuple(r) for r in topk.top_k(vectors, vectors.where("id % 50 = 0 or id = 502")).collect()}
    usable = [(i, v) for i, v in table[:320]]
    expected = set()
    for q, v in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert got == expected


def test_archives_read_back_in_any_splits(spark):
    pages = [(1, "http://a/é x", "<p>one</p>"), (2, None, None), (3, "u", "<p>one</p>"), (4, "u", "z" * 300_000), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, new_work_dir(spark, "warc"))
    for size in (50, 1000, 1 << 26):
        found = {r["page_id"]: r for r in warc.read_archives(archives, size).collect()}
        assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
            1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2)
        }
        assert bytes(found[4]["payload"]).decode() == pages[3][2] and found[3]["payload_bytes"] == 10


def test_license_notices_are_found_when_changed_or_repeated(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    changed = "this work is licensed under the new GNU General Public License version 3"
    texts = [(1, f"intro {notice} {notice} end"), (2, changed), (3, "a general license to work under the public"), (4, None)]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "GPL-3.0-only")] * 2 + [(2, "GPL-3.0-only")]


def test_license_notices_need_the_words_that_name_the_license(spark):
    notices = {
        "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}."],
        "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}."],
        "CC-BY-4.0": ["Licensed under {CC BY 4.0}."],
        "GPL-3.0-only": ["This work is licensed under the {GNU General Public License, version 3}."],
        "MIT": ["Released under the {MIT License}."],
    }
    texts = {
        "Released under the BSD License.": [],
        "Released under the MIT-0 License.": [],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-SA 4.0.": [],
        "This work is licensed under the GNU General Public License, version 2.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": [],
        "This work is licensed under the GNU General Public Licence (GPL), version 3.": ["GPL-3.0-only"],
        "Licensed under the Apache License, Version 2.1.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in licenses.license_notices(docs, notices).collect():
        found[r["doc_id"]].append(r["license"])
    assert dict(zip(texts, found.values())) == texts


def test_common_licenses_are_known_by_declaration_header_and_full_text(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = [
        ("GPL-3.0-or-later", header.format("", "3")), ("GPL-2.0-or-later", header.format("", "2")),
        ("LGPL-2.1-or-later", header.format("Lesser ", "2.1")), ("AGPL-3.0-or-later", header.format("Affero ", "3")),
        ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0"), ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0+"),
        ("LicenseRef-BSD", "Released under the BSD License."), ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("MPL-2.0", "Distributed under the Mozilla Public License, v. 2.0."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ]
    full = files("shoplake.llm").joinpath("license_texts")
    texts += [(i, full.joinpath(f"{i}.txt").read_text("utf-8")) for i in TEXTS]
    docs = spark.createDataFrame([(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = [(r["doc_id"], r["license"]) for r in licenses.license_notices(docs).collect()]
    assert sorted(found) == [(i, license_id) for i, (license_id, _) in enumerate(texts)]


def test_weak_secrets_are_reported_only_beside_their_complement(spark):
    # All credentials here are made up for the test.
    key = "Zz9/" * 10
    texts = [
        (1, f"id AKIA{'Q7' * 8} key {key} at https://store.example/x"),
        (2, f"key {key} at https://store.example/x"),
        (3, f"AKIA{'Q7' * 8}{' word' * 200} {key}"),
        (4, "é password = 'hunter22' secret: token = abcdefgh " + "0a" * 12),
        (5, None),
    ]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    listed = {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.listed(F.concat("base", "linked")).alias("s")).collect()}
    assert listed == {1: "access:3:23,key:28:68,endpoint:72:95", 2: "", 3: "access:0:20", 4: "assign:2:22,hex:49:73", 5: ""}


def test_secret_keys_are_found_right_behind_an_equals_sign(spark):
    # All credentials here are made up for the test.
    text = f"export AWS_ACCESS_KEY_ID=AKIA{'Q7' * 8}\nexport AWS_SECRET_ACCESS_KEY={'Zz9/' * 10}\nURL=https://store.example/x\n"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    listed = found.select(secrets.listed(F.concat("base", "linked"))).first()[0]
    assert listed == "access:25:45,key:75:115,endpoint:120:143"


def test_long_addresses_are_linked_wherever_they_start(spark):
    # All credentials here are made up for the test.
    address = "https://store.example/".ljust(450, "x")
    rest = f"{address} {' ' * 9}{'Zz9/' * 10} AKIA{'Q7' * 8}"
    texts = [(start, " " * start + rest) for start in (370, 390, 410)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    listed = {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.listed(F.concat("base", "linked")).alias("s")).collect()}
    assert listed == {i: f"endpoint:{i}:{i + 450},key:{i + 460}:{i + 500},access:{i + 501}:{i + 521}" for i in (370, 390, 410)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.exact_duplicates, repeats.remove_repeats, similar.similar_groups, mixing.plan_mix,
                     licenses.license_notices, secrets.find_secrets):
        assert operator(none).count() == 0
    nothing = spark.createDataFrame([], "id long, vector array<long>")
    assert topk.top_k(nothing, nothing).count() == 0
