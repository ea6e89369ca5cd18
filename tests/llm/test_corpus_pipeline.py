"""The whole pipeline over small made-up tables."""

import random

import pytest

import corpus_pipeline
from shoplake.llm import articles, bpe, quality, repeats, topk, warc
from shoplake.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, good string, _ticket int, _score int, ids int"


@pytest.fixture
def landed(spark, tmp_path):
    def write(rows, labels):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def text(seed, n=120):
    return " ".join(random.Random(seed).choices(["river", "stone", "bridge", "walks", "over", "the", "old", "a", "quiet"], k=n)) + "."


def test_from_documents_to_tokens(spark, landed):
    rest = ("g", 7, 8, 9)
    rows = [(i, text(i), f"s{i % 3}", *rest) for i in range(200)]
    rows += [(1000 + i, text(i), "s1", *rest) for i in range(20)]  # copies
    rows += [(2000 + i, text(i) + " Then it ends", "s2", *rest) for i in range(20)]  # near copies
    rows += [(3000 + i, "### $$$ " * 60 + str(i), "s0", *rest) for i in range(40)]  # made-up junk
    rows += [(4000, None, None, None, None, None, None), (4001, "", "s0", *rest)]
    labels = [(i, 1) for i in range(200)] + [(3000 + i, 0) for i in range(40)]
    result = corpus_pipeline.run(spark, landed(rows, labels))
    assert result.columns == ["doc_id", "text", "source", "good", "_ticket", "_score", "ids"]
    kept = result.collect()
    encoder = bpe.decode(result, bpe.vocabulary_file()).select("text", "decoded").collect()
    assert all((r.text or "") == r.decoded for r in encoder)
    assert {r.doc_id for r in kept} <= set(range(200)) | {4000, 4001}
    assert len({r.doc_id for r in kept}) > 150 and len(kept) > 200
    assert {(r.good, r["_ticket"], r["_score"]) for r in kept if r.doc_id < 200} == {("g", 7, 8)}


def test_empty_tables(spark, landed):
    root = landed([], [])
    assert corpus_pipeline.run(spark, root).collect() == []
    assert quality.quality_scores_job(spark, root).collect() == []
    docs = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    archives = warc.write_archives(pages, new_work_dir(spark, "warc"))
    for result in [repeats.remove_repeats(docs), bpe.encode(docs, bpe.vocabulary_file()), topk.top_k(vectors, vectors),
                   warc.read_archives(archives), articles.extract_articles(pages)]:
        assert result.collect() == []
