"""The corpus pipeline as a whole, on small documents made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, block string, place int, n_words string, reading string, score double"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(9)
    words = ["river", "stone", "walks", "under", "quiet", "green", "light", "over", "the", "old", "house", "and"]
    good = [". ".join(" ".join(draw.choices(words, k=9)).capitalize() for _ in range(12)) for _ in range(60)]
    bad = ["\n".join("|| %% ## 00 __ " * draw.randint(2, 5) for _ in range(9)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    labels = [(i, int(i < 60), 0) for i, _ in rows if i % 3]
    rows += [(1000, good[0]), (1001, good[0] + " end"), (1002, good[1] + "\n" + good[2]), (1003, None), (1004, ""),
             (None, good[5] + " and more"), (3, good[3]), (1005, " ".join(good))]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, f"s{(i or 0) % 2}", "x", 1, "y", "z", 0.5) for i, t in rows], SCHEMA)
    for name, table in (("full", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{folder}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/{name}/labels.parquet")
    return folder


def test_pipeline_keeps_good_documents_and_the_order_of_the_mixture(spark, tables):
    docs = spark.read.parquet(f"{tables}/full/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{tables}/full")
        assert set(docs.columns) <= set(kept.columns)
        kept.write.parquet(path := f"{tables}/steps-{len(list(tables.iterdir()))}")
        docs = spark.read.parquet(path)
    mixed = docs.collect()
    tokens = corpus_pipeline.run(spark, f"{tables}/full").collect()
    assert sorted((r.reading, r.doc_id or 0) for r in tokens) == sorted((r.reading, r.doc_id or 0) for r in mixed)
    assert len({r.reading for r in tokens}) == len(tokens) and all(r.lossless for r in tokens)
    ids = {r.doc_id for r in tokens}
    assert len(ids & set(range(60))) > 55 and len(ids & set(range(60, 120))) < 5
    assert 1000 not in ids and 1001 not in ids
    places = sorted((r.reading >> 32, r.reading & 0xFFFFFFFF) for r in tokens)
    assert [p for b, p in places if b == 0] == list(range(sum(b == 0 for b, _ in places)))


def test_pipeline_without_documents(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").isEmpty()
