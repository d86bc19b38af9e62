"""Each stage of the corpus pipeline on made-up documents with missing ids, odd rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficsentry.llm import phrase_index, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, _key long, _copy string"


def sentence(rng, words=60):
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts and texts of one insult; a benchmark of two passages; labels for most documents."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    rows = [(n, sentence(rng) if n % 3 else " ".join(["grumble"] * 60), "en", "a" if n % 2 else "b", None, None) for n in range(300)]
    passage = sentence(rng, 30)
    rows += [(n, f"{sentence(rng)} {passage}", "en", "a", None, "x") for n in (None, None, 500)]
    rows += [(None, sentence(rng), None, None, 1, None), (None, "", "en", "a", None, None), (None, None, "en", "a", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, int(n % 3 > 0), 0) for n in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("i1", passage), ("i2", "never seen words")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows, passage


def texts(frame):
    assert frame.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return sorted(r.text or "" for r in frame.collect())


def test_bad_documents_go_and_rows_without_an_id_are_judged_apart(spark, folder):
    root, rows, _ = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    bad = " ".join(["grumble"] * 60)
    unnamed = docs.limit(0).union(spark.createDataFrame([(None, bad, "en", "a", None, None)], SCHEMA))
    kept = texts(corpus_pipeline.keep_good_documents(spark, docs.union(unnamed), root))
    assert bad not in kept and set(kept) >= {r[1] for r in rows if r[1] and r[1] != bad}


def test_benchmark_copies_go_also_without_an_id(spark, folder):
    root, rows, passage = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert texts(corpus_pipeline.drop_benchmark_copies(spark, docs, root)) == sorted(r[1] or "" for r in rows if passage not in (r[1] or ""))
    found = phrase_index.benchmark_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where("contaminated").collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found) == [(0, 30), (0, 30), (500, 30)]


def test_mix_repeats_whole_documents(spark, folder):
    root, rows, _ = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = texts(corpus_pipeline.mix_by_source(spark, docs, root))
    assert set(mixed) <= {r[1] or "" for r in rows} and abs(sum(len(t.split()) for t in mixed) / sum(len((r[1] or "").split()) for r in rows) - 1) < 0.1


def test_rows_that_share_an_id_do_not_overshoot(spark):
    rows = [(7, "word " * 100, "a")] * 20 + [(n, "word " * 100, "b") for n in range(20)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 100


def test_all_stages_run(spark, folder, monkeypatch):
    root, rows, passage = folder
    written = corpus_pipeline.run(spark, root).collect()
    assert written and {r.doc_id for r in written} <= {r[0] for r in rows if passage not in (r[1] or "")} | {None}
    assert all(r.n_tokens > 0 for r in written)
