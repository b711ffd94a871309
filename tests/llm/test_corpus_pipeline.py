"""The corpus pipeline on a few made-up documents: what each stage must drop and keep."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, rng = str(tmp_path_factory.mktemp("tables")), random.Random(2)
    text = lambda n=120: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    item = text(40) + ". " + text(8) + "."
    rows = [(i, text(), "en", "s", 1) for i in range(40)]
    rows += [(50, rows[3][1], "en", "s", 1), (51, rows[3][1].upper(), "en", "s", 1), (52, f"{text()} {item} {text()}", "en", "s", 1)]
    rows += [(53, "short", "en", "s", 1), (54, None, None, None, None), (None, text(), "en", "s", 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        left[name] = {r.doc_id for r in docs.collect()}
    everything = {*range(40), None}
    assert left["quality rules"] == left["quality classifier"] == everything | {50, 51, 52}
    assert left["near-copy removal"] == everything | {52}
    assert left["benchmark decontamination"] == everything


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(40), None}


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, folder):
    taken = ["_ledger", "_grade", "_row", "_hits"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 4").withColumns({c: F.lit(c) for c in taken})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.select(*taken).distinct().collect() == [tuple(taken)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
