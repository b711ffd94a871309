"""Readers, the vocabulary upsert, the column profile and the bundle audit on small hand-made rows."""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronoseq.operators import vocab as vc
from chronoseq.operators.quality import profile_columns
from chronoseq.sources.delimited import (detect_delimiter, read_dirty_delimited, read_legacy_encoded,
                                         write_delimited)


def _folder():
    return tempfile.mkdtemp(prefix="chronoseq-test-")


def test_legacy_encoding_round_trip(spark):
    rows = [(1, "Heart étude – combiné"), (2, None), (3, "plain")]
    df = spark.createDataFrame(rows, "id int, text string")
    path = os.path.join(_folder(), "legacy")
    write_delimited(df, path, encoding="windows-1252")
    raw = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb").read()
    assert b"\x96" in raw or len(raw) < 40  # the en dash is one byte in Windows-1252
    back = read_legacy_encoded(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_delimiter_detection_and_malformed_rows(spark):
    path = os.path.join(_folder(), "dirty.csv")
    with open(path, "w") as f:
        f.write("a|b\n1|x\nnot-a-number|y\n3|z\n")
    assert detect_delimiter(spark, path) == "|"
    df = read_dirty_delimited(spark, path, spark.createDataFrame([], "a int, b string").schema)
    assert df.count() == 2
    assert sorted(r.a for r in df.collect()) == [1, 3]


def test_upsert_keeps_old_ids_and_numbers_new_codes_after(spark):
    old = spark.createDataFrame([(1, "B", 3, 2), (2, "D", 1, 1)], "id int, code string, event_count long, subjects_count long")
    delta = spark.createDataFrame([("D", 4, 2), ("A", 1, 1), ("C", 2, 1)], "code string, event_count long, subjects_count long")
    got = {r.code: r for r in vc.merge_vocab(old, delta, keys=["code"], counts=["event_count", "subjects_count"]).collect()}
    assert (got["B"].id, got["B"].event_count) == (1, 3)
    assert (got["D"].id, got["D"].event_count, got["D"].subjects_count) == (2, 5, 3)
    assert (got["A"].id, got["C"].id) == (3, 4)


def test_profile_matches_pandas(spark):
    pdf = pd.DataFrame({"x": [1.0, 2.0, 2.0, None, 10.0], "s": ["b", "a", None, "c", "a"]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "x double, s string")
    got = {r.column_name: r for r in profile_columns(df).collect()}
    x = got["x"]
    assert (x["count"], x.null_share) == (5, pytest.approx(0.2))
    assert x.mean == pytest.approx(3.75) and x.std == pytest.approx(pdf.x.std())
    assert (float(x["min"]), float(x["max"])) == (1.0, 10.0)
    assert float(x.q50) == 2.0
    s = got["s"]
    assert (s["min"], s["max"], s.approx_distinct, s.q25) == ("a", "c", 3, None)
    assert math.isclose(s.null_share, 0.2)


def test_bundle_audit_reports_misfits_and_gaps(spark):
    from chronoseq.operators.quality import audit_episode_bundle
    data = spark.createDataFrame(
        [(1, 2, [0, 1], [[1], [2, 3]]), (2, None, [5], [[1]]), (4, 0, [-1], [[9]])],
        "idx long, duration int, periods array<int>, dynamic_features array<array<int>>")
    dv = spark.createDataFrame([(1, "labs"), (2, "labs"), (3, "diagnoses")], "id int, type string")
    sv = spark.createDataFrame([(1,), (3,)], "id int")
    got = {(r.check, r.item): r.value for r in audit_episode_bundle(data, sv, dv).collect()}
    assert got[("samples", "")] == 3
    assert got[("tokens", "labs")] == 3 and got[("tokens", "diagnoses")] == 1 and got[("tokens", "unknown")] == 1
    assert got[("null_duration", "")] == 1
    assert got[("id_gaps", "samples")] == 1 and got[("id_gaps", "static_vocab")] == 1
    assert got[("misfit_samples", "")] == 1


def test_configure_applies_the_sql_settings_to_a_running_session(spark):
    from chronoseq.session import DEFAULT_CONF, configure
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        configure(spark)
        for k, v in DEFAULT_CONF.items():
            if k.startswith("spark.sql."):
                assert spark.conf.get(k) == v
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_derived_stages_are_built_once_per_loaded_tables(spark, sf0001):
    from chronoseq.sources.tables import Tables
    t, calls = Tables(spark, sf0001), []

    def build():
        calls.append(1)
        return t["stays"].select("StudyID")

    first = t.derived(("ids", 1), build)
    assert t.derived(("ids", 1), build) is first and len(calls) == 1
    t.derived(("ids", 2), build)
    assert len(calls) == 2
    assert Tables(spark, sf0001).derived(("ids", 1), build) is not first


def test_merge_keeps_bounds_and_matches_null_keys(spark):
    fields = "code string, text string, low double, n long"
    old = spark.createDataFrame([(1, "A", None, 1.0, 5), (2, "B", "pos", None, 2), (3, None, None, 7.0, 1)], "id int, " + fields)
    new = spark.createDataFrame([("A", None, 0.5, 4), ("B", None, 3.0, 1), (None, None, 9.0, 2), ("B", "pos", 8.0, 1)], fields)
    got = vc.merge_vocab(old, new, keys=["code", "text"], keep=("low",), counts=["n"])
    assert got.columns == ["id", "code", "text", "low", "n"]
    assert sorted(map(tuple, got.collect())) == [(1, "A", None, 1.0, 9), (2, "B", "pos", None, 3), (3, None, None, 7.0, 3), (4, "B", None, 3.0, 1)]
