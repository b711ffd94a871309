"""Whole-job results decoded with their vocabularies, against the statements of the stages before them."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronoseq.operators import sequences
from chronoseq.plans import episode as E
from chronoseq.plans import episode_queries as eq
from chronoseq.plans import lookback as L
from chronoseq.plans import lookback_queries as lq
from chronoseq.plans import readmission as R
from chronoseq.plans import readmission_queries as rq
from chronoseq.sources.bundle import DatasetBundle, read_dataset, store_dataset, write_dataset
from chronoseq.sources.delimited import load_delimited, read_delimited, write_delimited
from chronoseq.sources.tables import Tables
from oracle import duck


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def bundle(spark, tables, tmp_path_factory):
    """The episode bundle as written and read back."""
    path = str(tmp_path_factory.mktemp("bundle") / "x")
    write_dataset(E.build_episode_dataset(tables), path)
    return read_dataset(spark, path)


@pytest.fixture(scope="module")
def frames(bundle) -> DatasetBundle:
    return DatasetBundle(*[getattr(bundle, n).toPandas() for n in ("data", "target", "static_vocab", "dynamic_vocab")])


def test_episode_bundle_holds_the_lowest_bins_and_known_codes(odd, frames):
    entry = {r.id: (r.type, r.code, None if pd.isna(r.value_group) else int(r.value_group)) for r in frames.dynamic_vocab.itertuples()}
    got = {(r.patient_id, r.encounter_id, p, *entry[i]) for r in frames.data.itertuples()
           for p, ids in zip(r.periods, r.dynamic_features) for i in ids}
    want = set()
    for sql, kind in ((eq.STAY_LAB_LOWEST_DECILE_SQL, "labs"), (eq.EPISODE_VITALS_LOWEST_DECILE_SQL, None)):
        for r in duck(odd, sql).itertuples(index=False):
            want.add((r[0], r[1], r[3], kind or r[2], r[2], int(r[4])))
    assert {x for x in got if x[5] is not None and x[3] != "O2Device"} == want
    for source, sql in (("diagnoses", eq.STAY_DIAGNOSIS_VOCAB_SQL), ("medications", eq.STAY_MEDICATION_VOCAB_SQL),
                        ("procedures", eq.STAY_PROCEDURE_VOCAB_SQL)):
        rows = duck(odd, f"""SELECT DISTINCT patient_id, encounter_id, floor(hours_since_admit / 6)::INTEGER, source, code
            FROM ({eq.EPISODE_EVENT_STACK_SQL}) WHERE source = '{source}' AND code IN (SELECT code FROM ({sql}))""")
        assert {x[:5] for x in got if x[3] == source} == set(rows.itertuples(index=False, name=None))


def test_episode_static_tokens(odd, frames):
    entry = {r.id: (r.type, r.code) for r in frames.static_vocab.itertuples()}
    raw = duck(odd, "SELECT * FROM stays")
    want: dict = {}
    for r in raw.itertuples():
        held = want.setdefault((r.StudyID, r.PatientEncounterID), set())
        text = lambda v, default: default if pd.isna(v) else str(int(v)) if isinstance(v, float) else str(v)
        held |= {("service", text(r.HospitalServiceCD, "0")), ("disposition", text(r.DischargeCategory, "Unknown")),
                 ("means_of_arrival", text(r.MeansOfArrivalCD, "0"))}
        flags = {"is_married": r.IsMarried, "is_speak_english": r.SpeaksEnglish, "is_graduated": r.HasAtLeastSomeCollege,
                 "is_smoked": r.HasSmoked, "is_drunk": r.CurrentlyDrinks, "was_in_icu": r.AnyICU}
        held |= {(k, "1") for k, v in flags.items() if not pd.isna(v) and v == 1}
    for p, e, kind, _, group in duck(odd, eq.STAY_STATIC_BIN_LOOKUP_SQL).itertuples(index=False):
        want[p, e].add((kind, str(group)))
    got = {(r.patient_id, r.encounter_id): {entry[i] for i in r.static_features} for r in frames.data.itertuples()}
    assert got == {k: want[k] for k in got} and len(got) > 500


def test_queries_on_the_episode_bundle(spark, monkeypatch, odd, bundle, frames):
    monkeypatch.setattr(eq, "_bundle", lambda *a: bundle)
    data = frames.data
    width = int(frames.dynamic_vocab.id.max())
    dims = eq.dataset_dims(spark, odd).first()
    assert tuple(dims) == (len(data), int(frames.static_vocab.id.max()), width)
    cells = eq.episode_period_matrix(spark, odd).toPandas()
    want = {(r.idx, max(p, 0), i - 1) for r in data.itertuples() for p, ids in zip(r.periods, r.dynamic_features) for i in ids
            if max(p, 0) <= (0 if pd.isna(r.duration) else r.duration)}
    matrix = {r.idx: r.matrix.asDict() for r in cells.itertuples()}
    assert len(cells) == len(data) and {m["columns"] for m in matrix.values()} == {width}
    assert {(idx, step, c) for idx, m in matrix.items() for step, row in enumerate(m["ones"]) for c in row} == want
    rows = {r.idx: 1 + (0 if pd.isna(r.duration) else r.duration) for r in data.itertuples()}
    assert {i: m["rows"] for i, m in matrix.items()} == {i: len(m["ones"]) for i, m in matrix.items()} == rows
    preview = eq.sample_preview(spark, odd).toPandas()
    assert preview.idx.tolist() == list(range(1, 11))
    first = data[data.idx <= 10].sort_values("idx")
    assert preview.sequence_length.tolist() == first.periods.map(len).tolist()
    audit = eq.episode_dataset_audit(spark, odd).toPandas()
    assert len(audit) and not audit.isna().all(axis=None)
    assert data.idx.sort_values().tolist() == list(range(1, len(data) + 1))


def test_sparse_sequences_agree_with_the_bundle(spark, odd, frames):
    got = {(r.patient_id, r.encounter_id): (list(r.periods), [list(x) for x in r.dynamic_features])
           for r in eq.episode_sparse_sequences(spark, odd).collect()}
    assert got == {(r.patient_id, r.encounter_id): (list(r.periods), [list(x) for x in r.dynamic_features]) for r in frames.data.itertuples()}


def test_variants_differ_as_configured(spark, sf0001):
    settings = [E.EpisodeConfig(name="all"), E.EpisodeConfig(name="codes", sources=("diagnoses",), aggregation_hours=12)]
    got = {r.variant: r for r in eq.dataset_variants_build(spark, sf0001, settings).collect()}
    assert got["all"].dynamic_width > got["codes"].dynamic_width > 0 and got["codes"].hours == 12
    assert set(read_dataset(spark, got["codes"].path).dynamic_vocab.toPandas().type) == {"diagnoses"}


def test_approximate_cuts_are_near_their_ranks(spark, odd):
    values = duck(odd, f"SELECT code, value FROM ({eq.EPISODE_EVENT_STACK_SQL}) WHERE source = 'vitals' AND value IS NOT NULL")
    got = eq.vitals_decile_bounds_approx(spark, odd).toPandas()
    assert set(got.groupby("VitalType").q.apply(lambda q: tuple(sorted(q)))) == {tuple(range(1, 10))}
    for r in got.itertuples():
        v = values[values.code == r.VitalType].value.to_numpy()
        n, target = len(v), r.q * len(v) / 10
        assert (v < r.cut).sum() - 0.01 * n <= target <= (v <= r.cut).sum() + 0.01 * n + 1


def test_a_new_vital_sign_is_read(spark, tables):
    # The seventh sign and its readings, one with a line end, are made up for this test.
    row = tables["vitals"].where("VitalType = 'Pulse' AND HoursSinceAdmit BETWEEN 1 AND 2").limit(1)
    more = row.withColumn("VitalType", F.lit("Lactate")).withColumn("MeasureTXT", F.explode(F.array(F.lit("5"), F.lit("7\n"))))
    t = tables.replaced(vitals=tables["vitals"].unionByName(more))
    assert E.vitals_decile_vocab(E.tiled_vitals(t)).where("type = 'Lactate' AND lower_value = 5 AND upper_value = 5").count() == 1
    assert {r.value for r in E.event_stack(t).where("code = 'Lactate'").collect()} == {5.0, None}


def test_profile_of_the_stays(spark, odd):
    raw, got = duck(odd, "SELECT * FROM stays"), eq.column_profile(spark, odd).toPandas().set_index("column_name")
    assert set(got.index) == set(raw.columns) and set(got["count"]) == {len(raw)}
    assert np.allclose(got.null_share[list(raw.columns)], raw.isna().mean())
    assert np.isclose(got["mean"]["Age"], raw.Age.mean()) and np.isclose(got["std"]["Age"], raw.Age.std())
    for c in raw.columns:
        assert abs(got.approx_distinct[c] - raw[c].nunique()) <= 0.05 * raw[c].nunique() + 1, c


def test_new_stays_are_encoded_with_past_bins(spark, odd, tables, tmp_path):
    cut = "2023-01-01"
    past, new = E.stays_by_admission(tables, cut)
    os.makedirs(tmp_path / "past")
    for name in os.listdir(odd):
        if not name.startswith("stays."):
            os.symlink(os.path.join(odd, name), tmp_path / "past" / name)
    past["stays"].toPandas().to_parquet(tmp_path / "past" / "stays.parquet", coerce_timestamps="us")
    root = str(tmp_path / "past")
    bins: dict = {}
    for sql, source, code in ((eq.STAY_LAB_DECILE_VOCAB_SQL, "labs", "code"), (eq.VITALS_DECILE_VOCAB_SQL, "vitals", "code")):
        for r in duck(root, sql).itertuples():
            bins.setdefault((source, r.code), []).append((r.lower_value, r.value_group))
    for source, sql in (("diagnoses", eq.STAY_DIAGNOSIS_VOCAB_SQL), ("procedures", eq.STAY_PROCEDURE_VOCAB_SQL), ("medications", eq.STAY_MEDICATION_VOCAB_SQL)):
        bins |= {(source, c): [(0.0, 1)] for c in duck(root, sql).code}
    late = duck(odd, f"""SELECT e.* FROM ({eq.EPISODE_EVENT_STACK_SQL}) e JOIN (SELECT StudyID, PatientEncounterID FROM stays
        GROUP BY ALL HAVING min(HospitalAdmitDTS) >= TIMESTAMP '{cut}') s ON s.StudyID = patient_id AND PatientEncounterID = encounter_id""")
    want: dict = {}
    for source, p, e, hours, code, value in late.itertuples(index=False):
        value = value if source in ("labs", "vitals") else 0.0
        fitting = [b for b in bins.get((source, code), ()) if b[0] <= value]
        if fitting:
            key = (p, e, source, code, int(hours // 6))
            want[key] = min(want.get(key, 99), max(fitting)[1])
    got = {tuple(r)[:5]: r.value_group for r in eq.episode_encode_new_stays(spark, odd).collect()}
    assert got == want and len(got) > 1000


def test_lookback_bundle_holds_the_months(spark, sf0001):
    t = Tables(spark, sf0001)
    b = L.build_lookback_dataset(t)
    entry = {r.id: r.type for r in b.dynamic_vocab.collect()}
    data = b.data.collect()
    got = Counter((r.id, m, i) for r in data for m, ids in enumerate(r.dynamic_data, 1) for i in ids if entry[i] != "labs")
    kept = {r.id for r in data}
    want = Counter((s, m, i) for s, m, _, ids, _ in duck(sf0001, lq.LOOKBACK_MONTH_BAGS_SQL).itertuples(index=False) if s in kept for i in ids)
    assert got == want and all(len(r.dynamic_data) == 36 and r.months == list(range(1, 37)) for r in data)
    labs = Counter((r.id, m) for r in data for m, ids in enumerate(r.dynamic_data, 1) for i in ids if entry[i] == "labs")
    rows = duck(sf0001, f"WITH {lq._ROLLUP} SELECT StudyID, month, count(*) AS n FROM numroll WHERE month BETWEEN 1 AND 36 GROUP BY ALL")
    assert labs == {(r.StudyID, r.month): r.n for r in rows.itertuples() if r.StudyID in kept} and labs
    built = {r.id: r.dynamic_data for r in lq.lookback_dataset_build(spark, sf0001).collect()}
    assert built == {r.id: r.dynamic_data for r in data}


def test_value_dataset(spark, sf0001):
    percent = lambda q: q.replace("DOUBLE * 0.04", "DOUBLE * 0.01").replace("DOUBLE * 0.05", "DOUBLE * 0.01")
    rows = lq.lookback_value_dataset(spark, sf0001).collect()
    assert sorted(r.idx for r in rows) == list(range(1, len(rows) + 1))
    kept = {r.StudyID for r in rows}
    z = duck(sf0001, percent(lq.LAB_ZSCORES_SQL))
    text = duck(sf0001, percent(f"WITH {lq._ROLLUP} SELECT StudyID, month FROM rollup WHERE NOT is_numeric AND result IS NOT NULL"))
    coded = duck(sf0001, percent(lq.MONTH_BAG_EXPLODE_SQL))
    want = Counter((r.StudyID, r.month, round(r.z, 6)) for r in z.itertuples())
    want += Counter((r.StudyID, r.month, 1.0) for part in (text, coded) for r in part.itertuples())
    got = Counter((r.StudyID, m, round(v, 6)) for r in rows for m, vs in enumerate(r.dynamic_values, 1) for v in vs)
    assert got == Counter({k: n for k, n in want.items() if k[0] in kept and 1 <= k[1] <= 36}) and len(z) and len(text)
    assert all(ids == sorted(ids) for r in rows for ids in r.dynamic_data)


def test_multi_hot_vectors(spark, odd):
    want = {r.StudyID: set(r.static_data) for r in duck(odd, lq.SUBJECT_STATIC_BIN_LOOKUP_SQL).itertuples()}
    width = int(duck(odd, lq.LOOKBACK_STATIC_VOCAB_SQL).id.max())
    got = lq.static_multi_hot(spark, odd).collect()
    assert {r.StudyID: {i + 1 for i, v in enumerate(r.vector) if v == 1.0} for r in got} == want
    assert all(r.width == len(r.vector) == width and set(r.vector) <= {0.0, 1.0} for r in got)


def test_cohort_split(spark, odd):
    got = lq.cohort_split(spark, odd)
    assert got.columns == ["StudyID", "split"]
    n, parts = got.count(), Counter(r.split for r in got.collect())
    assert parts == {"train": int(0.7 * n), "validation": int(0.15 * n), "test": n - int(0.7 * n) - int(0.15 * n)}
    assert set(got.collect()) == set(lq.cohort_split(spark, odd).collect())


def test_scores_of_every_stay(spark, sf0001):
    got = rq.classifier_scoring(spark, sf0001).collect()
    assert {r.idx for r in got} == set(duck(sf0001, eq.EPISODE_BOUNDS_SQL).id)
    for r in got:
        assert r.prediction == int(r.res[1] > r.res[0]) and r.logit == r.res[r.prediction] and r.result == (r.prediction == r.target)


def test_tuning_chooses_the_lowest_loss(spark, sf0001):
    got = R.tuning_trials(spark, sf0001, n=3).toPandas()
    assert len(got) == 3 and got.chosen.sum() == 1 and got.test_loss.notna().equals(got.chosen)
    assert got.validation_loss[got.chosen].item() == got.validation_loss.min()


def test_text_extracts_come_back_unchanged(spark, tmp_path):
    rows = [(1, " a b ", "x"), (2, "", None), (3, None, ""), (4, 'a "b" | c', "\\"), (None, "é", "z")]
    df = spark.createDataFrame(rows, "id int, text string, more string")
    write_delimited(df, str(tmp_path / "a"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "a"), df.schema).collect()), key=str) == sorted(rows, key=str)
    (tmp_path / "b.txt").write_text('id|text|more\n1|a|b\n2|c\nx|d|e\n3||""\n')
    good, bad = load_delimited(spark, str(tmp_path / "b.txt"), df.schema, str(tmp_path / "stored"))
    assert sorted(map(tuple, good.collect())) == [(1, "a", "b"), (3, None, "")]
    assert sorted(r.line for r in bad.collect()) == ["2|c", "x|d|e"]


def test_a_new_vital_sign_becomes_a_feature_of_the_model(spark, tables):
    # The sign and its readings are made up for this test.
    pulse = tables["vitals"].where("VitalType = 'Pulse'")
    t = tables.replaced(vitals=tables["vitals"].unionByName(pulse.withColumn("VitalType", F.lit("Lactate 2.0"))))
    samples = R.stay_samples(t)
    assert "vital_Lactate 2_0" in R.feature_spec("stays_and_vitals", samples).numeric
    assert samples.where(F.col("`vital_Lactate 2_0`") != F.col("vital_Pulse")).count() == 0 < samples.where("vital_Pulse > 0").count()


def test_padded_batches_hold_each_stay_step_by_step(spark, odd, frames):
    got = eq.episode_padded_batches(spark, odd).toPandas().set_index(["patient_id", "encounter_id"])
    assert sorted(got.idx) == list(range(1, len(got) + 1)) and (got.batch == (got.idx - 1) // 32).all()
    for r in frames.data.itertuples():
        row, want = got.loc[(r.patient_id, r.encounter_id)], {}
        for p, ids in zip(r.periods, r.dynamic_features):
            want[max(p, 0)] = sorted({*want.get(max(p, 0), []), *map(int, ids)})
        longest = got.length[got.batch == row.batch].max()
        assert [list(s) for s in row.steps] == [want.get(k, []) for k in range(longest)]
        assert list(row["mask"]) == [int(k < r.duration + 1) for k in range(longest)]


def test_half_written_bundles_are_refused_and_the_dictionary_comes_back(spark, bundle, tables, tmp_path):
    stored = store_dataset(bundle, str(tmp_path / "whole"), tables["code_dictionary"])
    assert stored.code_dictionary.count() == tables["code_dictionary"].count()
    bundle.data.write.parquet(str(tmp_path / "half" / "data"))
    with pytest.raises(ValueError, match="manifest"):
        read_dataset(spark, str(tmp_path / "half"))


def test_settings_that_agree_on_a_source_fit_its_vocabulary_once(tables, monkeypatch):
    fits, names = Counter(), ("lab_decile_vocab", "vitals_decile_vocab", "prevalent_codes", "static_vocab")
    for name in names:
        fit = getattr(E, name)
        monkeypatch.setattr(E, name, lambda *a, _name=name, _fit=fit, **k: fits.update([_name]) or _fit(*a, **k))
    t = tables.replaced()
    for hours in (6, 12):
        E.build_episode_dataset(t, E.EpisodeConfig(aggregation_hours=hours))
    assert [fits[n] for n in names] == [1, 1, 3, 1]
    E.build_episode_dataset(t, E.EpisodeConfig(sources=("medications",), medications_share=0.5))
    assert [fits[n] for n in names] == [1, 1, 4, 1]


def test_sequences_keep_the_lowest_token_of_a_code_and_period(spark):
    rows = [("a", -1, 1, 5), ("a", -1, 1, 4), ("a", 0, 1, 4), ("a", 0, 2, 3), ("a", 7, 2, 9), ("b", 2, 1, 6), ("b", 2, 1, 6), ("b", None, 1, 1)]
    tokens = spark.createDataFrame(rows, "stay string, period int, code long, token int")
    got = lambda **k: {r[0]: (r[1], r[2]) for r in sequences.sparse_sequences(
        tokens, ["stay"], period="period", code="code", token="token", **k).collect()}
    assert got() == {"a": ([[4], [3, 4], [9]], [-1, 0, 7]), "b": ([[6]], [2])}
    assert got(first_period=0) == {"a": ([[3, 4], [9]], [0, 7]), "b": ([[6]], [2])}


def test_entities_are_gathered_by_sorting_and_stay_whole_across_batches(spark):
    rows = [(k, s, 0, i, i) for k in (1, 2, None) for s in ("a", None) for i in range(7, 0, -1)]
    tokens = spark.createDataFrame(rows + rows, "n long, s string, period int, code long, token int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for n in (1, 4, 10000):
            spark.conf.set(size, n)
            nested = sequences.sparse_sequences(tokens, ["n", "s"], period="period", code="code", token="token")
            sets = sequences.token_sets(tokens, ["n", "s"], token="token", out_col="ids")
            assert "Aggregate" not in nested._jdf.queryExecution().executedPlan().toString()
            assert {(r.n, r.s): r.dynamic_features for r in nested.collect()} == {r[:2]: [[*range(1, 8)]] for r in rows}
            got = sets.collect()
            assert len(got) == 6 and all(r.ids == [*range(1, 8)] for r in got)
    finally:
        spark.conf.set(size, before)
