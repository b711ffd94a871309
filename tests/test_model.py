"""The classifier: decision rule, metrics formulas, the learned signal and the save-reload round trip."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoseq.operators import model as md
from chronoseq.plans import readmission as R
from chronoseq.plans import readmission_queries as Q


def test_decision_rule_ties_go_to_class_zero(spark):
    df = spark.createDataFrame([(1, [0.2, -1.0], 1), (2, [0.5, 0.5], 1), (3, [-1.0, 2.0], 1)],
                               "idx int, res array<double>, target int")
    got = {r.idx: r for r in md.decide(df).collect()}
    assert (got[1].prediction, got[1].logit, got[1].result) == (0, 0.2, False)
    assert got[2].prediction == 0
    assert (got[3].prediction, got[3].logit, got[3].result) == (1, 2.0, True)


def test_metrics_on_all_rows_of_a_split(spark):
    # Targets 1, 1, 1, 0 all predicted 1: accuracy 0.5, precision 0.375, F1 3/7.
    rows = [("test", [0.0, 1.0], t) for t in (1, 1, 1, 0)] + [("train", [0.0, -2.0], 0)]
    df = md.decide(spark.createDataFrame(rows, "split string, res array<double>, target int"))
    got = {r.split: r for r in md.classification_metrics(df).collect()}
    t = got["test"]
    assert t.accuracy == pytest.approx(0.5) and t.recall == pytest.approx(0.5)
    assert t.precision == pytest.approx(0.375)
    assert t.f1 == pytest.approx(3 / 7)
    want_loss = (3 * (math.log(1 + math.e) - 1.0) + math.log(1 + math.e)) / 4
    assert t.loss == pytest.approx(want_loss)
    # One class never predicted and never present: its ratios count as 0.
    assert got["train"].precision == pytest.approx(0.5)


def test_held_out_predictions_separate_the_classes(spark, sf001):
    df = Q.readmission_classifier_fit(spark, sf001)
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    n = sum(counts.values())
    assert counts["train"] == int(0.7 * n)
    assert df.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert md.roc_auc(df.where(F.col("split") == "test")) >= 0.6


def test_reloaded_model_scores_identically(spark, sf0001):
    df = Q.model_save_load(spark, sf0001).toPandas()
    assert len(df) > 0
    for a, b in zip(df.res_before, df.res_after):
        assert list(a) == pytest.approx(list(b), rel=1e-12)


def test_tuning_fits_each_feature_set_once_and_equals_separate_fits(spark, sf0001, monkeypatch):
    from chronoseq.sources.tables import Tables
    fitted, whole = [], md.feature_vectors
    monkeypatch.setattr(md, "feature_vectors", lambda *a, **k: fitted.append(a[2]) or whole(*a, **k))
    got = R.tuning_trials(spark, sf0001, n=6).toPandas().set_index("trial")
    assert len(fitted) == got.variant.nunique() == 2
    assert got.validation_loss.idxmin() == got.index[got.chosen].item()
    assert (got.test_loss.notna() == got.chosen).all()
    cfg = R.ReadmissionConfig(fractions=(0.7, 0.15, 0.15), split_names=("train", "validation", "test"), seed=7)
    samples = R.split_samples(R.stay_samples(Tables(spark, sf0001)), cfg).checkpoint(eager=True)
    train, check = (samples.where(F.col("split") == s) for s in ("train", "validation"))
    for trial in md.random_trials(6, list(R.VARIANTS), 7)[:3]:
        model = md.fit_classifier(train, R.feature_spec(trial.variant, samples), R.TARGET, trial.params)
        loss = md.score(model, check, [], R.TARGET).agg(F.avg(md.row_loss())).first()[0]
        assert got.validation_loss[trial.number] == pytest.approx(loss, rel=1e-6)


def test_penalty_is_chosen_by_the_loss_on_rows_left_out(spark):
    # The label follows x; many columns of noise make a weak penalty overfit. Made-up numbers.
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(150, 40))
    x = rng.normal(size=150)
    y = (x + rng.normal(size=150) > 0).astype(int)
    names = ["x", *[f"n{i}" for i in range(40)]]
    rows = [(i, int(t), float(v), *map(float, n)) for i, (t, v, n) in enumerate(zip(y, x, noise))]
    df = spark.createDataFrame(rows, ["id", "y", *names]).checkpoint(eager=True)
    spec, params = md.FeatureSpec(numeric=names), md.ClassifierParams()
    assert md.choose_penalty(df, spec, "y", ["id"], (1e-5, 0.05, 5.0), params, folds=3).reg_param == 0.05
    assert md.choose_penalty(df.where("id < 0"), spec, "y", ["id"], (0.1, 1.0), params).reg_param == 0.1
    assert md.choose_penalty(df.where("id = 1"), spec, "y", ["id"], (0.1, 1.0), params).reg_param == 0.1


def test_split_is_fixed_by_seed_and_keys(spark, sf0001):
    from chronoseq.sources.tables import Tables
    s = R.stay_samples(Tables(spark, sf0001))
    a = R.split_samples(s, R.ReadmissionConfig()).select(*R.KEYS, "split").toPandas()
    b = R.split_samples(s.repartition(7), R.ReadmissionConfig()).select(*R.KEYS, "split").toPandas()
    key = R.KEYS
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_lookback_classifier_scores_every_sample_and_learns(spark, sf001):
    from chronoseq.plans import lookback_queries as LQ
    df = LQ.lookback_classifier_fit(spark, sf001).checkpoint(eager=True)
    n = df.count()
    assert df.select("idx").distinct().count() == n
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts["train"] == int(0.7 * n) and counts["test"] == n - int(0.7 * n)
    bad = df.where((F.col("result") != (F.col("prediction") == F.col("target")))
                   | (F.col("probability") < 0) | (F.col("probability") > 1))
    assert bad.count() == 0
    assert md.roc_auc(df.where(F.col("split") == "test")) >= 0.75


def test_lookback_samples_keep_static_and_dynamic_ids_apart(spark):
    from chronoseq.plans import lookback_model as LM
    from chronoseq.sources.bundle import DatasetBundle
    data = spark.createDataFrame(
        [(1, "a", [1, 2], [[3], [], [3, 4]] + [[]] * 33), (2, "b", [], [[]] * 35 + [[5, 5]])],
        "idx int, id string, static_data array<int>, dynamic_data array<array<int>>")
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 0)], "idx int, id string, a1_greater_7 int")
    got = {r.idx: r for r in LM.bundle_samples(DatasetBundle(data, target, None, None), 2).collect()}
    assert got[1].static_tokens == ["s1", "s2"] and sorted(got[1].window_tokens) == ["d3", "d4"]
    assert got[1].recent_tokens == ["r3"]
    assert got[2].window_tokens == ["d5"] and got[2].recent_tokens == [] and got[2].target == 0


def test_lookback_case_reports_hold_correct_held_out_cases_of_both_classes(spark, sf001):
    from chronoseq.plans import lookback_queries as LQ
    from chronoseq.plans import lookback_model as LM
    reports = LQ.lookback_case_reports(spark, sf001).toPandas()
    assert sorted(reports.target) == [0] * 10 + [1] * 10
    assert (reports.logit > 0).all()
    pred = LM.predictions(LM.fit_lookback_classifier(spark, sf001)).toPandas().set_index("idx")
    for r in reports.itertuples():
        p = pred.loc[r.idx]
        assert p.split == "test" and bool(p.result) and p.id == r.StudyID
        assert len(r.static) > 0 and len(r.months) > 0


def test_lookback_token_contrast_counts_the_top_held_out_cases(spark, sf001):
    from chronoseq.operators import reports as rp
    from chronoseq.plans import lookback_queries as LQ
    from chronoseq.sources.tables import Tables
    got = LQ.lookback_token_contrast(spark, sf001).toPandas()
    assert set(got.source) == {"diagnoses", "procedures"}
    assert got.month.between(25, 36).all()
    assert (got.count_all == got.count_1 + got.count_0).all()
    assert ((got.ratio_1 + got.ratio_0 - 1).abs() < 1e-12).all()
    # Brute force: every token occurrence of the top cases' bags in months 1..12, by source.
    t = Tables(spark, sf001)
    pred = LQ._held_out(spark, sf001, t)
    top = rp.top_ranked(pred, 1000).toPandas()
    who = pred.select("idx", "id").toPandas().merge(top[["idx", "target"]], on="idx")
    bags = LQ._bags(spark, sf001, t)[0].toPandas()
    bags = bags[bags.StudyID.isin(set(who.id)) & bags.month.between(1, 12)]
    want = bags.groupby("source").ids.apply(lambda s: sum(len(x) for x in s)).to_dict()
    assert got.groupby("source").count_all.sum().to_dict() == want
    assert set(top.target) == {0, 1}


def test_lookback_lab_grid_and_static_distribution_count_the_top_held_out_cases(spark, sf0001):
    # The smallest scale is used because there some lab codes are purely numeric and get deciles.
    from chronoseq.operators import reports as rp
    from chronoseq.plans import lookback_queries as LQ
    from chronoseq.sources.tables import Tables
    grid = LQ.lookback_lab_bin_grid(spark, sf0001).toPandas()
    assert len(grid) > 0 and grid["count"].sum() > 0
    assert set(grid.target) == {0, 1} and grid.month.between(1, 36).all() and (grid["count"] >= 0).all()
    # Every (class, code) holds every bin of the code in every month, and its total is the rate.
    per = grid.groupby(["target", "code"])
    assert (per["count"].sum() == per.rate.first()).all()
    assert (per.size() % 36 == 0).all()
    stat = LQ.lookback_static_distribution(spark, sf0001).toPandas()
    t = Tables(spark, sf0001)
    top = rp.top_ranked(LQ._held_out(spark, sf0001, t), 1000).toPandas()
    # A yes/no attribute has one token per value, so each class's counts over a flag's two values
    # sum to the number of top cases of that class holding the flag.
    flag = stat[stat.type == "female"]
    assert flag.count_0.sum() <= (top.target == 0).sum() and flag.count_1.sum() <= (top.target == 1).sum()
    assert flag.count_0.sum() + flag.count_1.sum() > 0


def test_labels_of_new_stays_do_not_change_their_risk(spark, sf0001, tmp_path):
    from chronoseq.plans import readmission as R
    from chronoseq.sources.tables import Tables
    t, cut = Tables(spark, sf0001), "2023-01-01"
    turned = F.when(F.col("HospitalAdmitDTS") < F.lit(cut).cast("timestamp_ntz"), F.col("Within30")).otherwise(1 - F.col("Within30"))
    runs = [R.prospective_test(tables, cut, str(tmp_path / name)).toPandas().sort_values(["patient_id", "encounter_id"])
            for name, tables in (("as delivered", t), ("turned", t.replaced(stays=t["stays"].withColumn("Within30", turned))))]
    assert len(runs[0]) and np.allclose(runs[0].probability, runs[1].probability, atol=1e-9)
    sizes = runs[0].groupby("risk_group").size()
    assert sizes.max() - sizes.min() <= 1 and sizes.is_monotonic_decreasing
    assert runs[0].groupby("risk_group").probability.mean().is_monotonic_decreasing
