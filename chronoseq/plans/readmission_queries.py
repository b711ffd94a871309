"""Named queries of the readmission classifier. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.operators import model as md
from chronoseq.plans import readmission as R
from chronoseq.session import new_output_dir
from chronoseq.sources.tables import Tables


def readmission_classifier_fit(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a model fitted on the training part only (the model is saved)."""
    return R.held_out_predictions(R.fit_and_save(spark, root))


def classifier_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every sample scored by the saved model: raw scores, predicted class, its score, correctness."""
    run = R.fit_and_save(spark, root)
    return R.score_saved(spark, run).select("idx", "target", "prediction", "logit", "result", "res")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Loss and macro metrics per split over all of the split's rows."""
    run = R.fit_and_save(spark, root)
    return md.classification_metrics(R.score_saved(spark, run))


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Scores before saving and after reloading the model in a new session, side by side."""
    run = R.fit_and_save(spark, root)
    before = md.score(run.model, run.samples, ["idx"]).select("idx", F.col("res").alias("res_before"))
    other = spark.newSession()
    model, meta = md.load_model(other, run.path)
    if meta != run.metadata:
        raise RuntimeError(f"reloaded metadata differs: {meta} != {run.metadata}")
    samples = other.read.parquet(meta["samples"])
    after = md.score(model, samples, ["idx"]).select("idx", F.col("res").alias("res_after"))
    return before.join(after, "idx", "inner")


def classifier_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen random trials; the chosen one carries its test loss and F1."""
    return R.tuning_trials(spark, root)


def readmission_prospective_test(spark: SparkSession, root: str, cut: str = "2023-01-01") -> DataFrame:
    """Risk of readmission of every stay admitted from a date on, by a model of the stays before it."""
    return R.prospective_test(Tables(spark, root), cut, new_output_dir(spark, "prospective-test"))
