"""Classifiers on Spark ML: fit on training rows, score, measure, save with metadata, reload, tune.

Features are declared as numeric columns plus token lists. Token lists become sparse indicator
vectors through a fitted ``CountVectorizer`` (binary), so the model input stays sparse however many
codes there are. The model is a two-class logistic regression trained by distributed gradient
aggregation (cross-entropy loss). Its raw class scores are written as ``[-margin / 2, margin / 2]``:
the soft-max of the scores is the model's class probability, the cross-entropy of a row is
``log-sum-exp(res) - res[target]``, and the score of the predicted class measures confidence the
same way for both classes (half the distance of the row from the decision boundary).
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

FEATURES = "features"


@dataclass
class ClassifierParams:
    """Hyperparameters of the two-class model. The default is a lasso penalty, which keeps the few
    features that carry signal and zeroes the rest on small training sets."""
    reg_param: float = 0.02
    elastic_net: float = 1.0
    max_iter: int = 100
    min_token_rows: int = 1
    seed: int = 42


@dataclass
class FeatureSpec:
    """Which columns feed the model: plain numbers, numbers cut into equal-count bins fitted on the
    training rows (one indicator per bin, so a threshold effect can be learned), and token lists
    turned into indicators."""
    numeric: list[str] = field(default_factory=list)
    binned: list[str] = field(default_factory=list)
    tokens: list[str] = field(default_factory=list)
    bins: int = 10


def feature_stages(spec: FeatureSpec, min_token_rows: int) -> list:
    stages, inputs = [], list(spec.numeric)
    for col in spec.binned:
        stages.append(QuantileDiscretizer(inputCol=col, outputCol=f"_{col}_bin", numBuckets=spec.bins,
                                          handleInvalid="keep", relativeError=0.001))
        stages.append(OneHotEncoder(inputCol=f"_{col}_bin", outputCol=f"_{col}_hot", handleInvalid="keep"))
        inputs.append(f"_{col}_hot")
    for col in spec.tokens:
        out = f"_{col}_vec"
        stages.append(CountVectorizer(inputCol=col, outputCol=out, binary=True, minDF=float(min_token_rows)))
        inputs.append(out)
    return [*stages, VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep")]


def regression(label: str, params: ClassifierParams) -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, family="binomial", regParam=params.reg_param,
                              elasticNetParam=params.elastic_net, maxIter=params.max_iter)


def fit_classifier(train: DataFrame, spec: FeatureSpec, label: str, params: ClassifierParams) -> PipelineModel:
    """Fit on the given (training) rows only; the label is cast to double as Spark ML expects."""
    stages = [*feature_stages(spec, params.min_token_rows), regression(label, params)]
    return Pipeline(stages=stages).fit(train.withColumn(label, F.col(label).cast("double")))


def feature_vectors(samples: DataFrame, fit_on: Column, spec: FeatureSpec, label: str, keep: list[str],
                    min_token_rows: int = 1) -> DataFrame:
    """The samples' labels and feature vectors, stored once for any number of fits. Bins and tokens come from the
    rows where ``fit_on`` holds."""
    fitted = Pipeline(stages=feature_stages(spec, min_token_rows)).fit(samples.where(fit_on))
    return fitted.transform(samples).select(*keep, F.col(label).cast("double").alias(label), FEATURES).checkpoint(eager=True)


def compare_fits(train: DataFrame, check: DataFrame, label: str, candidates: list[ClassifierParams], at_once: int = 4) -> list[Row]:
    """The metrics on ``check`` of a model fitted on ``train`` for each candidate; both hold feature vectors.

    The fits are independent jobs. ``at_once`` of them are submitted together, so that executors which one small
    fit leaves idle work on the next."""
    def measure(params: ClassifierParams) -> Row:
        scored = score(regression(label, params).fit(train), check, [], label).withColumn("split", F.lit("check"))
        return classification_metrics(scored).first()

    with ThreadPoolExecutor(at_once) as pool:
        jobs = [pool.submit(inheritable_thread_target(train.sparkSession)(measure), p) for p in candidates]
        return [j.result() for j in jobs]


def choose_penalty(train: DataFrame, spec: FeatureSpec, label: str, keys: list[str], penalties: tuple[float, ...],
                   params: ClassifierParams, folds: int = 5) -> ClassifierParams:
    """The parameters with the penalty that has the least loss in cross-validation inside the training rows.

    Rows are dealt into folds by a seeded hash of ``keys``. A fold's features are fitted without its rows. Folds
    that leave nothing to fit or to check don't count; the first penalty is taken if none does."""
    fold = F.pmod(F.xxhash64(F.lit(params.seed), *keys), F.lit(folds)).cast("int")
    dealt = train.withColumn("_fold", fold)
    sizes = {r["_fold"]: r["count"] for r in dealt.groupBy("_fold").count().collect()}
    losses = dict.fromkeys(penalties, 0.0)
    for k, n in sorted(sizes.items()) if len(sizes) > 1 else ():
        rows = feature_vectors(dealt, F.col("_fold") != k, spec, label, ["_fold"], params.min_token_rows)
        found = compare_fits(rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k), label,
                             [replace(params, reg_param=p) for p in penalties])
        for p, m in zip(penalties, found):
            losses[p] += n * m["loss"]
    return replace(params, reg_param=min(penalties, key=losses.__getitem__))


def score(model: Model, samples: DataFrame, keep: list[str], label: str | None = None) -> DataFrame:
    """Raw class scores ``res``, class-1 probability, predicted class (0 on ties), its score ``logit``
    and, when ``label`` is given, ``target`` and whether the prediction is right."""
    scored = model.transform(samples)
    half = vector_to_array(F.col("rawPrediction"))[1] / 2.0
    out = scored.select(*keep, *([F.col(label).cast("int").alias("target")] if label else []),
                        F.array(-half, half).alias("res"))
    return decide(out)


def decide(scored: DataFrame, res: str = "res") -> DataFrame:
    """From raw class scores: the predicted class (index of the larger score, 0 on ties), its score
    ``logit``, the class-1 probability and, when a ``target`` column exists, ``result``."""
    out = (scored.withColumn("prediction", F.when(F.col(res)[1] > F.col(res)[0], 1).otherwise(0))
           .withColumn("logit", F.col(res)[F.col("prediction")])
           .withColumn("probability", 1.0 / (1.0 + F.exp(F.col(res)[0] - F.col(res)[1]))))
    if "target" in scored.columns:
        out = out.withColumn("result", F.col("prediction") == F.col("target"))
    return out


def row_loss(res: str = "res", target: str = "target") -> F.Column:
    """Cross-entropy of one row from its raw class scores, computed stably."""
    top = F.array_max(F.col(res))
    lse = top + F.log(F.aggregate(F.col(res), F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    return lse - F.col(res)[F.col(target)]


def classification_metrics(scored: DataFrame, group: str = "split", classes=(0, 1)) -> DataFrame:
    """Per ``group``: mean cross-entropy and macro accuracy, precision, recall and F1 over all rows.

    One aggregation pass counts, per class, true positives, predictions and actual rows; a ratio
    with a zero denominator is 0. Macro accuracy is the mean per-class recall.
    """
    aggs = [F.avg(row_loss()).alias("loss")]
    for c in classes:
        aggs += [F.sum(((F.col("prediction") == c) & (F.col("target") == c)).cast("long")).alias(f"tp{c}"),
                 F.sum((F.col("prediction") == c).cast("long")).alias(f"pp{c}"),
                 F.sum((F.col("target") == c).cast("long")).alias(f"ap{c}")]
    g = scored.groupBy(group).agg(*aggs)

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    prec = [ratio(f"tp{c}", f"pp{c}") for c in classes]
    rec = [ratio(f"tp{c}", f"ap{c}") for c in classes]
    f1 = [F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)) for p, r in zip(prec, rec)]
    k = float(len(classes))

    def mean(cols):
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        return total / k

    return g.select(group, "loss", mean(rec).alias("accuracy"), mean(prec).alias("precision"),
                    mean(rec).alias("recall"), mean(f1).alias("f1"))


def roc_auc(scored: DataFrame, score_col: str = "probability", target: str = "target") -> float:
    """Area under the ROC curve (one number to the driver)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="_label", metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                     F.col(target).cast("double").alias("_label")))


def save_model(model: PipelineModel, path: str, metadata: dict) -> None:
    """Write the fitted pipeline to ``path/model`` and its metadata as one JSON row to ``path/metadata``."""
    spark = SparkSession.getActiveSession()
    base = path.rstrip("/")
    model.write().save(f"{base}/model")
    spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "metadata string") \
        .coalesce(1).write.json(f"{base}/metadata")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    base = path.rstrip("/")
    model = PipelineModel.load(f"{base}/model")
    meta = json.loads(spark.read.json(f"{base}/metadata").first()["metadata"])
    return model, meta


@dataclass
class Trial:
    number: int
    params: ClassifierParams
    variant: str


def random_trials(n: int, variants: list[str], seed: int) -> list[Trial]:
    """``n`` seeded random draws: log-uniform regularization, mixing, iterations and dataset variant."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        p = ClassifierParams(reg_param=10 ** rnd.uniform(-4, 0), elastic_net=rnd.choice([0.0, 0.5, 1.0]),
                             max_iter=rnd.choice([25, 50, 100]), seed=seed)
        out.append(Trial(i + 1, p, rnd.choice(variants)))
    return out


def params_json(p: ClassifierParams) -> str:
    return json.dumps({k: (round(v, 12) if isinstance(v, float) and math.isfinite(v) else v)
                       for k, v in asdict(p).items()}, sort_keys=True)
