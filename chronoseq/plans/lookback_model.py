"""Lookback classifier job: the encoded lookback bundle in, a fitted two-class model of the bundle's
target (initial A1c above 7) and a prediction for every sample out.

Features per sample come straight from the bundle's token ids:

* its static tokens (yes/no attributes and numeric deciles) as indicators;
* every dynamic token seen anywhere in the lookback window as an indicator;
* the dynamic tokens of the most recent ``recent_months`` months as a second indicator set, so a
  code seen in the last year can weigh differently from one seen years before. The bundle's
  monthly lists are newest month first, so these are the first ``recent_months`` lists.

The split is a seeded hash order of the sample ids with exact part sizes; the model sees training
rows only. The fitted pipeline is saved with its metadata under the shared folder, and the
predictions carry the raw class scores the report operators read (``res``, ``logit``, ``result``).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.operators import model as md
from chronoseq.operators.tensors import split_dataset
from chronoseq.plans import lookback as L
from chronoseq.session import new_output_dir
from chronoseq.sources.bundle import DatasetBundle
from chronoseq.sources.tables import Tables

TARGET = "target"
TOKENS = ["static_tokens", "window_tokens", "recent_tokens"]


@dataclass
class LookbackModelConfig:
    """Settings of one lookback classifier run."""
    fractions: tuple = (0.7, 0.3)
    split_names: tuple = ("train", "test")
    seed: int = 42
    recent_months: int = 12
    params: md.ClassifierParams = field(default_factory=lambda: md.ClassifierParams(reg_param=0.01,
                                                                                     elastic_net=1.0))


def _tagged(ids: Column, tag: str) -> Column:
    return F.transform(ids, lambda x: F.concat(F.lit(tag), x.cast("string")))


def bundle_samples(bundle: DatasetBundle, recent_months: int = 12) -> DataFrame:
    """One row per sample: idx, subject id, target and the three token lists (as strings, so the
    static and dynamic id spaces stay apart)."""
    data = bundle.data
    target = bundle.target.select("idx", F.col("a1_greater_7").cast("int").alias(TARGET))
    window = F.array_distinct(F.flatten("dynamic_data"))
    recent = F.array_distinct(F.flatten(F.slice("dynamic_data", 1, recent_months)))
    return data.join(target, "idx", "inner").select(
        "idx", "id", TARGET,
        _tagged(F.col("static_data"), "s").alias("static_tokens"),
        _tagged(window, "d").alias("window_tokens"),
        _tagged(recent, "r").alias("recent_tokens"))


@dataclass
class LookbackRun:
    model: object
    samples: DataFrame
    path: str
    metadata: dict


def fit_lookback_classifier(spark: SparkSession, root: str, cfg: LookbackModelConfig | None = None,
                            lcfg: L.LookbackConfig | None = None, t: Tables | None = None) -> LookbackRun:
    """Build the bundle, split it, fit on the training part and save the model with its metadata.

    ``t`` passes tables already loaded by the caller, so stages such as the cohort are shared."""
    cfg, lcfg = cfg or LookbackModelConfig(), lcfg or L.LookbackConfig()
    bundle = L.build_lookback_dataset(t or Tables(spark, root), lcfg)
    path = new_output_dir(spark, "lookback-model")
    # The split samples feed every fit iteration and the scoring pass, so they are written once
    # beside the model and read back.
    samples = bundle_samples(bundle, cfg.recent_months)
    split_dataset(samples, key="idx", fractions=cfg.fractions, names=cfg.split_names,
                  seed=cfg.seed).write.parquet(f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")
    train = samples.where(F.col("split") == cfg.split_names[0])
    spec = md.FeatureSpec(tokens=list(TOKENS))
    model = md.fit_classifier(train, spec, TARGET, cfg.params)
    meta = {"dataset": root, "samples": f"{path}/samples", "params": asdict(cfg.params), "seed": cfg.seed,
            "fractions": list(cfg.fractions), "recent_months": cfg.recent_months, "target": TARGET}
    md.save_model(model, path, meta)
    return LookbackRun(model, samples, path, meta)


def predictions(run: LookbackRun) -> DataFrame:
    """Every sample scored: split, target, raw class scores, predicted class, its score, class-1
    probability and whether the prediction is right."""
    sc = md.score(run.model, run.samples, ["idx", "id", "split"], label=TARGET)
    return sc.select("idx", "id", "split", "target", "res", "prediction", "logit", "probability", "result")
