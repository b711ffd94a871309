"""Readmission classifier job: merged stays plus their lowest vital deciles in, a fitted two-class
model, per-stay scores and per-split metrics out.

Samples are merged stays (one row per patient and encounter) numbered by their stay id. Features
are the stay's numbers and yes/no flags (NULL read as 0), indicators of its service and arrival
codes, and for each numeric vital sign the lowest decile it reached during the stay (0 when never
measured). The split is a seeded hash order of the sample keys with exact part sizes, so it does
not depend on partitioning; the model sees training rows only.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.operators import episodes as ep
from chronoseq.operators import model as md
from chronoseq.operators.ranking import number_rows, tile_of
from chronoseq.operators.tensors import split_dataset
from chronoseq.plans import episode as E
from chronoseq.session import new_output_dir
from chronoseq.sources.bundle import materialize
from chronoseq.sources.tables import Tables

KEYS = E.KEYS
TARGET = "in_30"
NUMERIC = ["is_female", "age", "is_married", "is_speak_english", "is_graduated", "sdi", "is_smoked", "is_drunk",
           "days_from_last", "was_in_icu"]
TOKENS = ["service_tokens", "arrival_tokens"]
# Numbers whose effect on readmission is not monotone (a recent previous stay matters most).
BINNED = ["days_from_last", "age"]
PREDICTIONS_VIEW = "readmission_predictions"


@dataclass
class ReadmissionConfig:
    """Settings of one classifier run; ``variant`` picks the feature set."""
    fractions: tuple = (0.7, 0.3)
    split_names: tuple = ("train", "test")
    seed: int = 42
    params: md.ClassifierParams = field(default_factory=md.ClassifierParams)
    penalties: tuple = (0.003, 0.01, 0.02, 0.03)  # one is chosen by cross-validation on the training part
    variant: str = "stays_and_vitals"


VARIANTS = ("stays_and_vitals", "stays_only")


def model_vitals(t: Tables, ecfg: E.EpisodeConfig) -> list[str]:
    """Types of the numeric vital signs among the readings: each becomes a feature.

    There is one type per kind of measurement, so the list stays short at any number of readings."""
    def found() -> list[str]:
        tiled = E.tiled_vitals(t, ecfg).where(F.col("type") != E.O2_TYPE)
        return sorted(r.type for r in tiled.select("type").distinct().collect())
    return t.derived(("model_vitals", ecfg.vital_types), found)


def vital_column(name: str) -> str:
    """A feature's column name; a dot would be read as a field of a struct."""
    return "vital_" + name.replace(".", "_")


def lowest_vital_deciles(t: Tables, ecfg: E.EpisodeConfig) -> DataFrame:
    """Per stay, the lowest decile each numeric vital reached in any period, one column per vital."""
    tv = E.tiled_vitals(t, ecfg)
    lowest = [F.min(F.when(F.col("type") == v, F.col("value_group"))).alias(vital_column(v)) for v in model_vitals(t, ecfg)]
    keys = [F.col("StudyID").alias("patient_id"), F.col("EncounterID").alias("encounter_id")]
    return tv.groupBy(*keys).agg(*lowest) if lowest else tv.select(*keys).distinct()


def stay_samples(t: Tables, ecfg: E.EpisodeConfig | None = None) -> DataFrame:
    """One row per merged stay: idx (stay id), target, numeric features and indicator token lists."""
    ecfg = ecfg or E.EpisodeConfig()
    merged = ep.consolidate_episodes(E.conformed_stays(t))
    ids = E.numbered_stays(t, ecfg).select(*KEYS, F.col("id").alias("idx"))
    vit = lowest_vital_deciles(t, ecfg)
    s = merged.join(ids, KEYS, "inner").join(vit, KEYS, "left")
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC + [vital_column(v) for v in model_vitals(t, ecfg)]]
    return s.select(
        "idx", *KEYS, F.col(TARGET).cast("int").alias(TARGET), *cols,
        F.transform("service_ids", lambda x: F.concat(F.lit("service:"), x.cast("string"))).alias("service_tokens"),
        F.transform("ma_ids", lambda x: F.concat(F.lit("arrival:"), x.cast("string"))).alias("arrival_tokens"))


def feature_spec(variant: str, samples: DataFrame) -> md.FeatureSpec:
    if variant not in VARIANTS:
        raise ValueError(f"unknown feature set {variant!r}; choose from {VARIANTS}")
    vit = [c for c in samples.columns if c.startswith("vital_")] if variant == "stays_and_vitals" else []
    return md.FeatureSpec(numeric=NUMERIC + vit, binned=list(BINNED), tokens=list(TOKENS))


def split_samples(samples: DataFrame, cfg: ReadmissionConfig) -> DataFrame:
    return split_dataset(samples, key=KEYS, fractions=cfg.fractions, names=cfg.split_names, seed=cfg.seed)


@dataclass
class FittedRun:
    model: object
    samples: DataFrame
    path: str
    metadata: dict


def fit_and_save(spark: SparkSession, root: str, cfg: ReadmissionConfig | None = None,
                 ecfg: E.EpisodeConfig | None = None) -> FittedRun:
    """Split, fit on training rows only, and save the model with its metadata under the shared folder."""
    cfg, ecfg = cfg or ReadmissionConfig(), ecfg or E.EpisodeConfig()
    t = Tables(spark, root)
    path = new_output_dir(spark, "readmission-model")
    # The split samples feed several passes (fit iterations, scoring, a later job), so they are
    # written once beside the model and read back.
    split_samples(stay_samples(t, ecfg), cfg).write.parquet(f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")
    train = samples.where(F.col("split") == cfg.split_names[0])
    spec = feature_spec(cfg.variant, samples)
    params = md.choose_penalty(train, spec, TARGET, KEYS, cfg.penalties, cfg.params)
    model = md.fit_classifier(train, spec, TARGET, params)
    meta = {"dataset": root, "samples": f"{path}/samples", "variant": cfg.variant, "params": asdict(params), "seed": cfg.seed,
            "fractions": list(cfg.fractions), "target": TARGET}
    md.save_model(model, path, meta)
    return FittedRun(model, samples, path, meta)


def held_out_predictions(run: FittedRun) -> DataFrame:
    sc = md.score(run.model, run.samples, ["idx", *KEYS, "split"], label=TARGET)
    return sc.select(*KEYS, "split", "target", "probability", "prediction")


def score_saved(spark: SparkSession, run: FittedRun) -> DataFrame:
    """Reload the saved model and score every sample; the result is kept as a named table."""
    model, _ = md.load_model(spark, run.path)
    sc = md.score(model, run.samples, ["idx", "split"], label=TARGET)
    out = sc.select("idx", "split", "target", "prediction", "logit", "result", "res")
    return materialize(out, PREDICTIONS_VIEW, new_output_dir(spark, PREDICTIONS_VIEW))


def tuning_trials(spark: SparkSession, root: str, n: int = 15, seed: int = 7,
                  ecfg: E.EpisodeConfig | None = None) -> DataFrame:
    """Random search: ``n`` seeded trials over hyperparameters and feature set, each fitted on train
    and scored on validation; the lowest validation loss wins, is refitted on both and tested.

    Each feature set is fitted on train and stored once, for all of its trials."""
    ecfg = ecfg or E.EpisodeConfig()
    cfg = ReadmissionConfig(fractions=(0.7, 0.15, 0.15), split_names=("train", "validation", "test"), seed=seed)
    samples = split_samples(stay_samples(Tables(spark, root), ecfg), cfg).checkpoint(eager=True)
    trials, vectors, found = md.random_trials(n, list(VARIANTS), seed), {}, {}
    part = F.col("split")
    for variant in sorted({x.variant for x in trials}):
        own = [x for x in trials if x.variant == variant]
        rows = vectors[variant] = md.feature_vectors(samples, part == "train", feature_spec(variant, samples), TARGET, ["split"])
        metrics = md.compare_fits(rows.where(part == "train"), rows.where(part == "validation"), TARGET, [x.params for x in own])
        found |= {x.number: m for x, m in zip(own, metrics)}
    best = min(trials, key=lambda x: (found[x.number]["loss"], x.number))
    rows = vectors[best.variant]
    test = md.compare_fits(rows.where(part != "test"), rows.where(part == "test"), TARGET, [best.params])[0]
    out = [(x.number, x.variant, md.params_json(x.params), found[x.number]["loss"], found[x.number]["f1"], x is best,
            *((test["loss"], test["f1"]) if x is best else (None, None))) for x in trials]
    return spark.createDataFrame(out, "trial int, variant string, params string, validation_loss double, "
                                      "validation_f1 double, chosen boolean, test_loss double, test_f1 double")


# ---------------------------------------------------------------- a test on stays admitted after the fit

PENALTIES = (0.001, 0.003, 0.01)


def encoded_stays(t: Tables, events: DataFrame, bins: DataFrame) -> DataFrame:
    """Per stay, its label and two token lists from fitted vocabularies: categories, flags and binned numbers, and
    the bins and codes that its events reached. A stay without events has an empty list."""
    cfg = E.EpisodeConfig()
    merged = ep.consolidate_episodes(E.conformed_stays(t))
    flags = merged.select(*KEYS, F.explode(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in ep.FLAG_FEATURES])).alias("token"))
    numbers = E.stay_static_bin_lookup(t, cfg, bins).select(*KEYS, F.concat_ws(":", "type", "value_group").alias("token"))
    categories = E.stay_category_codes(t, cfg).select(*KEYS, F.concat_ws(":", "type", "code").alias("token"))
    static = flags.where("token IS NOT NULL").unionByName(numbers).unionByName(categories)
    listed = lambda df, name: df.groupBy(*KEYS).agg(F.array_sort(F.collect_set("token")).alias(name))
    happened = events.select(*KEYS, F.concat_ws(":", "source", "code", "value_group").alias("token"))
    filled = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("static_tokens", "event_tokens")]
    return (merged.select(*KEYS, F.col(TARGET).cast("int").alias(TARGET)).join(listed(static, "static_tokens"), KEYS, "left")
            .join(listed(happened, "event_tokens"), KEYS, "left").select(*KEYS, TARGET, *filled))


def prospective_test(t: Tables, cut: str, folder: str) -> DataFrame:
    """Fit on the stays admitted before a date and score those admitted since, as a hospital would before use.

    Vocabulary, bins, penalty and model come from the past stays alone. They are saved together under
    ``folder``, and the new stays are encoded and scored with what is read back."""
    spark = t.spark
    past, new = E.stays_by_admission(t, cut)
    E.bin_vocab(past).write.parquet(f"{folder}/event_vocab")
    E.stay_numeric_bins(past).write.parquet(f"{folder}/number_bins")
    vocab, bins = spark.read.parquet(f"{folder}/event_vocab"), spark.read.parquet(f"{folder}/number_bins")
    train = encoded_stays(past, E.encode_events(past, vocab), bins).checkpoint(eager=True)
    spec = md.FeatureSpec(tokens=["static_tokens", "event_tokens"])
    params = md.choose_penalty(train, spec, TARGET, KEYS, PENALTIES, md.ClassifierParams(min_token_rows=5))
    md.save_model(md.fit_classifier(train, spec, TARGET, params), f"{folder}/model", {"before": cut, "params": asdict(params)})
    model, _ = md.load_model(spark, f"{folder}/model")
    scored = md.score(model, encoded_stays(new, E.encode_events(new, vocab), bins), KEYS, label=TARGET)
    scored = scored.select(*KEYS, "target", "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))
    return risk_groups(scored, 10)


def risk_groups(scored: DataFrame, groups: int) -> DataFrame:
    """Number the stays by falling risk and cut them into groups of equal size, 1 with the highest."""
    ranked, n = number_rows(scored, [F.col("probability").desc(), *KEYS], "_rank", 1)
    return ranked.withColumn("risk_group", tile_of("_rank", F.lit(n), groups)).drop("_rank")
