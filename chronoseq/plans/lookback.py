"""Lookback dataset job: subjects with an index date and dated history before it, to dense monthly
token sequences.

Steps: keep coded events 1..N months before the index date, keep codes seen in enough subjects,
form the cohort (subjects with supported diagnoses and procedures), roll labs up per month, fit
the static vocabulary (flags and attribute deciles) and the dynamic vocabulary (codes and lab
deciles), encode, and nest 36 months per subject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.functions.labels import bin_label
from chronoseq.functions.parse import parse_plain_number
from chronoseq.functions.time import in_lookback, month_offset
from chronoseq.operators import sequences as sq
from chronoseq.operators import vocab as vc
from chronoseq.operators.joins import asof_bin_lookup, small_side
from chronoseq.operators.ranking import key_ids, quantile_tiles
from chronoseq.sources.bundle import DatasetBundle, store_dataset
from chronoseq.sources.tables import Tables

SUBJECT = "StudyID"
ATTRIBUTES = {"initial_a1c": "InitialA1c", "female": "Female", "married": "Married", "gov_ins": "GovIns",
              "english": "English", "age_years": "AgeYears", "sdi_score": "SDI_score", "veteran": "Veteran"}
FLAG_ATTRIBUTES = ["female", "married", "gov_ins", "english", "veteran"]
NUMERIC_ATTRIBUTES = ["initial_a1c", "age_years", "sdi_score"]
CODED = {"diagnoses": "dx_history", "procedures": "px_history"}


@dataclass
class LookbackConfig:
    """Settings of one lookback dataset (thresholds are shares of the outcome rows)."""
    months: int = 36
    diagnoses_limit: float = 0.04
    procedures_limit: float = 0.05
    labs_limit: float = 0.05
    use_labs: bool = True
    lab_mode: str = "binned"  # "binned", "zscore" or "none"
    use_text_labs: bool = False
    need_labs: bool = False  # keep only samples with a monthly lab result
    tiles: int = 10
    name: str = "lookback"


def population(t: Tables) -> DataFrame:
    """The outcome rows (repeats included); their count scales the support thresholds."""
    return t["outcomes"]


def population_count(t: Tables) -> F.Column:
    return t["outcomes"].select(F.count(F.lit(1)).cast("double")).scalar()


def in_window(t: Tables, source: str, cfg: LookbackConfig) -> DataFrame:
    h = t[CODED.get(source, source)]
    return (h.where(in_lookback("IndexDate", "Date", cfg.months))
            .withColumn("month", month_offset("IndexDate", "Date")))


def code_subjects(t: Tables, source: str, cfg: LookbackConfig) -> DataFrame:
    """Which subjects have which code in the window, and how often. Supports, vocabulary and cohort all follow from
    these pairs, at any threshold, so the history is read for them once per job."""
    return t.derived(("code_subjects", source, cfg.months), lambda: (
        in_window(t, source, cfg).groupBy(F.col("CodeWithType").alias("code"), SUBJECT)
        .agg(F.count(F.lit(1)).alias("events")).checkpoint(eager=True)))


def code_vocab_part(t: Tables, source: str, cfg: LookbackConfig) -> DataFrame:
    """Supported codes of one coded source: those of at least (outcome rows x fraction) distinct subjects. The cohort
    and the dynamic vocabulary both need them, so they are fitted once per job and checkpointed."""
    limit = getattr(cfg, f"{source}_limit")

    def build() -> DataFrame:
        counts = code_subjects(t, source, cfg).groupBy("code").agg(
            F.sum("events").alias("event_count"), F.count(SUBJECT).alias("subjects_count"))
        return counts.where(F.col("subjects_count") >= population_count(t) * F.lit(limit)).checkpoint(eager=True)
    return t.derived(("code_vocab", source, cfg.months, limit), build)


def subjects_with_support(t: Tables, source: str, cfg: LookbackConfig) -> DataFrame:
    codes = small_side(code_vocab_part(t, source, cfg).select("code"), materialize=False)
    return code_subjects(t, source, cfg).join(codes, "code", "left_semi").select(SUBJECT).distinct()


def batch_code_vocab(rows: DataFrame) -> DataFrame:
    """A batch's code vocabulary without a support filter, numbered 1..m by code point."""
    v = vc.code_vocab(rows, "CodeWithType", SUBJECT)
    return vc.combine_vocabs([v], ["code"]).select("id", "code", "event_count", "subjects_count")


def upsert_code_vocab(vocab: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Add a new batch of coded rows: known codes keep their ids and add the batch's counts, new
    codes are numbered after the largest id by code point."""
    delta = vc.code_vocab(batch_rows, "CodeWithType", SUBJECT)
    return vc.merge_vocab(vocab, delta, keys=["code"], counts=["event_count", "subjects_count"])


def window_with_support(t: Tables, source: str, cfg: LookbackConfig) -> DataFrame:
    """In-window rows with the distinct-subject count of their code (aggregate, then join back)."""
    ev = in_window(t, source, cfg)
    counts = ev.groupBy("CodeWithType").agg(F.countDistinct(SUBJECT).alias("subject_count"))
    return ev.join(counts, "CodeWithType", "inner")


def cohort(t: Tables, cfg: LookbackConfig | None = None) -> DataFrame:
    """Subjects with a supported in-window diagnosis and procedure and an outcome row.

    Every later step filters by the cohort, so it is built once per job and checkpointed."""
    cfg = cfg or LookbackConfig()
    key = ("cohort", cfg.months, cfg.diagnoses_limit, cfg.procedures_limit)
    return t.derived(key, lambda: _cohort(t, cfg).checkpoint(eager=True))


def _cohort(t: Tables, cfg: LookbackConfig) -> DataFrame:
    first, second = (subjects_with_support(t, source, cfg) for source in CODED)
    subjects = first.join(second, SUBJECT, "left_semi")
    out = t["outcomes"].select(SUBJECT, "IndexDate", "A1cGreaterThan7").distinct()
    return out.join(subjects, SUBJECT, "left_semi")


def lab_rows(t: Tables, cfg: LookbackConfig) -> DataFrame:
    labs = t["lab_history"].join(cohort(t, cfg).select(SUBJECT, "IndexDate"), SUBJECT, "inner")
    return (labs.where(in_lookback("IndexDate", "Date", cfg.months))
            .withColumn("month", month_offset("IndexDate", "Date")))


def lab_support(labs: DataFrame, t: Tables, cfg: LookbackConfig) -> DataFrame:
    g = labs.groupBy("Code", "Source").agg(F.countDistinct(SUBJECT).alias("subjects"))
    return g.where(F.col("subjects") > population_count(t) * F.lit(cfg.labs_limit))


def parsed_results(df: DataFrame) -> DataFrame:
    num = parse_plain_number("Result", trim=True)
    return df.withColumn("num_res", num).withColumn("is_text", F.col("Result").isNotNull() & num.isNull())


def lab_rollup(t: Tables, cfg: LookbackConfig | None = None) -> DataFrame:
    """Monthly lab results of the cohort, stored once per job: the mixed codes, the vocabularies and the
    tokens all read them."""
    cfg = cfg or LookbackConfig()
    key = ("lab_rollup", cfg.months, cfg.diagnoses_limit, cfg.procedures_limit, cfg.labs_limit)
    return t.derived(key, lambda: _lab_rollup(t, cfg).checkpoint(eager=True))


def _lab_rollup(t: Tables, cfg: LookbackConfig) -> DataFrame:
    labs = lab_rows(t, cfg)
    keep = small_side(lab_support(labs, t, cfg).select("Code", "Source"))
    rows = parsed_results(labs.join(keep, ["Code", "Source"], "left_semi"))
    r = sq.rollup_measurements(rows, [SUBJECT, "month", "Code", "Source"], ts="Date", result="Result",
                               number="num_res", extra_first=["IndexDate"])
    return r.select(SUBJECT, "IndexDate", "month", "Code", "Source", "is_numeric", "event_date", "result", "num_res")


def mixed_codes(rollup: DataFrame) -> DataFrame:
    return (rollup.where(~F.col("is_numeric") & F.col("result").isNotNull() & F.col("Code").isNotNull())
            .select("Code").distinct())


def numeric_rollup(rollup: DataFrame) -> DataFrame:
    num = rollup.where(F.col("is_numeric"))
    return num.join(small_side(mixed_codes(rollup)), "Code", "left_anti")


def lab_text_vocab(rollup: DataFrame) -> DataFrame:
    return vc.text_result_vocab(rollup.where(~F.col("is_numeric")), code="Code", result="result", entity=SUBJECT)


def lab_moment_vocab(rollup: DataFrame) -> DataFrame:
    return vc.moment_vocab(numeric_rollup(rollup), code="Code", value="num_res", entity=SUBJECT)


def lab_deciles(rollup: DataFrame, cfg: LookbackConfig) -> DataFrame:
    tiled = quantile_tiles(numeric_rollup(rollup), ["Code"], "num_res", cfg.tiles, [SUBJECT, "month", "Source"])
    v = tiled.groupBy(F.col("Code").alias("code"), "tile").agg(
        F.min("num_res").alias("lower_bound"), F.max("num_res").alias("upper_bound"),
        F.count(F.lit(1)).alias("event_count"), F.countDistinct(SUBJECT).alias("subjects_count"))
    return v.withColumn("label", bin_label("tile", "lower_bound", "upper_bound"))


def lab_zscores(rollup: DataFrame) -> DataFrame:
    num = rollup.where(F.col("is_numeric"))
    z = sq.standardize(num, lab_moment_vocab(rollup), on="Code", value="num_res")
    return z.select(SUBJECT, "month", "Code", "Source", "z")


# ---------------------------------------------------------------- static side

def cohort_outcomes(t: Tables, coh: DataFrame) -> DataFrame:
    return t["outcomes"].join(coh.select(SUBJECT), SUBJECT, "left_semi")


def attribute_melt(t: Tables, coh: DataFrame) -> DataFrame:
    return vc.melt(cohort_outcomes(t, coh), [SUBJECT], ATTRIBUTES)


def subject_flag_vocab(melted: DataFrame) -> DataFrame:
    v = vc.flag_vocab(melted.where(F.col("feature").isin(FLAG_ATTRIBUTES)), entity=None, positive_only=False)
    return v.select(F.col("feature").alias("type"), F.col("value").cast("int").cast("string").alias("value"),
                    F.col("value").alias("lower_bound"), F.col("value").alias("upper_bound"), "subjects_count")


def subject_numeric_deciles(melted: DataFrame, cfg: LookbackConfig) -> DataFrame:
    v = vc.attribute_quantile_vocab(melted, {f: cfg.tiles for f in NUMERIC_ATTRIBUTES}, tiebreak=[SUBJECT])
    return v.select(F.col("feature").alias("type"), "tile", "lower_bound", "upper_bound", "subjects_count",
                    bin_label("tile", "lower_bound", "upper_bound").alias("value"))


def static_vocab(melted: DataFrame, cfg: LookbackConfig) -> DataFrame:
    flags = subject_flag_vocab(melted).withColumn("tile", F.lit(None).cast("int"))
    nums = subject_numeric_deciles(melted, cfg)
    v = vc.combine_vocabs([flags.unionByName(nums)], ["type", "lower_bound", "tile"])
    return v.select("id", "type", "value", "tile", "lower_bound", "upper_bound", F.col("subjects_count").cast("long"))


def static_tokens(melted: DataFrame, vocab: DataFrame) -> DataFrame:
    bins = vocab.select(F.col("type").alias("feature"), "lower_bound", F.coalesce("tile", F.lit(0)).alias("_t"), "id")
    hit = asof_bin_lookup(melted, bins, keys=["feature"], value="value", lower="lower_bound", tile="_t",
                          out_col="_tile", carry=["id"])
    return hit.groupBy(SUBJECT).agg(F.sort_array(F.collect_set(F.col("id").cast("int"))).alias("static_data"))


# ---------------------------------------------------------------- dynamic side

def dynamic_vocab(t: Tables, cfg: LookbackConfig, rollup: DataFrame | None = None) -> DataFrame:
    parts = []
    for src in CODED:
        p = code_vocab_part(t, src, cfg).select(
            F.lit(src).alias("type"), "code", F.lit("").alias("text_res"), F.lit(None).cast("int").alias("tile"),
            F.lit(None).cast("double").alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound"),
            F.lit(None).cast("double").alias("avg_value"), F.lit(None).cast("double").alias("stddev"),
            "event_count", "subjects_count")
        parts.append(p)
    if cfg.use_labs and rollup is not None and cfg.use_text_labs:
        parts.append(lab_text_vocab(rollup).select(
            F.lit("text_labs").alias("type"), "code", "text_res", F.lit(None).cast("int").alias("tile"),
            F.lit(0.0).alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound"),
            F.lit(None).cast("double").alias("avg_value"), F.lit(None).cast("double").alias("stddev"),
            "event_count", "subjects_count"))
    if cfg.use_labs and rollup is not None and cfg.lab_mode == "binned":
        parts.append(lab_deciles(rollup, cfg).select(
            F.lit("labs").alias("type"), "code", F.col("label").alias("text_res"), "tile", "lower_bound",
            "upper_bound", F.lit(None).cast("double").alias("avg_value"), F.lit(None).cast("double").alias("stddev"),
            "event_count", "subjects_count"))
    if cfg.use_labs and rollup is not None and cfg.lab_mode == "zscore":
        parts.append(lab_moment_vocab(rollup).select(
            F.lit("labs").alias("type"), "code", F.lit("").alias("text_res"), F.lit(None).cast("int").alias("tile"),
            "lower_bound", "upper_bound", "avg_value", "stddev", "event_count", "subjects_count"))
    v = vc.combine_vocabs(parts, ["code", "tile", "text_res"])
    return v.select("id", "type", "code", "text_res", "tile", "lower_bound", "upper_bound", "avg_value", "stddev",
                    F.col("event_count").cast("long"), F.col("subjects_count").cast("long"))


def coded_tokens(t: Tables, cfg: LookbackConfig, coh: DataFrame, vocab: DataFrame) -> DataFrame:
    out = None
    v = small_side(vocab.where(F.col("type").isin(list(CODED))).select("type", "code", "id"))
    for src in CODED:
        ev = in_window(t, src, cfg).where(F.col("month").between(1, cfg.months)).join(
            coh.select(SUBJECT), SUBJECT, "left_semi")
        ev = ev.select(SUBJECT, "month", F.lit(src).alias("source"), F.lit(src).alias("type"),
                       F.col("CodeWithType").alias("code"), F.lit(1.0).alias("value"))
        out = ev if out is None else out.unionByName(ev)
    return out.join(v, ["type", "code"], "inner").drop("type", "code")


def text_lab_tokens(rollup: DataFrame, vocab: DataFrame, cfg: LookbackConfig) -> DataFrame:
    """One token per text result of months 1..N: the entry of equal code and result."""
    text = rollup.where(~F.col("is_numeric") & F.col("result").isNotNull() & F.col("month").between(1, cfg.months))
    entries = vocab.where(F.col("type") == "text_labs").select(F.col("code").alias("Code"), F.col("text_res").alias("result"), "id")
    return text.join(small_side(entries), ["Code", "result"]).select(
        SUBJECT, "month", F.lit("text_labs").alias("source"), F.lit(1.0).alias("value"), "id")


def lab_tokens(rollup: DataFrame, vocab: DataFrame, cfg: LookbackConfig) -> DataFrame:
    """Lab tokens per numeric rollup row: the decile by greatest lower bound (value 1), or the z-score."""
    num = numeric_rollup(rollup).where(F.col("month").between(1, cfg.months))
    labs = vocab.where(F.col("type") == "labs")
    if cfg.lab_mode == "binned":
        hit = asof_bin_lookup(num.withColumnRenamed("Code", "code"), labs.select("code", "lower_bound", "tile", "id"),
                              keys=["code"], value="num_res", lower="lower_bound", tile="tile", out_col="_tile",
                              carry=["id"])
        return hit.select(SUBJECT, "month", F.lit("labs").alias("source"), F.lit(1.0).alias("value"), "id")
    z = lab_zscores(rollup).where(F.col("month").between(1, cfg.months)).withColumnRenamed("Code", "code")
    enc = z.join(small_side(labs.select("code", "id")), "code", "inner")
    return enc.select(SUBJECT, "month", F.lit("labs").alias("source"), F.col("z").alias("value"), "id")


def lab_bin_tokens(rollup: DataFrame, deciles: DataFrame, cfg: LookbackConfig) -> DataFrame:
    """One token per numeric rollup row of a binned code in months 1..N: the code's bin with the
    greatest lower bound not above the monthly mean (highest tile on ties)."""
    num = numeric_rollup(rollup).where(F.col("month").between(1, cfg.months)).withColumnRenamed("Code", "code")
    hit = asof_bin_lookup(num, deciles.select("code", "lower_bound", "tile"), keys=["code"], value="num_res",
                          lower="lower_bound", tile="tile", out_col="tile")
    return hit.select(SUBJECT, "month", "code", "tile")


def month_bags(tokens: DataFrame) -> DataFrame:
    return sq.period_token_bags(tokens, [SUBJECT, "month", "source"], token="id", value="value")


def build_lookback_dataset(t: Tables, cfg: LookbackConfig | None = None) -> DatasetBundle:
    cfg = cfg or LookbackConfig()
    coh = cohort(t, cfg)
    melted = attribute_melt(t, coh)
    svocab = static_vocab(melted, cfg).checkpoint(eager=True)
    stat = static_tokens(melted, svocab).where(F.size("static_data") > 0)
    rollup = lab_rollup(t, cfg) if cfg.use_labs and cfg.lab_mode != "none" else None
    dvocab = dynamic_vocab(t, cfg, rollup).checkpoint(eager=True)
    tokens = coded_tokens(t, cfg, coh, dvocab)
    if rollup is not None:
        tokens = tokens.unionByName(lab_tokens(rollup, dvocab, cfg))
        if cfg.use_text_labs:
            tokens = tokens.unionByName(text_lab_tokens(rollup, dvocab, cfg))
    dense = sq.monthly_sequences(tokens, [SUBJECT], month="month", token="id", value="value", n=cfg.months)
    if rollup is not None:  # a sample needs a coded token; codes come first in the vocabulary
        last_code = dvocab.where(F.col("type").isin(list(CODED))).select(F.max("id")).scalar()
        dense = dense.where(F.array_min(F.flatten("dynamic_data")) <= last_code)
    samples = stat.join(dense, SUBJECT, "inner").join(coh.select(SUBJECT, "A1cGreaterThan7"), SUBJECT, "inner")
    if rollup is not None and cfg.need_labs:
        samples = samples.join(rollup.select(SUBJECT).distinct(), SUBJECT, "left_semi")
    samples = key_ids(samples.checkpoint(eager=True), [SUBJECT])
    data = samples.select("idx", F.col(SUBJECT).alias("id"), "static_data", "dynamic_data", "dynamic_values", "months")
    target = samples.select("idx", F.col(SUBJECT).alias("id"), F.col("A1cGreaterThan7").alias("a1_greater_7"))
    return DatasetBundle(data, target, svocab, dvocab)


FLOW_STEPS = ("delivered", "diagnoses", "supported diagnoses", "procedures", "supported procedures", "samples", "labs")


def cohort_flow(t: Tables, samples: DataFrame, cfg: LookbackConfig | None = None) -> DataFrame:
    """Subjects, and those with the outcome, left after each selection step; one row per step.

    Every subject gets the number of the first step that it fails, so the steps are counted in one pass.
    """
    cfg = cfg or LookbackConfig()
    subjects = t["outcomes"].groupBy(SUBJECT).agg(F.max(F.coalesce("A1cGreaterThan7", F.lit(0))).alias("_y"))
    sets = []
    for source in CODED:
        sets += [code_subjects(t, source, cfg), subjects_with_support(t, source, cfg)]
    sets += [samples, lab_rollup(t, cfg)]
    for k, found in enumerate(sets):
        subjects = subjects.join(found.select(SUBJECT).distinct().withColumn(f"_{k}", F.lit(True)), SUBJECT, "left")
    failed = F.coalesce(*[F.when(F.col(f"_{k}").isNull(), k + 1) for k in range(len(sets))], F.lit(len(FLOW_STEPS)))
    left = subjects.select("_y", failed.alias("_failed"))
    counted = left.agg(*[F.coalesce(F.sum(F.when(F.col("_failed") > k, x)), F.lit(0)).cast("long").alias(f"{n}{k}")
                         for k in range(len(FLOW_STEPS)) for n, x in (("n", F.lit(1)), ("y", F.col("_y")))])
    rows = [F.struct(F.lit(k + 1).alias("step"), F.lit(name).alias("name"), F.col(f"n{k}").alias("subjects"),
                     F.col(f"y{k}").alias("positives"), (F.col(f"n{max(k - 1, 0)}") - F.col(f"n{k}")).alias("lost"))
            for k, name in enumerate(FLOW_STEPS)]
    return counted.select(F.inline(F.array(*rows)))


def build_lookback_datasets(t: Tables, configs: list[LookbackConfig], folder: str) -> dict[str, DatasetBundle]:
    """Build one bundle per configuration over shared extracts and write each under its name, with the
    code dictionary beside it; the bundles are returned as read back."""
    return {cfg.name: store_dataset(build_lookback_dataset(t, cfg), f"{folder}/{cfg.name}", t["code_dictionary"])
            for cfg in configs}


def tokens_per_sample(bundle: DatasetBundle, types: tuple = ("diagnoses", "procedures", "labs")) -> DataFrame:
    """One row per sample of a bundle: its label and how many tokens of each type its months hold."""
    ids = bundle.data.select("idx", F.explode(F.flatten("dynamic_data")).alias("id")).groupBy("idx", "id").count()
    kinds = ids.join(small_side(bundle.dynamic_vocab.select("id", "type")), "id").groupBy("idx").agg(
        *[F.sum(F.when(F.col("type") == k, F.col("count"))).alias(k) for k in types])
    return bundle.target.join(kinds, "idx", "left").select(
        "idx", F.col("id").alias(SUBJECT), "a1_greater_7", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in types])


def code_outcomes(bundle: DatasetBundle) -> DataFrame:
    """Per coded token of a bundle: its description and how many samples of each class have it, as counts and as
    shares of the class. Tokens that no sample has are included."""
    tokens = bundle.data.select("idx", F.explode(F.array_distinct(F.flatten("dynamic_data"))).alias("id"))
    is_1 = F.col("a1_greater_7") == 1
    is_0 = F.col("a1_greater_7") == 0
    counts = tokens.join(bundle.target.select("idx", "a1_greater_7"), "idx").groupBy("id").agg(
        F.count_if(is_1).alias("samples_1"), F.count_if(is_0).alias("samples_0"))
    size = lambda which: bundle.target.select(F.nullif(F.count_if(which), F.lit(0)).cast("double")).scalar()
    words = bundle.code_dictionary.groupBy(F.concat("code", F.lit("_"), "type").alias("code")).agg(F.min("description").alias("description"))
    codes = bundle.dynamic_vocab.where(F.col("type").isin(list(CODED))).select("id", F.col("type").alias("source"), "code")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    out = codes.join(counts, "id", "left").join(words, "code", "left").select(
        "source", "code", F.coalesce("description", F.lit("none")).alias("description"),
        count("samples_1").alias("samples_1"), count("samples_0").alias("samples_0"))
    out = out.withColumns({"share_1": F.col("samples_1") / size(is_1), "share_0": F.col("samples_0") / size(is_0)})
    return out.withColumn("share_diff", F.col("share_1") - F.col("share_0"))
