"""Lookback datasets of subjects with several index dates: one encoded sample per visit.

A subject's history serves each of its visits, with the months counted from that visit. It is matched with the
visits once and stored; support, bins, vocabulary and tokens all read that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.functions.parse import parse_plain_number
from chronoseq.functions.time import in_lookback, month_offset
from chronoseq.operators import sequences as sq
from chronoseq.operators import vocab as vc
from chronoseq.operators.joins import asof_bin_lookup, small_side
from chronoseq.operators.ranking import key_ids, quantile_tiles
from chronoseq.sources.bundle import DatasetBundle
from chronoseq.sources.tables import Tables

VISIT = ["StudyID", "IndexDate"]
KINDS = ("diagnoses", "procedures", "labs")


@dataclass
class VisitConfig:
    """Settings of a visit dataset; the limit is a share of the delivered visit rows."""
    months: int = 36
    limit: float = 0.01
    tiles: int = 10


def visit_histories(t: Tables, cfg: VisitConfig) -> DataFrame:
    """Every history row once for each visit that it lies before within the window, stored once per job."""
    visits = t["index_visits"].select(*VISIT).distinct()
    number = F.when(F.col("Kind") == "labs", parse_plain_number("Result", trim=True))
    return t.derived(("visit_histories", cfg.months), lambda: (
        t["history_feed"].select("StudyID", "Date", "Kind", "Code", "Result").join(visits, "StudyID")
        .where(in_lookback("IndexDate", "Date", cfg.months))
        .select(*VISIT, month_offset("IndexDate", "Date").alias("month"), "Kind", F.col("Code").alias("code"), number.alias("number"),
                ((F.col("Kind") == "labs") & F.col("Result").isNotNull() & number.isNull()).alias("is_text"))
        .checkpoint(eager=True)))


def supported_codes(t: Tables, histories: DataFrame, limit: float) -> DataFrame:
    """Codes in the histories of enough subjects (labs: of more), and whether a lab has any text result."""
    need = t["index_visits"].select(F.count(F.lit(1)).cast("double")).scalar() * F.lit(limit)
    counts = histories.groupBy("Kind", "code").agg(F.countDistinct("StudyID").alias("_n"), F.max("is_text").alias("has_text"))
    return counts.where(F.when(F.col("Kind") == "labs", F.col("_n") > need).otherwise(F.col("_n") >= need)).drop("_n")


def build_visit_dataset(t: Tables, cfg: VisitConfig | None = None) -> DatasetBundle:
    """One sample per visit whose history has supported diagnoses, procedures and labs.

    Diagnoses and procedures are a token for each event. A lab's monthly mean, rounded to six decimals, is a token
    for its bin; labs that also report text have none."""
    cfg = cfg or VisitConfig()
    histories = visit_histories(t, cfg)
    codes = supported_codes(t, histories, cfg.limit).checkpoint(eager=True)
    rows = histories.join(small_side(codes, materialize=False), ["Kind", "code"])
    means = (rows.where((F.col("Kind") == "labs") & ~F.col("has_text") & F.col("number").isNotNull())
             .groupBy(*VISIT, "month", "code").agg(F.round(F.avg("number"), 6).alias("mean")).checkpoint(eager=True))
    bins = (quantile_tiles(means, ["code"], "mean", cfg.tiles, [*VISIT, "month"]).groupBy("code", "tile")
            .agg(F.min("mean").alias("lower_bound"), F.max("mean").alias("upper_bound")))
    parts = [codes.where(F.col("Kind") == k).select(F.col("Kind").alias("type"), "code") for k in KINDS[:2]]
    vocab = vc.combine_vocabs([*parts, bins.withColumn("type", F.lit("labs"))], ["code", "tile"]).select(
        "id", "type", "code", "tile", "lower_bound", "upper_bound").checkpoint(eager=True)

    events = rows.join(small_side(vocab.where("type <> 'labs'").select(F.col("type").alias("Kind"), "code", "id")), ["Kind", "code"])
    labs = asof_bin_lookup(means, vocab.where("type = 'labs'"), keys=["code"], value="mean", lower="lower_bound", tile="tile",
                           out_col="_tile", carry=["id"])
    tokens = events.select(*VISIT, "month", "id").unionByName(labs.select(*VISIT, "month", "id"))
    months = sq.dense_sequences(sq.period_token_bags(tokens, [*VISIT, "month"], token="id"), VISIT, month="month", ids="ids",
                                values="values", n=cfg.months)
    nothing = F.array_repeat(F.array().cast("array<int>"), cfg.months)
    whole = rows.groupBy(*VISIT).agg(F.countDistinct("Kind").alias("_kinds")).where(F.col("_kinds") == len(KINDS)).drop("_kinds")
    labels = t["index_visits"].groupBy(*VISIT).agg(F.max("A1cGreaterThan7").alias("a1_greater_7"))
    samples = (whole.join(labels, VISIT).join(months, VISIT, "left").withColumn("dynamic_data", F.coalesce("dynamic_data", nothing))
               .select(*VISIT, "a1_greater_7", "dynamic_data").checkpoint(eager=True))
    samples = key_ids(samples, VISIT)
    return DatasetBundle(samples.select("idx", *VISIT, "dynamic_data"), samples.select("idx", "a1_greater_7"), None, vocab)
