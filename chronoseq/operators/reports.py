"""Reports on a classifier's most confident correct cases: which tokens separate the classes, per
month, per lab bin and per static feature, and nested per-case reports.

Every report starts from a small "top set": at most ``n`` correct predictions per class, picked by
a per-class top-k (each partition keeps its best ``n`` rows and one small merge finishes), so the
set's size is bounded by ``n`` times the class count whatever the data size. That set is then
broadcast to filter the large token tables, and the counting is an ordinary distributed
aggregation over the tokens of the selected samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLASSES = (0, 1)


def correct(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("prediction") == F.col("target"))


def _class_candidates(predictions: DataFrame, n: int, classes=CLASSES) -> DataFrame:
    """Per class, the ``n`` correct rows with the largest logit (smaller idx first on ties)."""
    ok = correct(predictions).select("idx", "target", "logit")
    out = None
    for c in classes:
        part = ok.where(F.col("target") == c).orderBy(F.desc("logit"), F.asc("idx")).limit(n)
        out = part if out is None else out.unionByName(part)
    return out


def top_per_class(predictions: DataFrame, n: int = 10, classes=CLASSES) -> DataFrame:
    """The ``n`` most confident correct predictions of each class with their 1-based position."""
    cand = _class_candidates(predictions, n, classes)
    w = Window.partitionBy("target").orderBy(F.desc("logit"), F.asc("idx"))  # at most n rows per class
    return cand.withColumn("position", F.row_number().over(w).cast("int"))


def top_ranked(predictions: DataFrame, n: int, classes=CLASSES) -> DataFrame:
    """The first ``n`` correct predictions ordered by within-class rank (equal logits share a rank),
    then class, then idx.

    Any row among the first ``n`` has at most ``n - 1`` rows of its class with a larger logit, so it
    is among its class's ``n`` best, and its rank over all correct rows equals its rank among those
    candidates.
    """
    cand = _class_candidates(predictions, n, classes)
    ranked = cand.withColumn("rank", F.rank().over(Window.partitionBy("target").orderBy(F.desc("logit"))).cast("int"))
    return ranked.orderBy("rank", "target", "idx").limit(n)


def _top_subjects(top: DataFrame, samples: DataFrame, subject: str) -> DataFrame:
    """Top set joined to its subjects; the top set is bounded by its ``n``, so it is broadcast."""
    return samples.select("idx", subject).join(F.broadcast(top.select("idx", "target")), "idx", "inner")


def token_contrast(top: DataFrame, samples: DataFrame, bags: DataFrame, vocab: DataFrame, *, source: str,
                   last_months: int = 12, months: int = 36, subject: str = "StudyID") -> DataFrame:
    """Per report month (months + 1 - month) and token: occurrences by class among the top samples'
    bags of ``source`` in months 1..``last_months``, class shares and their differences."""
    who = _top_subjects(top, samples, subject)
    b = (bags.where((F.col("source") == source) & F.col("month").between(1, last_months))
         .join(F.broadcast(who.select(subject, "target")), subject, "inner"))
    occ = b.select((F.lit(months + 1) - F.col("month")).cast("int").alias("month"), "target",
                   F.explode(F.transform("ids", lambda x: x.cast("int"))).alias("id"))
    g = occ.groupBy("month", "id").agg(
        F.count(F.lit(1)).alias("count_all"),
        F.sum((F.col("target") == 1).cast("long")).alias("count_1"),
        F.sum((F.col("target") == 0).cast("long")).alias("count_0"))
    codes = vocab.select(F.col("id").cast("int").alias("id"), "code")
    out = g.join(codes, "id", "left")
    return out.select("month", "id", "code", "count_all", "count_1", "count_0",
                      (F.col("count_1") / F.col("count_all")).alias("ratio_1"),
                      (F.col("count_0") / F.col("count_all")).alias("ratio_0"),
                      (F.col("count_1") - F.col("count_0")).alias("diff"),
                      (F.col("count_1") / F.col("count_all") - F.col("count_0") / F.col("count_all")).alias("ratio_diff"))


def contrast_pivot(contrast: DataFrame, report_months: list[int]) -> DataFrame:
    """Code by report month of summed ``count_all`` (NULL where the code has no row), with the total."""
    wide = contrast.groupBy("code").pivot("month", report_months).agg(F.sum("count_all"))
    totals = contrast.groupBy("code").agg(F.sum("count_all").alias("total"))
    out = totals.join(wide, "code", "inner")
    return out.select("code", "total", *[F.col(str(m)).alias(f"m{m}") for m in report_months]).orderBy(F.desc("total"))


HEATMAP_MEASURES = ("count_1", "count_0", "diff", "ratio_diff")


def contrast_heatmaps(contrast: DataFrame, dictionary: DataFrame, report_months: list[int],
                      measures=HEATMAP_MEASURES) -> DataFrame:
    """Heat map rows of a token contrast with a ``source``: described code by report month, per measure.

    A cell sums the measure, and is NULL where a code has no row that month. ``total`` sums the count of
    both classes over all months. ``dictionary`` has type, code and description.
    """
    named = dictionary.groupBy(F.concat_ws("_", "code", "type").alias("code")).agg(F.min("description").alias("_d"))
    rows = contrast.join(named, "code", "left").withColumn(
        "description", F.concat("code", F.lit(" - "), F.coalesce("_d", F.lit("none"))))
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_v")) for m in measures])
    long = rows.select("source", "description", "month", "count_all", F.inline(cells))
    months = [F.sum(F.when(F.col("month") == m, F.col("_v"))).alias(f"m{m}") for m in report_months]
    return long.groupBy("source", "measure", "description").agg(F.sum("count_all").alias("total"), *months)


def contrast_ranges(contrast: DataFrame) -> DataFrame:
    """Ranges of the contrast measures after summing rows of equal (code, month)."""
    s = contrast.groupBy("code", "month").agg(*[F.sum(c).alias(c) for c in
                                                ("count_all", "count_1", "count_0", "diff", "ratio_diff")])
    return s.agg(F.min("count_all").alias("min_count_all"), F.max("count_all").alias("max_count_all"),
                 F.min("diff").alias("min_diff"), F.max("diff").alias("max_diff"),
                 F.min("ratio_diff").alias("min_ratio_diff"), F.max("ratio_diff").alias("max_ratio_diff"),
                 F.max("count_1").alias("max_count_1"), F.max("count_0").alias("max_count_0"))


def top_lab_tokens(top: DataFrame, samples: DataFrame, lab_tokens: DataFrame, *, months: int = 36,
                   subject: str = "StudyID") -> DataFrame:
    """The top samples' lab tokens (code, tile, report month, target), one row per token."""
    who = _top_subjects(top, samples, subject)
    t = lab_tokens.join(F.broadcast(who.select(subject, "target")), subject, "inner")
    return t.select("target", "code", "tile", (F.lit(months + 1) - F.col("month")).cast("int").alias("month"))


def lab_code_frequency(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("code").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "code")


def lab_bin_month_grid(tokens: DataFrame, lab_bins: DataFrame, *, months: int = 36, classes=CLASSES) -> DataFrame:
    """Zero-filled counts per class, lab code, bin and report month, with each (class, code) total.

    The grid is generated from the bin table itself: each (code, tile) row of a code seen among the
    tokens is expanded to every class and month, so no cross join is planned.
    """
    seen = tokens.select("code").distinct()
    bins = lab_bins.select("code", "tile").distinct().join(seen, "code", "left_semi")
    grid = bins.select("code", "tile", F.explode(F.array(*[F.lit(c) for c in classes])).alias("target"),
                       F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"))
    counts = tokens.groupBy("target", "code", "tile", "month").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["target", "code", "tile", "month"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    out = out.withColumn("rate", F.sum("count").over(Window.partitionBy("target", "code")))
    return out.select(F.col("target").cast("int"), "code", F.col("tile").cast("int"), F.col("month").cast("int"),
                      "count", F.col("rate").cast("long"))


def lab_class_difference(grid: DataFrame) -> DataFrame:
    g = grid.groupBy("code", "tile", "month").agg(
        F.sum(F.when(F.col("target") == 1, F.col("count")).otherwise(0)).cast("long").alias("count_1"),
        F.sum(F.when(F.col("target") == 0, F.col("count")).otherwise(0)).cast("long").alias("count_0"))
    return g.withColumn("difference", F.col("count_1") - F.col("count_0"))


def static_class_distribution(top: DataFrame, samples: DataFrame, static_tokens: DataFrame, static_vocab: DataFrame,
                              *, subject: str = "StudyID") -> DataFrame:
    """Per static token id held by any top sample: its type and the number of top samples per class."""
    who = _top_subjects(top, samples, subject)
    s = static_tokens.join(F.broadcast(who.select(subject, "target")), subject, "inner")
    ids = s.select("target", F.explode(F.transform(F.array_distinct("static_data"), lambda x: x.cast("int"))).alias("id"))
    g = ids.groupBy("id").agg(F.sum((F.col("target") == 0).cast("long")).alias("count_0"),
                              F.sum((F.col("target") == 1).cast("long")).alias("count_1"))
    return g.join(static_vocab.select(F.col("id").cast("int").alias("id"), "type"), "id", "left").select(
        "id", "type", "count_0", "count_1")


def case_reports(top: DataFrame, samples: DataFrame, static_tokens: DataFrame, static_vocab: DataFrame,
                 bags: DataFrame, dynamic_vocab: DataFrame, descriptions: DataFrame, *, months: int = 36,
                 subject: str = "StudyID") -> DataFrame:
    """One nested report per top case: its described static features and, per report month, its
    coded events described by ``descriptions`` (code_with_type, description), keyed like the
    vocabulary's codes."""
    who = _top_subjects(top, samples, subject).join(F.broadcast(top.drop("target")), "idx", "inner")
    sv = static_vocab.select(F.col("id").cast("int").alias("sid"), F.col("type").alias("feature"), "tile",
                             "lower_bound", "upper_bound", F.concat_ws(" ", "type", "value").alias("description"))
    st = (static_tokens.join(F.broadcast(who.select(subject)), subject, "inner")
          .select(subject, F.explode(F.transform("static_data", lambda x: x.cast("int"))).alias("sid")).join(sv, "sid", "left")
          .groupBy(subject).agg(F.array_sort(F.collect_list(F.struct(
              F.col("sid").alias("id"), "feature", "tile", "lower_bound", "upper_bound", "description"))).alias("static")))
    desc = descriptions.select(F.col("code_with_type").alias("_key"), "description")
    dv = (dynamic_vocab.where(F.col("type").isin("diagnoses", "procedures"))
          .select(F.col("id").cast("int").alias("tid"), "type", "code"))
    dv = dv.join(desc, dv["code"] == desc["_key"], "left").drop("_key")
    ev = (bags.where(F.col("source").isin("diagnoses", "procedures"))
          .join(F.broadcast(who.select(subject)), subject, "inner")
          .select(subject, (F.lit(months + 1) - F.col("month")).cast("int").alias("month"),
                  F.explode(F.transform("ids", lambda x: x.cast("int"))).alias("tid"))
          .join(dv, "tid", "left"))
    per_month = ev.groupBy(subject, "month").agg(F.array_sort(F.collect_list(F.struct(
        F.col("tid").alias("id"), "type", "code", "description"))).alias("events"))
    months_arr = per_month.groupBy(subject).agg(F.array_sort(F.collect_list(F.struct("month", "events"))).alias("months"))
    out = who.join(st, subject, "left").join(months_arr, subject, "left")
    return out.select("idx", subject, "target", "logit", *[c for c in ("rank", "position") if c in out.columns],
                      "static", "months")
