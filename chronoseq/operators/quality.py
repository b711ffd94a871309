"""Profiling and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoseq.operators.joins import small_side

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def class_balance(df: DataFrame, label: str, count_col: str = "count") -> DataFrame:
    """Rows per label value (a NULL label forms its own row)."""
    return df.groupBy(F.col(label).alias("target")).agg(F.count(F.lit(1)).alias(count_col))


def profile_columns(df: DataFrame, relative_error: float = 0.01, sketch_bits: int = 14) -> DataFrame:
    """One row per column: type, min, max, approximate distinct count, mean, sample deviation,
    approximate quartiles, row count and NULL share. One aggregation pass over the data.

    Distinct values are counted by sketches of ``2 ** sketch_bits`` cells: 14 bits are within 2 % in
    practice."""
    aggs, fields = [F.count(F.lit(1)).alias("_n")], []
    acc = int(10 / relative_error)
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NUMERIC)
        orderable = not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.BooleanType))
        aggs += [
            (F.min(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"mn{i}"),
            (F.max(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"mx{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), sketch_bits)).alias(f"d{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"a{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            (F.percentile_approx(c, [0.25, 0.5, 0.75], acc).cast("array<string>") if numeric
             else F.lit(None).cast("array<string>")).alias(f"q{i}"),
            F.count(c).alias(f"c{i}"),
        ]
        fields.append((i, f))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                     F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"),
                     F.col(f"d{i}").cast("long").alias("approx_distinct"), F.col(f"a{i}").alias("mean"),
                     F.col(f"s{i}").alias("std"), F.col(f"q{i}")[0].cast("string").alias("q25"),
                     F.col(f"q{i}")[1].cast("string").alias("q50"), F.col(f"q{i}")[2].cast("string").alias("q75"),
                     F.col("_n").cast("long").alias("count"),
                     F.when(F.col("_n") > 0, (F.col("_n") - F.col(f"c{i}")) / F.col("_n")).alias("null_share"))
            for i, f in fields]
    return one.select(F.inline(F.array(*rows)))


def audit_episode_bundle(data: DataFrame, static_vocab: DataFrame, dynamic_vocab: DataFrame) -> DataFrame:
    """Checks of a built episode bundle as (check, item, value) rows.

    samples; token occurrences per vocabulary type; samples with a NULL duration; ids missing from
    1..n in the sample index and both vocabularies; and samples that do not fit their matrix (a
    period beyond the duration, below -1, or a token id beyond the dynamic width).
    """
    from chronoseq.operators.ranking import find_id_gaps

    width = int(dynamic_vocab.agg(F.max("id")).first()[0] or 0)  # one number to the driver
    z = data.select("idx", "duration", F.inline(F.arrays_zip(F.col("periods").alias("p"),
                                                             F.col("dynamic_features").alias("t"))))
    toks = z.select("idx", F.explode("t").alias("id"))
    per_type = (toks.join(small_side(dynamic_vocab.select("id", "type")), "id", "left")
                .groupBy(F.coalesce("type", F.lit("unknown")).alias("item"))
                .agg(F.count(F.lit(1)).alias("value")).select(F.lit("tokens").alias("check"), "item", "value"))
    misfit = (z.withColumn("_bad", (F.col("p") > F.col("duration")) | (F.col("p") < -1)
                           | F.exists("t", lambda x: x > F.lit(width)))
              .where(F.col("_bad")).select("idx").distinct())
    rows = [
        data.agg(F.count(F.lit(1)).alias("value")).select(F.lit("samples").alias("check"), F.lit("").alias("item"), "value"),
        per_type,
        data.where(F.col("duration").isNull()).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("null_duration").alias("check"), F.lit("").alias("item"), "value"),
        find_id_gaps(data, "idx").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("id_gaps").alias("check"), F.lit("samples").alias("item"), "value"),
        find_id_gaps(static_vocab).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("id_gaps").alias("check"), F.lit("static_vocab").alias("item"), "value"),
        find_id_gaps(dynamic_vocab).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("id_gaps").alias("check"), F.lit("dynamic_vocab").alias("item"), "value"),
        misfit.agg(F.count(F.lit(1)).alias("value")).select(F.lit("misfit_samples").alias("check"),
                                                              F.lit("").alias("item"), "value"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("value", F.col("value").cast("long"))
