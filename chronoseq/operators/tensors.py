"""Model inputs as table operators: widths, multi-hot vectors, sparse matrix cells, padding and splits.

Everything stays columnar: a sample's dense tensor is described by its non-zero cells or built with
array functions inside the JVM, never by a per-row Python loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoseq.operators.joins import small_side
from chronoseq.operators.ranking import number_rows


def dataset_dims(data: DataFrame, static_vocab: DataFrame, dynamic_vocab: DataFrame) -> DataFrame:
    """One row: sample count and the static and dynamic widths (each vocabulary's largest id).

    Each input is reduced to one partial row; the three are stacked and folded by ``max``.
    """
    none = F.lit(None).cast("long")
    parts = [
        data.agg(F.count(F.lit(1)).alias("samples"), none.alias("static_width"), none.alias("dynamic_width")),
        static_vocab.agg(none.alias("samples"), F.max("id").cast("long").alias("static_width"), none.alias("dynamic_width")),
        dynamic_vocab.agg(none.alias("samples"), none.alias("static_width"), F.max("id").cast("long").alias("dynamic_width")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(F.max("samples").alias("samples"), F.max("static_width").cast("int").alias("static_width"),
                       F.max("dynamic_width").cast("int").alias("dynamic_width"))


def multi_hot(df: DataFrame, tokens: str, width: int, out_col: str = "vector") -> DataFrame:
    """A length-``width`` list of doubles with 1.0 at position id - 1 for each id in ``tokens``."""
    grid = F.sequence(F.lit(1), F.lit(width))
    vec = F.transform(grid, lambda i: F.when(F.array_contains(F.col(tokens), i), F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.withColumn(out_col, vec).withColumn("width", F.lit(width))


def valued_matrix(bags: DataFrame, keys: list[str], *, step: str, ids: str, values: str, width: int,
                  step_offset: int = 1) -> DataFrame:
    """Non-zero cells (step, column, value) of each entity's step-by-token matrix; a repeated id in
    one step keeps the largest value."""
    cells = bags.select(*keys, (F.col(step) - step_offset).cast("int").alias("step"),
                        F.inline(F.arrays_zip(F.col(ids).alias("_i"), F.col(values).alias("_v"))))
    g = cells.groupBy(*keys, "step", (F.col("_i") - 1).cast("int").alias("column")).agg(F.max("_v").alias("value"))
    return g.where(F.col("value") != 0).withColumn("width", F.lit(width))


def dense_steps(periods, tokens, length, kind: str = "int") -> Column:
    """One token list for each of ``length`` steps from sorted, distinct periods (0 or later) and their token
    lists: ``[]`` where a step has none. Gaps are filled between neighbours, so the work grows with the result."""
    p, t, n = (F.col(c) if isinstance(c, str) else c for c in (periods, tokens, length))
    none = F.array().cast(f"array<{kind}>")
    until = lambda i: F.coalesce(F.get(p, i + 1), n) - F.get(p, i) - 1
    filled = F.flatten(F.transform(t, lambda x, i: F.concat(F.array(x), F.array_repeat(none, until(i)))))
    return F.concat(F.array_repeat(none, F.coalesce(F.get(p, F.lit(0)), n)), filled)


def period_matrix(samples: DataFrame, keys: list[str], *, width: int, periods: str = "periods",
                  tokens: str = "dynamic_features", duration: str = "duration") -> DataFrame:
    """Each sample's (duration + 1) x width multi-hot matrix as one sparse value per row of ``samples``.

    ``matrix`` holds ``rows``, ``columns`` and ``ones``: for every row, periods without tokens included, the
    columns that are 1, counted from 0. Period -1 (events just before the rounded admission hour) is
    folded into row 0; periods beyond the duration are dropped."""
    rows = (F.coalesce(F.col(duration), F.lit(0)) + 1).cast("int")
    steps = F.filter(F.arrays_zip(F.col(periods).alias("p"), F.col(tokens).alias("t")), lambda s: s["p"].between(1, rows - 1))
    first = F.filter(F.arrays_zip(F.col(periods).alias("p"), F.col(tokens).alias("t")), lambda s: s["p"] <= 0)
    folded = F.array_sort(F.array_distinct(F.flatten(first["t"])))
    ones = F.transform(dense_steps(F.concat(F.array(F.lit(0)), steps["p"]), F.concat(F.array(folded), steps["t"]), rows),
                       lambda ids: F.transform(ids, lambda i: i - 1))
    return samples.select(*keys, F.struct(rows.alias("rows"), F.lit(width).alias("columns"), ones.alias("ones")).alias("matrix"))


def pad_and_mask(samples: DataFrame, *, length: str, batch: str, mask_col: str = "mask") -> DataFrame:
    """Right-pad to the longest length in each batch: ``padded`` and a mask of 1s on real steps."""
    w = Window.partitionBy(batch)
    out = samples.withColumn("padded", F.max(length).over(w).cast("int"))
    mask = F.concat(F.array_repeat(F.lit(1), F.col(length).cast("int")),
                    F.array_repeat(F.lit(0), (F.col("padded") - F.col(length)).cast("int")))
    return out.withColumn(mask_col, mask)


def split_dataset(df: DataFrame, *, key, fractions=(0.7, 0.15, 0.15), names=("train", "validation", "test"),
                  seed: int = 42, split_col: str = "split") -> DataFrame:
    """Seeded random split into parts of exact sizes int(f * n), the remainder going to the last part.

    ``key`` is a column name or a list of them, unique and without NULLs. Rows are ordered by a hash of
    (seed, key), so the split depends only on the seed and the keys, not on partitioning. Only the keys
    are numbered; their split is joined back to the rows.
    """
    if len(fractions) != len(names):
        raise ValueError("one name per fraction")
    keys = [key] if isinstance(key, str) else list(key)
    hashed = df.select(*keys, F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).alias("_h"))
    ranked, n = number_rows(hashed, ["_h"] + keys, "_r")
    cut, expr = 0, None
    for f, name in zip(fractions[:-1], names[:-1]):
        cut += int(f * n)
        expr = (F if expr is None else expr).when(F.col("_r") < cut, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    parts = ranked.select(*keys, expr.alias(split_col), F.lit(seed).alias("seed"))
    return parts if set(df.columns) == set(keys) else df.join(small_side(parts), keys)
