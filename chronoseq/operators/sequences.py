"""Sequence building: measurement rollups, per-period tokens and bags, dense and sparse nesting.

Nested arrays are built from sorted arrays of structs, never from the unspecified order of
``collect_list``. They are sorted by ``sort_array``: ``array_sort`` evaluates a function for every comparison. Grouping is always per entity (and period), so one shuffle on the entity key
serves the nesting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoseq.operators.tensors import dense_steps


def rollup_measurements(df: DataFrame, keys: list[str], *, ts: str, result: str, number: str,
                        extra_first: list[str] = ()) -> DataFrame:
    """Per ``keys``: the mean of numeric results (with the latest date) and, as a separate row,
    the latest text result (ties on date go to the greatest text; NULL texts lose).

    One grouped aggregation on ``keys + is_numeric`` produces both rows.
    """
    is_num = F.col(number).isNotNull()
    g = df.withColumn("is_numeric", is_num).groupBy(*keys, "is_numeric")
    aggs = [F.first(c).alias(c) for c in extra_first] + [
        F.max(ts).alias("event_date"),
        F.avg(number).alias("num_res"),
        F.max_by(F.col(result), F.struct(F.col(ts), F.col(result))).alias("_text"),
    ]
    out = g.agg(*aggs)
    return (out.withColumn("result", F.when(F.col("is_numeric"), F.format_string("%.6f", F.col("num_res")))
                           .otherwise(F.col("_text")))
            .withColumn("num_res", F.when(F.col("is_numeric"), F.col("num_res")))
            .drop("_text"))


def standardize(values: DataFrame, moments: DataFrame, *, on: str, value: str, mean: str = "avg_value",
                sd: str = "stddev", out_col: str = "z") -> DataFrame:
    """z-score against per-code moments; 0 when the deviation is NULL or 0."""
    m = moments.select(F.col("code").alias(on), F.col(mean).alias("_mean"), F.col(sd).alias("_sd"))
    joined = values.join(m, on, "inner")
    z = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_mean")) / F.col("_sd"))
    return joined.withColumn(out_col, z).drop("_mean", "_sd")


def standardize_within(values: DataFrame, *, by: str, value: str, out_col: str = "z") -> DataFrame:
    """z-score of each row among the rows of its code; 0 where they are all equal up to rounding error."""
    m = values.groupBy(F.col(by).alias("code")).agg(
        F.avg(value).alias("avg_value"), F.stddev_samp(value).alias("_sd"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    level = F.greatest(F.abs("_lo"), F.abs("_hi"))
    return standardize(values, m.withColumn("stddev", F.when(F.col("_hi") - F.col("_lo") > 1e-12 * level, F.col("_sd"))),
                       on=by, value=value, out_col=out_col)


def period_token_bags(tokens: DataFrame, keys: list[str], *, token: str, value: str | None = None,
                      ids_col: str = "ids", values_col: str = "values") -> DataFrame:
    """Per ``keys``: ascending ids with repeats kept, and the parallel values (1.0 when none)."""
    v = F.col(value).cast("double") if value else F.lit(1.0)
    pairs = F.sort_array(F.collect_list(F.struct(F.col(token).cast("int").alias("i"), v.alias("v"))))
    g = tokens.groupBy(*keys).agg(pairs.alias("_p"))
    return g.select(*keys, F.col("_p.i").alias(ids_col), F.col("_p.v").alias(values_col))


def _step_starts(items, step) -> Column:
    """Positions, from 0, at which a new step begins in a list that is sorted by step."""
    at = lambda i: step(F.get(F.col(items), i))
    return F.filter(F.sequence(F.lit(0), F.size(items) - 1), lambda i: (i == 0) | (at(i) != at(i - 1)))


def _steps(items, starts) -> Column:
    """The part of the sorted list that belongs to each step."""
    end = lambda k: F.coalesce(F.get(F.col(starts), k + 1), F.size(items))
    return F.transform(starts, lambda s, k: F.slice(F.col(items), s + 1, end(k) - s))


def _begins(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the row before in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _begins_entity(rows: pa.Table | pa.RecordBatch, n_keys: int) -> np.ndarray:
    """Likewise for the first ``n_keys`` columns, of any type; NULLs are equal."""
    new = np.ones(rows.num_rows, bool)
    new[1:] = False
    for key in rows.columns[:n_keys]:
        now, before = key.slice(1), key.slice(0, rows.num_rows - 1)
        differs = pc.or_(pc.fill_null(pc.not_equal(now, before), False), pc.xor(pc.is_null(now), pc.is_null(before)))
        new[1:] |= np.asarray(differs)
    return new


def _whole_entities(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Arrow batches that are sorted by their first ``n_keys`` columns, cut anew so that no entity is in two of them;
    with each comes the number of every row's entity in it."""
    def numbered(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        return rows, np.cumsum(_begins_entity(rows, n_keys)) - 1

    held = []
    for batch in batches:
        last = int(np.flatnonzero(_begins_entity(batch, n_keys))[-1]) if batch.num_rows else 0
        if last:
            yield numbered([*held, batch.slice(0, last)])
            held = []
        if batch.num_rows:
            held.append(batch.slice(last))
    if held:
        yield numbered(held)


def _per_entity(rows: pa.Table, entity: np.ndarray, keys: list[str], lists: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """One row per entity: its keys and its lists."""
    own = rows.select(keys).take(pa.array(np.flatnonzero(_begins(entity))))
    return iter(pa.table([*own.columns, *lists.values()], names=[*keys, *lists]).combine_chunks().to_batches())


def _entity_lists(tokens: DataFrame, keys: list[str], nest, lists: dict[str, T.DataType]) -> DataFrame:
    """Bring each entity's rows together, sorted by ``keys``, and let ``nest`` make its lists of many entities at a time.

    Sorting plain rows costs far less than gathering them as objects in an aggregation."""
    rows = tokens.repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInArrow(nest, T.StructType([rows.schema[k] for k in keys] + [T.StructField(n, t) for n, t in lists.items()]))


def token_sets(tokens: DataFrame, keys: list[str], *, token: str, out_col: str) -> DataFrame:
    """Per entity, its distinct ids in ascending order."""
    def nest(batches):
        for rows, entity in _whole_entities(batches, len(keys)):
            ids = rows.column(out_col).to_numpy()
            order = np.lexsort((ids, entity))
            ids, owner = ids[order], entity[order]
            once = _begins(owner, ids)
            ends = np.searchsorted(owner[once], np.arange(entity[-1] + 2))
            yield from _per_entity(rows, entity, keys, {out_col: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[once], pa.int32()))})

    known = tokens.where(F.col(token).isNotNull()).select(*keys, F.col(token).cast("int").alias(out_col))
    return _entity_lists(known, keys, nest, {out_col: T.ArrayType(T.IntegerType())})


def _nest_periods(keys: list[str], first_period: int | None):
    """Cut sorted rows of (keys, code, token) into entities and periods, for ``sparse_sequences``."""
    def nest(batches):
        for rows, entity in _whole_entities(batches, len(keys)):
            n, owner = entity[-1] + 1, entity
            code, token = (rows.column(c).to_numpy() for c in ("_code", "_token"))
            order = np.lexsort((token, code, owner))
            owner, code, token = owner[order], code[order], token[order]
            lowest = _begins(owner, code)
            owner, period, token = owner[lowest], code[lowest] >> 32, token[lowest]
            if first_period is not None:
                period = np.maximum(period, first_period)
            order = np.lexsort((token, period, owner))
            owner, period, token = owner[order], period[order], token[order]
            once = _begins(owner, period, token)
            owner, period, token = owner[once], period[once], token[once]
            starts = np.flatnonzero(_begins(owner, period))
            own = pa.array(np.searchsorted(owner[starts], np.arange(n + 1)), pa.int32())
            ids = pa.ListArray.from_arrays(pa.array(np.append(starts, len(token)), pa.int32()), pa.array(token, pa.int32()))
            yield from _per_entity(rows, entity, keys, {
                "dynamic_features": pa.ListArray.from_arrays(own, ids), "periods": pa.ListArray.from_arrays(own, pa.array(period[starts], pa.int32()))})
    return nest


def sparse_sequences(tokens: DataFrame, keys: list[str], *, period: str, code: str, token: str,
                     first_period: int | None = None) -> DataFrame:
    """Per entity: ascending ids per non-empty period, nested in period order, with the periods.

    ``code`` numbers the codes, below 2**32. Of the ids that one code has in a period only the smallest is kept, which for
    binned measurements is the lowest bin reached. Periods before ``first_period`` then count as that one.
    """
    rows = tokens.where(F.col(period).isNotNull()).select(
        *keys, (F.shiftleft(F.col(period).cast("long"), 32) + F.col(code)).alias("_code"), F.col(token).cast("int").alias("_token"))
    ints = T.ArrayType(T.IntegerType())
    return _entity_lists(rows, keys, _nest_periods(keys, first_period), {"dynamic_features": T.ArrayType(ints), "periods": ints})


def monthly_sequences(tokens: DataFrame, keys: list[str], *, month: str, token: str, value: str, n: int,
                      ids_col: str = "dynamic_data", values_col: str = "dynamic_values") -> DataFrame:
    """Per entity: months 1..n in order, each with its ascending ids, repeats kept, and their values; empty months
    become empty lists. An entity's tokens are gathered once and cut into months inside the row."""
    item = F.struct(F.col(month).cast("int").alias("m"), F.col(token).cast("int").alias("i"), F.col(value).cast("double").alias("v"))
    gathered = tokens.where(F.col(month).between(1, n)).groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("_all"))
    cut = gathered.withColumn("_starts", _step_starts("_all", lambda x: x["m"]))
    cut = cut.select(*keys, F.transform("_starts", lambda s: F.get(F.col("_all"), s)["m"] - 1).alias("_months"), _steps("_all", "_starts").alias("_parts"))
    dense = lambda field, kind: dense_steps("_months", F.transform("_parts", lambda part: part[field]), F.lit(n), kind)
    return cut.select(*keys, dense("i", "int").alias(ids_col), dense("v", "double").alias(values_col),
                      F.sequence(F.lit(1), F.lit(n)).alias("months"))


def dense_sequences(bags: DataFrame, keys: list[str], *, month: str, ids: str, values: str, n: int,
                    ids_col: str = "dynamic_data", values_col: str = "dynamic_values") -> DataFrame:
    """Per entity: months 1..n in order, each with its concatenated bag ids and values; empty months
    become empty lists. Nesting happens first and the grid is filled inside each row, so no
    n-rows-per-entity shuffle is needed."""
    if n < 1:
        raise ValueError("the month grid needs n >= 1")
    per_month = bags.where(F.col(month).between(1, n)).groupBy(*keys, month).agg(
        F.sort_array(F.collect_list(F.struct(F.col(ids).alias("i"), F.col(values).alias("v")))).alias("_b"))
    per_month = per_month.select(*keys, month, F.flatten(F.col("_b.i")).alias("_i"), F.flatten(F.col("_b.v")).alias("_v"))
    nested = per_month.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(month), F.struct(F.col("_i").alias("i"), F.col("_v").alias("v"))))).alias("_m"))
    grid = F.sequence(F.lit(1), F.lit(n))
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    return nested.select(
        *keys,
        F.transform(grid, lambda m: F.coalesce(F.element_at(F.col("_m"), m)["i"], empty_i)).alias(ids_col),
        F.transform(grid, lambda m: F.coalesce(F.element_at(F.col("_m"), m)["v"], empty_v)).alias(values_col),
        grid.alias("months"))


def explode_bags(bags: DataFrame, keys: list[str], *, ids: str = "ids", values: str = "values",
                 id_col: str = "id", value_col: str = "value") -> DataFrame:
    """Unnest parallel id and value lists into one row per element."""
    return bags.select(*keys, F.inline(F.arrays_zip(F.col(ids).alias(id_col), F.col(values).alias(value_col))))
