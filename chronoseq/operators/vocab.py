"""Vocabulary fitting: token tables for codes, categories, flags, quantile bins and text results.

Every fit is a grouped aggregation (partial aggregation on the map side, one shuffle on the
vocabulary key). Ids are assigned afterwards by ``combine_vocabs`` or ``merge_vocab``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.operators.joins import small_side
from chronoseq.operators.ranking import dense_ids, quantile_tiles


def code_vocab(events: DataFrame, code: str, entity: str, *, code_col: str = "code") -> DataFrame:
    """One entry per code with its event count and distinct-entity count."""
    return events.groupBy(F.col(code).alias(code_col)).agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct(entity).alias("subjects_count"))


def prevalent_code_vocab(events: DataFrame, keys: list[str], *, entity: str, episode: str,
                         population: DataFrame, fraction: float, count_col: str = "encounters") -> DataFrame:
    """Entries (per ``keys``) seen in at least ``fraction`` of the population's distinct entities.

    ``population`` is a one-column frame of entity ids; its distinct count enters as a scalar
    subquery. The test is the ratio ``p / Q >= fraction`` in double precision.
    """
    q = population.select(F.countDistinct(population.columns[0]).cast("double")).scalar()
    g = events.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.countDistinct(entity).alias("_p"), F.countDistinct(episode).alias(count_col))
    return g.where(F.col("_p") / q >= F.lit(fraction)).drop("_p")


def categorical_vocab(df: DataFrame, specs: list[dict], count_col: str = "encounters") -> DataFrame:
    """One entry per (type, code) of several categorical columns, counting raw rows.

    Each spec has ``type``, ``code`` (column), ``code_default``, and optionally ``description`` (column,
    greatest value kept) with ``description_default``; without one the code is its own description.
    NULLs are filled before grouping.
    """
    items = []
    for s in specs:
        code = F.coalesce(F.col(s["code"]).cast("string"), F.lit(s["code_default"]))
        desc = F.col(s["description"]) if s.get("description") else code
        items.append(F.struct(F.lit(s["type"]).alias("type"), code.alias("code"), desc.alias("description")))
    long = df.select(F.inline(F.array(*items)))
    agg = long.groupBy("type", "code").agg(F.max("description").alias("description"),
                                           F.count(F.lit(1)).alias(count_col))
    defaults = {s["type"]: s.get("description_default", "Unknown") for s in specs}
    fill = F.coalesce(F.col("description"), *[F.when(F.col("type") == t, F.lit(d)) for t, d in defaults.items()])
    return agg.withColumn("description", fill).select("type", "code", "description", count_col)


def melt(df: DataFrame, ids: list[str], columns: dict[str, str], *, value_type: str = "double",
         feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Wide attributes to (feature, value) rows, dropping NULL values."""
    items = [F.struct(F.lit(name).alias(feature_col), F.col(src).cast(value_type).alias(value_col))
             for name, src in columns.items()]
    return (df.select(*ids, F.inline(F.array(*items)))
            .where(F.col(value_col).isNotNull()))


def flag_vocab(melted: DataFrame, *, entity: str | None, positive_only: bool, feature_col: str = "feature",
               value_col: str = "value", count_col: str = "subjects_count") -> DataFrame:
    """Yes/no vocabulary: every observed value with row counts, or only 1 with distinct-entity counts."""
    if positive_only:
        return (melted.where(F.col(value_col) == 1).groupBy(feature_col)
                .agg(F.countDistinct(entity).alias(count_col)))
    return melted.groupBy(feature_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def attribute_quantile_vocab(melted: DataFrame, tiles: dict[str, int], *, tiebreak: list[str],
                             entity: str | None = None, distinct_rows: bool = False,
                             feature_col: str = "feature", value_col: str = "value", tile_col: str = "tile",
                             count_col: str = "subjects_count") -> DataFrame:
    """Equal-count bins per numeric attribute (tile count per feature) with min, max and counts.

    With ``distinct_rows`` each (feature, value, entity) counts once and ``count_col`` counts distinct
    entities; otherwise every row counts.
    """
    rows = melted.where(F.col(feature_col).isin(list(tiles)))
    if distinct_rows:
        rows = rows.select(feature_col, value_col, entity).distinct().checkpoint(eager=True)  # the tiles read them several times
    k = F.coalesce(*[F.when(F.col(feature_col) == f, F.lit(n)) for f, n in tiles.items()])
    tiled = quantile_tiles(rows.withColumn("_k", k), [feature_col], value_col, "_k", tiebreak,
                           tile_col=tile_col)
    cnt = F.countDistinct(entity) if distinct_rows else F.count(F.lit(1))
    return tiled.groupBy(feature_col, tile_col).agg(
        F.min(value_col).alias("lower_bound"), F.max(value_col).alias("upper_bound"), cnt.alias(count_col))


def measurement_quantile_vocab(tiled: DataFrame, keys: list[str], *, value: str, tile_col: str,
                               entity: str, count_col: str = "encounters", event_count: str | None = None) -> DataFrame:
    """Per (keys, tile) of already tiled measurements: value bounds and distinct entities."""
    aggs = [F.min(value).alias("lower_bound"), F.max(value).alias("upper_bound")]
    if event_count:
        aggs.append(F.count(F.lit(1)).alias(event_count))
    aggs.append(F.countDistinct(entity).alias(count_col))
    return tiled.groupBy(*keys, tile_col).agg(*aggs)


def text_result_vocab(rollup: DataFrame, *, code: str, result: str, entity: str) -> DataFrame:
    """One entry per (code, text result) with row and distinct-entity counts."""
    return (rollup.where(F.col(result).isNotNull()).groupBy(F.col(code).alias("code"), F.col(result).alias("text_res"))
            .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct(entity).alias("subjects_count")))


def moment_vocab(values: DataFrame, *, code: str, value: str, entity: str) -> DataFrame:
    """One entry per code: min, max, mean and sample standard deviation, with counts."""
    return values.groupBy(F.col(code).alias("code")).agg(
        F.min(value).alias("lower_bound"), F.max(value).alias("upper_bound"), F.avg(value).alias("avg_value"),
        F.stddev_samp(value).alias("stddev"), F.count(F.lit(1)).alias("event_count"),
        F.countDistinct(entity).alias("subjects_count"))


def merge_vocab(vocab: DataFrame, delta: DataFrame, *, keys: list[str], counts: list[str], keep: tuple = (),
                id_col: str = "id", order_by: list | None = None) -> DataFrame:
    """Upsert: an existing entry keeps its id and its ``keep`` columns (bounds, say) and adds the delta's
    counts; new entries bring their own and get ids after the current maximum, in ``order_by`` order
    (default: the keys). NULLs in keys are equal.

    Both sides are stacked and grouped, which needs one shuffle and no join. Adding distinct counts is exact
    only when the batches share no entity.
    """
    top = vocab.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    columns = [*keys, *keep, *counts]
    both = vocab.select(F.col(id_col).cast("long").alias(id_col), *columns).unionByName(
        delta.select(F.lit(None).cast("long").alias(id_col), *columns))
    first = [F.max_by(F.struct(*keep), F.col(id_col).isNotNull()).alias("_kept")] if keep else []
    merged = both.groupBy(*keys).agg(F.max(id_col).alias(id_col), *first, *[F.sum(c).alias(c) for c in counts])
    merged = merged.select(id_col, *keys, *[F.col(f"_kept.{c}").alias(c) for c in keep], *counts)
    fresh = dense_ids(merged.where(F.col(id_col).isNull()).drop(id_col), order_by or keys, id_col="_rn")
    fresh = fresh.withColumn(id_col, F.col("_rn") + top).drop("_rn")
    out = merged.where(F.col(id_col).isNotNull()).unionByName(fresh)
    return out.withColumn(id_col, F.col(id_col).cast("int"))


def combine_vocabs(parts: list[DataFrame], order_by: list[str], *, id_col: str = "id",
                   nulls_first=True) -> DataFrame:
    """Number several vocabulary parts in one id space 1..n: by part, then ``order_by``."""
    tagged = None
    for i, p in enumerate(parts):
        p = p.withColumn("_part", F.lit(i))
        tagged = p if tagged is None else tagged.unionByName(p, allowMissingColumns=True)
    out = dense_ids(tagged, ["_part"] + list(order_by), id_col=id_col)
    return out.withColumn(id_col, F.col(id_col).cast("int")).drop("_part")


def filter_vocab(vocab: DataFrame, *, types: list[str] | None = None, exclude: DataFrame | None = None,
                 type_col: str = "type", code_col: str = "code") -> DataFrame:
    """Keep entries of the given types and drop listed codes (``exclude`` has a ``code`` column)."""
    out = vocab if types is None else vocab.where(F.col(type_col).isin(types))
    if exclude is not None:
        drop = exclude.select(F.col(exclude.columns[0]).alias(code_col)).distinct()
        out = out.join(small_side(drop, materialize=False), code_col, "left_anti")
    return out


def top_codes(vocab: DataFrame, n: int, *, count_col: str = "event_count", code_col: str = "code",
              types: list[str] | None = None, type_col: str = "type") -> DataFrame:
    """The ``n`` codes with the largest counts (ties by code): a top-k report over a vocabulary."""
    v = vocab if types is None else vocab.where(F.col(type_col).isin(types))
    # orderBy + limit plans as a per-partition top-k followed by one small merge.
    return v.orderBy(F.desc(count_col), F.asc(code_col)).limit(n).select(code_col)
