"""Exact ranking at scale: per-group ranks, equal-count tiles and gap-free ids.

A plain window (``ntile`` or ``row_number`` over ``partitionBy(group)``) sends each group to one
task, and an unpartitioned window sends the whole table to one task. Here all rows are sorted once
over range partitions and numbered through, at every size and for every group alike: a row's rank
is its number less that of the first row of its group. The sort key includes the tie-break columns,
so even a value that holds a third of a group spreads over several tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoseq.operators.joins import small_side
from chronoseq.session import scratch_dir


# Most distinct values whose tiles are broadcast as they are; with more, only those at the ends of tiles are.
LOOKUP_VALUES = 200_000


def number_rows(df: DataFrame, order_by: list, number_col: str, start: int = 0) -> tuple[DataFrame, int]:
    """Number all rows gap-free from ``start`` in ``order_by`` order and count them.

    ``order_by`` takes column names (ascending, NULLs first) and sort orders. Rows are
    range-partitioned and sorted once and stored in the checkpoint folder; each partition's rows are
    then numbered from the total of the partitions before it, so no task holds more than its range.
    Rows equal in all of ``order_by`` share a range and are interchangeable. Only one count per
    partition reaches the driver.
    """
    scratch_dir(df.sparkSession)
    orders = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    at = F.monotonically_increasing_id()  # the partition above 33 bits, the row in it below
    rows = (df.repartitionByRange(*orders).sortWithinPartitions(*orders)
            .withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33).cast("int")).checkpoint(eager=True))
    sizes = {r[0]: r[1] for r in rows.groupBy("_part").count().collect()}
    *before, total = accumulate((sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)), initial=0)
    first = F.get(F.from_json(F.lit(str([start + n for n in before])), "array<long>"), F.col("_part"))
    numbered = rows.withColumn(number_col, first + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    return numbered.drop("_part", "_at"), total


def exact_rank(df: DataFrame, partition_by: list[str], order_by: list[str], *, nulls_last=(),
               descending=(), rank_col: str = "_rank", size_col: str = "_size") -> DataFrame:
    """Add a 1-based row rank within each group (ties beyond ``order_by`` broken arbitrarily) and
    the group size. Ascending, NULLs first except for columns in ``nulls_last``; a NULL group key is a
    group like any other.

    The sorted rows are stored once, so every later use of the result reads them without sorting.
    """
    orders = []
    for c in order_by:
        if c in descending:
            orders.append(F.col(c).desc_nulls_last() if c in nulls_last else F.col(c).desc_nulls_first())
        else:
            orders.append(F.col(c).asc_nulls_last() if c in nulls_last else F.col(c).asc_nulls_first())
    numbered, _ = number_rows(df, [*partition_by, *orders], "_number")
    groups = numbered.groupBy(*[F.col(c).alias(f"_g_{c}") for c in partition_by]).agg(
        F.min("_number").alias("_first"), F.count(F.lit(1)).alias(size_col))
    return (numbered.join(small_side(groups), _same(partition_by, "_g_")).withColumn(rank_col, F.col("_number") - F.col("_first") + 1)
            .drop("_number", "_first", *[f"_g_{c}" for c in partition_by]))


def tile_of(rank, size, tiles) -> Column:
    """Equal-count tile (1-based, larger tiles first) of a 1-based rank in a group of ``size`` rows.

    ``tiles`` may be a column, so the tile count can differ between groups.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(size) if isinstance(size, str) else size
    k = F.lit(tiles) if isinstance(tiles, int) else (F.col(tiles) if isinstance(tiles, str) else tiles)
    q = F.floor(n / k).cast("long")
    m = (n % k).cast("long")
    head = m * (q + 1)
    first = F.floor((r - 1) / (q + 1)) + 1
    rest = m + F.floor((r - 1 - head) / F.nullif(q, F.lit(0))) + 1
    return F.when(r <= head, first).otherwise(rest).cast("int")


def _same(columns: list[str], prefix: str) -> Column:
    """Null-safe equality of columns with their prefixed copies."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns], F.lit(True))


def _counts_before(counts: DataFrame, partition_by: list[str], order: str, n: str) -> DataFrame:
    """Add how many rows of a group come before each of its values (``_rows_before``) and in all (``_size``).

    Values are range-partitioned, so a group with very many of them spreads over tasks; a group's total per
    range is all that is added up across tasks."""
    scratch_dir(counts.sparkSession)
    rows = (counts.repartitionByRange(*[F.col(c).asc_nulls_first() for c in partition_by], F.col(order))
            .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    ranges = rows.groupBy(*[F.col(c).alias(f"_g_{c}") for c in partition_by], F.col("_part").alias("_g__part")).agg(F.sum(n).alias("_n"))
    group = Window.partitionBy(*[f"_g_{c}" for c in partition_by])
    earlier = F.sum("_n").over(group.orderBy("_g__part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("*", F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_n").over(group).alias("_size"))
    inside = Window.partitionBy(*partition_by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*partition_by, "_part"]
    return (rows.withColumn("_inside", F.coalesce(F.sum(n).over(inside), F.lit(0))).join(small_side(ranges), _same(keys, "_g_"))
            .withColumn("_rows_before", F.col("_earlier") + F.col("_inside"))
            .drop("_part", "_inside", "_earlier", "_n", *[f"_g_{c}" for c in keys]))


def _tile_edges(at: DataFrame, partition_by: list[str]) -> DataFrame:
    """The values that open a tile or are cut by a tile's end, each with the next such value of its group."""
    opens = (F.col("_rows_before") == 0) | (tile_of(F.greatest("_rows_before", F.lit(1)), "_size", "_tiles") < F.col("_low"))
    edges = at.where(opens | (F.col("_low") < F.col("_high"))).withColumnsRenamed({c: f"_g_{c}" for c in partition_by})
    following = Window.partitionBy(*[f"_g_{c}" for c in partition_by]).orderBy("_place")
    return edges.withColumn("_next", F.lead("_place").over(following))


def quantile_tiles(df: DataFrame, partition_by: list[str], value: str, tiles, tiebreak: list[str], *,
                   tile_col: str = "tile", nulls_last: bool = True, lookup_values: int = LOOKUP_VALUES) -> DataFrame:
    """Exact ``ntile`` per group ordered by ``value`` then ``tiebreak``; ``tiles`` may name a column that is the
    same throughout a group.

    Rows are not sorted. They are counted per distinct value, and the counts tell which values open a tile
    or are cut by a tile's end: a few per group. All other rows find their tile by their value, or where values are
    many, by comparing with these few; only rows of a cut value are ranked by ``tiebreak``. ``df`` is read three
    times, so store what is costly to build.
    """
    late = F.col(value).isNull() if nulls_last else F.col(value).isNotNull()
    place = F.struct(late.alias("late"), F.col(value).alias("v"))
    k = F.lit(tiles) if isinstance(tiles, int) else F.col(tiles)
    counts = df.groupBy(*partition_by, place.alias("_place")).agg(F.count(F.lit(1)).alias("_rows"), F.first(k).alias("_tiles"))
    at = _counts_before(counts, partition_by, "_place", "_rows")
    at = at.select(*partition_by, "_place", "_rows_before", "_size", "_tiles", tile_of(F.col("_rows_before") + 1, "_size", "_tiles").alias("_low"),
                   tile_of(F.col("_rows_before") + F.col("_rows"), "_size", "_tiles").alias("_high")).checkpoint(eager=True)
    if at.count() <= lookup_values:
        known = at.withColumnsRenamed({c: f"_g_{c}" for c in partition_by}).withColumn(f"_g_{value}", F.col("_place.v"))
        found = df.join(F.broadcast(known), _same([*partition_by, value], "_g_"))
    else:
        found = df.join(small_side(_tile_edges(at, partition_by)), _same(partition_by, "_g_") & (F.col("_place") <= place)
                        & (F.col("_next").isNull() | (place < F.col("_next"))))
    cut = (F.col("_place") == place) & (F.col("_low") < F.col("_high"))
    own = [*df.columns, tile_col]
    ranked = exact_rank(found.where(cut).select(*df.columns, "_rows_before", F.col("_size").alias("_all"), "_tiles"),
                        [*partition_by, value], list(tiebreak))
    ranked = ranked.withColumn(tile_col, tile_of(F.col("_rows_before") + F.col("_rank"), "_all", "_tiles"))
    return found.where(~cut).withColumn(tile_col, F.col("_high")).select(*own).unionByName(ranked.select(*own))


def dense_ids(df: DataFrame, order_by: list[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Gap-free ids ``start``, ``start + 1``, ... in ``order_by`` order (NULLs first) over the whole table.

    All columns pass through a sort; for wide rows use ``key_ids``.
    """
    return number_rows(df, order_by, id_col, start)[0]


def key_ids(df: DataFrame, keys: list[str], order_by: list[str] | None = None, id_col: str = "idx",
            start: int = 1) -> DataFrame:
    """``dense_ids`` for wide rows with unique, non-NULL ``keys``: only the keys and ``order_by`` are sorted."""
    order_by = order_by or keys
    ids = dense_ids(df.select(*dict.fromkeys([*keys, *order_by])), order_by, id_col, start)
    return df.join(small_side(ids.select(*keys, id_col)), keys)


def find_id_gaps(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is not the previous id plus one (the first id must be 1).

    The previous id is found with a self-join on ``id - 1`` (a shuffle on the id), not a global window.
    """
    ids = df.select(F.col(id_col).alias("_id")).distinct()
    prev = ids.select((F.col("_id") + 1).alias("_id"), F.lit(True).alias("_has_prev"))
    return (ids.join(prev, "_id", "left")
            .where(F.col("_has_prev").isNull() & (F.col("_id") != 1))
            .select(F.col("_id").alias(id_col)))
