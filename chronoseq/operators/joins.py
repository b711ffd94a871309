"""Joins: interval (in-episode) joins, as-of bin lookups, dictionary lookups and token encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoseq.functions.time import offset_to_time

# Largest lookup table, in bytes of its values, that is broadcast to every executor. Anything above
# it is joined by shuffle.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES, *, materialize: bool = True) -> DataFrame:
    """Broadcast ``df`` only when its values take at most ``max_bytes`` as text; otherwise leave the
    join to a shuffle.

    Fitted state (a vocabulary, a bin table) is checkpointed first, so measuring it is cheap and later
    joins read the materialized rows instead of recomputing the fit. Lookup tables read straight
    from files (``materialize=False``) are only measured.
    """
    if materialize:
        df = df.checkpoint(eager=True)
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def events_in_episode(events: DataFrame, episodes: DataFrame, *, hours: str, event_keys: list[str],
                      episode_keys: list[str], start: str = "admitted", end: str = "discharged",
                      time_col: str = "event_time", carry: list[str] | None = None) -> DataFrame:
    """Interval join: events whose start + rounded hour offset lies in ``[start, end]`` of their episode.

    Equality on the key columns drives a shuffle join; the time test is a residual filter. A NULL offset
    or NULL end leaves the event out. Each partition's episodes are hashed, so the events, which are many
    more, are not sorted. Skewed keys are split by adaptive execution's skew-join handling.
    """
    carry = list(carry or [])
    ep = episodes.select(*[F.col(k).alias(f"_ep_{k}") for k in episode_keys], start, end, *carry).hint("shuffle_hash")
    cond = [events[e] == ep[f"_ep_{k}"] for e, k in zip(event_keys, episode_keys)]
    joined = events.join(ep, cond, "inner")
    t = offset_to_time(F.col(start), F.col(hours))
    return (joined.withColumn(time_col, t)
            .where(F.col(time_col).between(F.col(start), F.col(end)))
            .drop(*[f"_ep_{k}" for k in episode_keys]))


def asof_bin_lookup(df: DataFrame, bins: DataFrame, *, keys: list[str], value: str, lower: str,
                    tile: str, out_col: str = "tile", carry: list[str] = ()) -> DataFrame:
    """Inner as-of join on value: the bin of the same key with the greatest ``lower`` <= value.

    When several bins share that lower bound the highest tile wins. Upper bounds are ignored; NULL
    values and values below every bin drop out. Each bin knows where the next one of its key begins, so the
    join itself finds the bin and the fact rows are never sorted or shuffled by value.
    """
    own = [F.col(k).alias(f"_k_{k}") for k in keys]
    found = F.struct(F.col(tile).alias("t"), *[F.col(c).alias(c) for c in carry])
    starts = bins.where(F.col(lower).isNotNull()).groupBy(*own, F.col(lower).alias("_lo")).agg(F.max(found).alias("_hit"))
    following = Window.partitionBy(*[f"_k_{k}" for k in keys]).orderBy("_lo")
    starts = starts.withColumn("_next", F.lead("_lo").over(following))
    v = F.col(value)
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_k_{k}") for k in keys])
    hit = df.join(small_side(starts), same & (F.col("_lo") <= v) & (F.col("_next").isNull() | (v < F.col("_next"))))
    rest = [c for c in df.columns if c not in (*keys, out_col, *carry)]
    return hit.select(*keys, *rest, F.col("_hit.t").alias(out_col), *[F.col(f"_hit.{c}").alias(c) for c in carry])


def map_categories(df: DataFrame, mapping: DataFrame, *, on: str, key: str = "description",
                   category: str = "category", out_col: str = "code") -> DataFrame:
    """Replace free text with its category by exact match; unmapped and NULL text drop out.

    The mapping is broadcast when its size check passes (it has one row per known text)."""
    m = mapping.select(F.col(key).alias("_map_key"), F.col(category).alias(out_col))
    return df.join(small_side(m, materialize=False), df[on] == m["_map_key"], "inner").drop("_map_key")


def describe_codes(df: DataFrame, dictionary: DataFrame, *, code: str, system=None,
                   out_col: str = "description", default: str | None = "") -> DataFrame:
    """Add the dictionary description of ``code`` within coding ``system``.

    ``system`` is a column name of ``df`` or a literal system name. Missing entries get ``default``.
    The dictionary is a lookup table of known codes; it is broadcast when its size check passes.
    """
    d = dictionary.select(F.col("type").alias("_d_type"), F.col("code").alias("_d_code"),
                          F.col("description").alias("_d_desc"))
    if isinstance(system, str) and system in df.columns:
        cond = (df[code] == d["_d_code"]) & (df[system] == d["_d_type"])
    else:
        d = d.where(F.col("_d_type") == F.lit(system))
        cond = df[code] == d["_d_code"]
    out = df.join(small_side(d, materialize=False), cond, "left")
    desc = F.col("_d_desc") if default is None else F.coalesce(F.col("_d_desc"), F.lit(default))
    return out.withColumn(out_col, desc).drop("_d_type", "_d_code", "_d_desc")
