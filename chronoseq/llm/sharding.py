"""A reproducible shuffle of all rows into shards by a Feistel permutation of their row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.operators.ranking import number_rows

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """The place of each row number in a permutation of ``0 .. rows - 1``.

    A Feistel cipher permutes the next power of four, at most four times ``rows``. Cycle walking
    enciphers a place again until it is below ``rows``; the cycle of a number below ``rows`` comes
    back to such a number, so this always ends and no two numbers meet.
    """
    half = np.uint64(max(1, -(-max(rows - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)

    def encipher(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    places = encipher(numbers.astype(np.uint64))
    while (outside := places >= rows).any():
        places[outside] = encipher(places[outside])
    return places.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, order_by: list[str], *, seed: int = 42) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard, gapless from 0; shard sizes differ by at most one.

    Rows are numbered in the order of ``order_by`` (NULLs first; rows equal in all of it are
    interchangeable), so the result depends on the rows, their number and the seed only, and shard
    and slot can be computed from a row number alone. Input columns named like an added one are
    replaced.
    """
    numbered, n = number_rows(rows.drop("shard", "slot"), order_by, "_number")

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (numbered.withColumn("_place", place.asNondeterministic()("_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")}).drop("_place", "_number"))
