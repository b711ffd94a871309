"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths in tokens.
CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs besides one per token of capacity, counted in tokens: a fixed part, and
#: attention, which grows with the square of the length and doubles the cost at ATTENTION tokens.
SEQUENCE_COST, ATTENTION = 64, 16_384
#: Pieces that are packed together, on average. Packing gains nothing measurable from larger lots.
LOT = 50_000


class _Lengths:
    """How many unpacked pieces there are of each length, with the next smaller length at hand."""

    def __init__(self, lengths: np.ndarray):
        values, counts = np.unique(lengths, return_counts=True)
        self.values, self.left = values.tolist(), dict(zip(values.tolist(), counts.tolist()))

    def fill(self, first: int, capacity: int) -> list[int]:
        """Best fit: the largest piece that still fits, again and again, beginning with ``first``."""
        taken, room = [first], capacity - first
        used = {first: 1}
        at = bisect_left(self.values, room + 1) - 1
        while at >= 0 and room > 0:
            value = self.values[at]
            if value <= room and self.left[value] > used.get(value, 0):
                taken.append(value)
                used[value] = used.get(value, 0) + 1
                room -= value
                at = min(at, bisect_left(self.values, room + 1) - 1)
            else:
                at -= 1
        return taken

    def take(self, taken: list[int]) -> int:
        """Use up this filling as often as there are pieces for it."""
        need = {v: taken.count(v) for v in set(taken)}
        times = min(self.left[v] // n for v, n in need.items())
        for v, n in need.items():
            self.left[v] -= times * n
            if not self.left[v]:
                del self.left[v]
                del self.values[bisect_left(self.values, v)]
        return times


def sequence_cost(capacity: int) -> float:
    return SEQUENCE_COST + capacity + capacity ** 2 / ATTENTION


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES,
                 cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int], int]]:
    """Pack piece lengths into bins: (capacity, lengths in the bin, number of such bins).

    The longest piece left opens a bin. Every permitted capacity that holds it is filled on trial, and
    the one with the least cost per packed token is opened. At last the bin shrinks to the smallest
    capacity that holds its content.
    """
    sizes, left, out = sorted(capacities), _Lengths(lengths), []
    while left.values:
        first = left.values[-1]
        trials = [(c, left.fill(first, c)) for c in sizes if c >= first]
        _, taken = min((cost(c) / sum(t), -c, t) for c, t in trials)[1:]
        held = sizes[bisect_left(sizes, sum(taken))]
        out.append((held, taken, left.take(taken)))
    return out


def pack_documents(docs: DataFrame, tokens: Column, *, id_col: str = "doc_id", capacities: Sequence[int] = CAPACITIES,
                   cost: Callable[[int], float] = sequence_cost, lot: int = LOT, seed: int = 42) -> DataFrame:
    """Place every document in training sequences: one row per piece.

    ``tokens`` gives the length of each document. Documents longer than the largest capacity are cut
    into pieces of it; nothing is dropped or cut short. Documents without tokens take no place and get
    one row with NULL sequence. Columns: doc_id, piece (from 0), doc_start and n_tokens (the piece in
    its document), sequence (lot and number), capacity, offset (the piece in its sequence).

    Pieces are dealt into lots of about ``lot`` by a hash and each lot is packed by itself, so tasks stay
    small at any size. The same documents give the same sequences however they are stored. Repeated and NULL
    ids are packed row by row; other columns are ignored.
    """
    top = max(capacities)
    counted = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens"))
    # Rows of one id and length are told apart by a number only, which no other row changes.
    counted = (counted.groupBy("doc_id", "_tokens").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n").checkpoint(eager=True))
    last = F.greatest(F.lit(0), F.floor((F.col("_tokens") - 1) / top)).cast("int")
    pieces = (counted.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("doc_start", F.col("piece").cast("long") * top)
              .withColumn("n_tokens", F.least(F.lit(top), F.col("_tokens") - F.col("doc_start")).cast("long")))
    total = counted.agg(F.sum(last + 1)).first()[0] or 0
    lots = max(1, round(total / lot))
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_tokens", "_copy", "piece"), F.lit(lots)).cast("int"))
    fields = "doc_id long, piece int, doc_start long, n_tokens long, sequence string, capacity int, offset long"

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "_tokens", "_copy", "piece"]).reset_index(drop=True)
        values, begins = np.unique(rows.n_tokens.to_numpy(), return_index=True)
        next_of = dict(zip(values.tolist(), begins.tolist()))
        at, sequence, capacity, offset = [], [], [], []
        number = 0
        for held, taken, times in pack_lengths(rows.n_tokens[rows.n_tokens > 0].to_numpy(), capacities, cost):
            for _ in range(times):
                begin = 0
                for length in taken:
                    at.append(next_of[length])
                    next_of[length] += 1
                    sequence.append(number)
                    capacity.append(held)
                    offset.append(begin)
                    begin += length
                number += 1
        placed = pd.DataFrame({"sequence": sequence, "capacity": capacity, "offset": offset}, index=at, dtype="Int64")
        out = rows.join(placed)
        names = f"{rows.lot[0]}-" + out.sequence.astype("string") if len(rows) else out.sequence
        return out.assign(sequence=names.astype(object).where(out.sequence.notna(), None))[
            [x.split()[0] for x in fields.split(", ")]]

    return dealt.groupBy("lot").applyInPandas(place, fields)
