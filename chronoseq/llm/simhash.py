"""SimHash near-copies: fingerprints, linked where they differ in few bits, and their groups.

Fingerprints are embedded as the number of one bits per segment. Two fingerprints that differ in
``d`` bits are at most ``d`` apart in the Manhattan distance of these counts, so the embedding rules
pairs out without losing one. Its grid cells are the join keys: cut the segments into ``d + k`` bands,
and two fingerprints within ``d`` bits agree in all counts of at least ``k`` of them. A larger ``k`` makes
smaller cells and more of them, so it follows the number of fingerprints; the links found are the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoseq.llm.components import component_ids
from chronoseq.session import scratch_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEGMENT_BITS = 2
#: Fingerprints of one cell that one task compares with each other. Larger cells are dealt out in pairs of blocks.
BLOCK = 8192
#: Cells up to this size are compared many at a time.
SMALL = 32


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash over all word shingles, repeats included: a bit is set if it is in over half the hashes.

    A-Z are lower-cased and words are runs without ASCII white space. A text with fewer words is one
    shingle; one without words has the fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:n - 1].tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[a:b], seed) for a, b in zip(begins, (ends[len(words) - n:] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """The 64-bit fingerprint of each whole text as a signed long; NULL counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle, seed) for t in texts], np.uint64).view(np.int64))

    return hashed.asNondeterministic()(text)


def agreeing_bands(fingerprints: int) -> int:
    """Bands that must agree, so that a fingerprint meets few others by chance: two up to a million of them,
    and one more for each further factor of 64."""
    return 2 + max(0, math.ceil(math.log(max(fingerprints, 1) / 2 ** 20, 64)))


def grid_masks(distance: int, agree: int = 2) -> list[int]:
    """Bit masks of every ``agree`` of ``distance + agree`` bands of whole segments."""
    cuts = np.linspace(0, 64 // SEGMENT_BITS, distance + agree + 1).round().astype(int) * SEGMENT_BITS
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(bands, agree)]


def _byte_ones(prints: np.ndarray) -> np.ndarray:
    """One bits of each byte: the same embedding with coarser segments."""
    return np.bitwise_count(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)).astype(np.int8)


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``a`` are within the distance of which of ``b``: by the Manhattan bound, then by the bits."""
    out = np.zeros((len(a), len(b)), bool)
    left, right = _byte_ones(a), _byte_ones(b)
    apart = np.zeros(out.shape, np.int8)
    for k in range(8):
        apart += np.abs(left[:, k, None] - right[None, :, k])
    i, j = np.nonzero(apart <= distance)
    close = np.bitwise_count(a[i] ^ b[j]) <= distance
    out[i[close], j[close]] = True
    return out


def links_within(prints: np.ndarray, distance: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that connect what is connected within the distance: fewer than there are fingerprints.

    With ``split``, only links between the first ``split`` fingerprints and the rest count.
    """
    n, step = len(prints), max(1, (1 << 20) // max(len(prints), 1))
    side = np.arange(n) < (split or 0)
    linked = np.zeros(n, bool)
    for i in range(0, n, step):  # most fingerprints have no neighbour: find the others first
        near = _near(prints[i:i + step], prints, distance)
        near[np.arange(len(near)), np.arange(i, i + len(near))] = False
        if split is not None:
            near &= side[i:i + step, None] != side[None, :]
        linked[i:i + step] = near.any(axis=1)
    left, out = np.flatnonzero(linked), []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            now, front = front[:256], front[256:]
            near = _near(prints[now], prints[left], distance)
            if split is not None:
                near &= side[now, None] != side[None, left]
            hit = near.any(axis=0)
            out += zip(prints[now[near.argmax(axis=0)[hit]]].tolist(), prints[left[hit]].tolist())
            front, left = np.concatenate([front, left[hit]]), left[~hit]
    return out


def links_in_small_cells(prints: np.ndarray, cells: np.ndarray, distance: int) -> np.ndarray:
    """All links between neighbours in the same cell; rows are ordered by cell."""
    ones, out, shift = _byte_ones(prints), [np.empty((0, 2), np.uint64)], 1
    while len(i := np.flatnonzero(cells[shift:] == cells[:-shift])):
        i = i[np.abs(ones[i] - ones[i + shift]).sum(axis=1) <= distance]
        i = i[np.bitwise_count(prints[i] ^ prints[i + shift]) <= distance]
        out.append(np.stack([prints[i], prints[i + shift]], axis=1))
        shift += 1
    return np.concatenate(out)


def fingerprint_links(prints: DataFrame, distance: int, *, agree: int = 2, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints of column ``fp`` within the distance.

    Every fingerprint goes to one cell of each grid. A cell of more than ``block`` fingerprints is cut
    into blocks and each pair of blocks is compared on its own, so a cell of any size is compared in
    full in bounded memory. Large cells return a spanning set of links, not all pairs.
    """
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), _signed(m).alias("mask"))
                      for i, m in enumerate(grid_masks(distance, agree))])
    low = _signed(0x5555555555555555)
    even, odd = F.col("fp").bitwiseAND(low), F.shiftrightunsigned("fp", 1).bitwiseAND(low)
    # Their sum, written with bit operations as the topmost segment uses the sign bit.
    counts = even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))
    cells = (prints.select("fp", counts.alias("counts"), F.explode(grids).alias("g"))
             .select("fp", F.xxhash64("g.grid", F.col("counts").bitwiseAND(F.col("g.mask"))).alias("cell")))
    large = (cells.groupBy("cell").count().where(F.col("count") > block)
             .select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, F.col("own")).alias("i"), F.greatest(k, F.col("own")).alias("j")))
    dealt = (cells.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("t", F.explode(pairs))
             .select("cell", "t.i", "t.j", "own", "fp"))
    keys = ["cell", "i", "j"]

    def compare(cell, i, j, own, fp) -> np.ndarray:
        """Links within whole cells, or whole pairs of blocks, ordered by key."""
        new = np.concatenate([[True], (cell[1:] != cell[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])])
        begins = np.append(np.flatnonzero(new), len(cell))
        sizes = np.diff(begins)
        group = np.repeat(np.arange(len(sizes)), sizes)
        small = (sizes <= SMALL)[group] & (i == j)
        out = [links_in_small_cells(fp[small], group[small], distance)]
        for a in np.flatnonzero((sizes > SMALL) | (i != j)[begins[:-1]]).tolist():
            part = slice(begins[a], begins[a + 1])
            first = own[part] == i[part]
            split = None if i[begins[a]] == j[begins[a]] else int(first.sum())
            links = links_within(fp[part][np.argsort(~first, kind="stable")], distance, split)
            out.append(np.array(links, np.uint64).reshape(-1, 2))
        return np.concatenate(out)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        rows = 0

        def compared(parts: list[list[np.ndarray]], last: bool):
            cell, i, j, own, fp = (np.concatenate(c) for c in zip(*parts))
            end = len(cell) if last else int(np.flatnonzero((cell == cell[-1]) & (i == i[-1]) & (j == j[-1]))[0])
            done, rest = [c[:end] for c in (cell, i, j, own, fp)], [c[end:] for c in (cell, i, j, own, fp)]
            links = (compare(*done) if end else np.empty((0, 2), np.uint64)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["src", "dst"]), rest

        for batch in batches:
            columns = [batch.column(k).to_numpy() for k in range(5)]
            waiting.append([*columns[:4], columns[4].view(np.uint64)])
            rows += batch.num_rows
            if rows >= 1 << 17:
                found, rest = compared(waiting, False)
                yield found
                waiting, rows = [rest], 0
        if sum(len(w[0]) for w in waiting):
            yield compared(waiting, True)[0]

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "src long, dst long")


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def near_copy_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     distance: int = 4, seed: int = 42) -> DataFrame:
    """Per document its id, ``fp`` and ``component_id``, the smallest id reachable over links.

    Documents with one fingerprint are one node, so copies cost nothing beyond their first. NULL and
    wordless texts share the fingerprint zero. NULL ids are kept; a group with no other id has a NULL
    ``component_id``. Other columns are ignored.
    """
    scratch_dir(docs.sparkSession)
    hashed = docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle, seed).alias("fp"))
    hashed = hashed.checkpoint(eager=True)
    nodes = hashed.groupBy(F.col("fp").alias("node")).agg(F.min("doc_id").alias("least"))
    links = fingerprint_links(nodes.select(F.col("node").alias("fp")), distance, agree=agreeing_bands(nodes.count()))
    ids = component_ids(nodes, links).withColumnRenamed("node", "fp")
    return hashed.join(ids, "fp").select("doc_id", "fp", "component_id")
