"""Documents with nearly the same word shingles: an exact Jaccard join over prefix trees.

A document that is above the threshold with another one lacks few of its shingles there. So a fixed part of
all shingles is enough to find partners: they are counted over all texts, and one that no other text has is
certainly lacking. Most documents have too many of those and drop out. The others order the shingles alike,
rarest first, and two that belong together share one of the first of both, so only such sets meet in a group.
There they form a prefix tree, the group's commonest shingle first: a path's overlap with all other sets is
counted once for every set below it, and a branch ends where what is left of its sets is too short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.llm.components import component_ids
from chronoseq.llm.simhash import LOWER
from chronoseq.operators.joins import small_side
from chronoseq.session import scratch_dir

#: Shingles of the sets that one task joins at once. Larger groups are dealt out in pairs of blocks.
BLOCK = 1 << 20
#: Shingles in more texts than this count as equally common.
COMMON = 1 << 20
#: Shingles whose hash has none of these bits lead to partners: a quarter. Short texts offer the others too.
REST = 3


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a text; A-Z count as a-z and words are runs without ASCII
    white space. A text with fewer words is one shingle; one without words has none."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.int64)
    joined, n = b" ".join(words), max(1, len(words) - size + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins, hashed = [0, *ends[:n - 1].tolist()], xxhash.xxh64_intdigest
    return np.unique(np.array([hashed(joined[a:b]) for a, b in zip(begins, (ends[len(words) - n:] - 1).tolist())], np.uint64).view(np.int64))


def _set_id(hashes: np.ndarray) -> int | None:
    return int(np.array(xxhash.xxh64_intdigest(hashes.tobytes(), 1), np.uint64).view(np.int64)) if len(hashes) else None


def _lacking(n: int, percent: int) -> int:
    """Fewest shingles of a set of ``n`` that another set must lack to be below the similarity."""
    return n * (100 - percent) // 100 + 1


def _once(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The sets of all texts, each once for a task."""
    known = set()
    for batch in batches:
        for text in batch.column(0):
            hashes = shingles(text.as_py() or "", size)
            node = _set_id(hashes)
            if node is not None and node not in known:
                known.add(node)
                yield node, hashes


def _batches(sets: Iterator[tuple[int, np.ndarray]], make: Callable[[np.ndarray, list[np.ndarray]], list[pa.Array]],
             names: list[str]) -> Iterator[pa.RecordBatch]:
    nodes, parts, rows = [], [], 0
    for node, hashes in sets:
        nodes.append(node)
        parts.append(hashes)
        rows += len(hashes)
        if rows >= 1 << 17:
            yield pa.RecordBatch.from_arrays(make(np.array(nodes, np.int64), parts), names)
            nodes, parts, rows = [], [], 0
    if parts:
        yield pa.RecordBatch.from_arrays(make(np.array(nodes, np.int64), parts), names)


def _offered(size: int, percent: int):
    """(shingle, set) rows of the shingles that lead each set to its partners."""

    def leading(hashes: np.ndarray) -> np.ndarray:
        part = hashes[hashes & REST == 0]
        return part if len(part) >= _lacking(len(hashes), percent) else hashes

    def rows(nodes: np.ndarray, parts: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array(np.concatenate(parts)), pa.array(np.repeat(nodes, [len(p) for p in parts]))]

    return lambda batches: _batches(((node, leading(h)) for node, h in _once(size, batches)), rows, ["shingle", "node"])


def _whole(size: int):
    """(set, its shingles) rows."""

    def rows(nodes: np.ndarray, parts: list[np.ndarray]) -> list[pa.Array]:
        ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
        return [pa.array(nodes), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))]

    return lambda batches: _batches(_once(size, batches), rows, ["node", "shingles"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep shingles of two or more sets and add how many have them; rows come ordered by shingle and set.

    Of a shingle in more than ``COMMON`` sets, rows pass on as they come, so no run is held in full."""
    shingle, node, before = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for batch in chain(batches, [None]):
        if batch is not None:
            shingle = np.concatenate([shingle, batch.column(0).to_numpy()])
            node = np.concatenate([node, batch.column(1).to_numpy()])
        if not len(shingle):
            continue
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1]))
        shingle, node = shingle[new], node[new]
        begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        counts = np.diff(np.append(begins, len(shingle)))
        sets = counts.copy()
        sets[0] += before
        end = len(shingle) if batch is None else len(shingle) - 1 if sets[-1] >= COMMON else begins[-1]
        before = COMMON if sets[-1] >= COMMON else 0
        sets = np.repeat(np.minimum(sets, COMMON), counts)
        done = np.flatnonzero(sets[:end] > 1)
        yield pa.RecordBatch.from_arrays([pa.array(node[done]), pa.array(sets[done].astype(np.int32)), pa.array(shingle[done])],
                                         ["node", "sets", "shingle"])
        shingle, node = shingle[end:], node[end:]


def tree_join(paths: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Label each set with the first set that it is connected to by links of at least the given similarity.

    ``paths`` are the sets' shingles as numbers in a common order; ``sizes`` count all their shingles,
    those that no other set has included.
    """
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes, n = [paths[i] for i in order], sizes[order], len(paths)
    lengths = np.array([len(p) for p in paths])
    flat, owner = np.concatenate(paths), np.repeat(np.arange(n), lengths)
    if not len(flat):
        return np.arange(n)
    by_shingle = np.argsort(flat, kind="stable")
    owner, begins = owner[by_shingle], np.searchsorted(flat[by_shingle], np.arange(flat.max() + 2))

    def common(a: np.ndarray, b: np.ndarray) -> int:
        k = min(len(a), len(b))
        apart = a[:k] != b[:k]
        return int(apart.argmax()) if apart.any() else k

    def added(part: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has."""
        counts = begins[part + 1] - begins[part]
        at = np.repeat(begins[part] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(owner[at], minlength=n)

    fork = np.array([0] + [common(a, b) for a, b in zip(paths, paths[1:])])
    label = np.arange(n)
    branches = [(0, n, 0, np.zeros(n, np.int64))]
    while branches:
        low, high, depth, overlap = branches.pop()
        if high - low > 1:
            down = int(fork[low + 1:high].min())
            if down > depth:
                overlap = overlap + added(paths[low][depth:down])
            cuts = [low, *(np.flatnonzero(fork[low + 1:high] == down) + low + 1).tolist(), high]
            parts = sorted(zip(cuts, cuts[1:]), key=lambda p: p[0] - p[1])  # the largest waits longest
            branches += [(a, b, down, overlap) for a, b in parts]
            continue
        needed = percent * (sizes[low] + sizes[:low])
        left = lengths[low] - depth
        if not ((100 + percent) * (overlap[:low] + left) >= needed).any():
            continue
        overlap = overlap + added(paths[low][depth:]) if left else overlap
        near = np.flatnonzero((100 + percent) * overlap[:low] >= needed)
        joined = np.unique(np.append(label[near], label[low]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    out = np.empty(n, np.int64)
    out[order] = np.array(order)[label]
    return out


def partner_groups(offered: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(group, node, n) rows so that every two sets of at least the given similarity share a group.

    ``offered`` has the (shingle, node) rows that lead to partners; ``nodes`` has ``n`` (shingles of the set) and
    ``lead`` (those without a bit of ``REST``). A set's first shingles lead it to the groups of the least
    set that has this shingle among its first.
    """
    shared = offered.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(_shared, "node long, sets int, shingle long")
    rest = F.col("shingle").bitwiseAND(F.lit(REST)) != 0
    listed = shared.groupBy("node").agg(F.array_sort(F.collect_list(F.struct(rest.alias("rest"), "sets", "shingle"))).alias("shared"))
    lacking = F.col("lead") - F.size(F.filter("shared", lambda s: ~s["rest"]))
    first = (F.floor(F.col("n") * (100 - percent) / 100) + 1 - lacking).cast("int")
    met = (listed.join(nodes, "node").withColumn("first", first).where("first > 0")
           .select("node", "n", F.explode(F.slice("shared", 1, F.col("first"))["shingle"]).alias("shingle")).checkpoint(eager=True))
    least = met.groupBy("shingle").agg(F.min("node").alias("group"), F.count(F.lit(1)).alias("k")).where("k > 1")
    return met.join(least, "shingle").select("group", "node", "n").distinct()


def set_links(sets: DataFrame, groups: DataFrame, percent: int, *, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that connect all sets of at least the given similarity.

    ``sets`` has ``node`` and ``shingles``, ``groups`` is from ``partner_groups``. A group of any size is joined in
    full: in blocks, every two of which meet in a task.
    """
    large = (groups.groupBy("group").agg(F.sum("n").alias("all")).where(F.col("all") > block)
             .select("group", (F.ceil(F.col("all") / block) + 1).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own)
    pairs = F.transform(others, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = (groups.join(large, "group", "left").withColumn("t", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)))
             .select("group", "t.i", "t.j", "node"))
    keys = ["group", "i", "j"]

    def links(members: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        nodes, hashes = list(members), list(members.values())
        different, numbers, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        rank = np.empty(len(different), np.int64)
        rank[np.lexsort((different, -counts))] = np.arange(len(different))
        paths = np.split(rank[numbers], np.cumsum([len(h) for h in hashes])[:-1])
        shared = (counts > 1).sum()  # the others come last and overlap with nothing
        label = tree_join([np.sort(p[p < shared]) for p in paths], np.array([len(h) for h in hashes]), percent)
        return [(nodes[i], nodes[k]) for i, k in enumerate(label.tolist()) if i != k]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, found = None, {}, []
        for batch in chain(batches, [None]):
            heads = list(zip(*(batch.column(k).to_pylist() for k in range(4)))) if batch is not None else [None]
            for r, head in enumerate(heads):
                if head is None or head[:3] != group:
                    found += links(members) if len(members) > 1 else []
                    group, members = head and head[:3], {}
                if head is not None:  # tasks list a set that both have twice
                    members.setdefault(head[3], batch.column(4)[r].values.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], ["src", "dst"])
            found = []

    members = sets.join(small_side(dealt), "node").select(*keys, "node", "shingles")
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "src long, dst long")


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                      percent: int = 90) -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link where their sets of word shingles share at least ``percent`` of their union. Texts with
    one set are one node, so copies cost nothing beyond their first. NULL and wordless texts have no shingle
    and no link. NULL ids are kept; a component with no other id has a NULL ``component_id``. Other columns
    are ignored. Shingles and sets are told apart by hashes of 64 bits.
    """
    scratch_dir(docs.sparkSession)

    @F.pandas_udf("struct<n long, lead long, node long>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t or "", size) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "lead": [int((s & REST == 0).sum()) for s in sets],
                             "node": pd.array([_set_id(s) for s in sets], "Int64")})

    known = docs.select(F.col(id_col).alias("doc_id"), measured.asNondeterministic()(F.col(text_col)).alias("s"))
    known = known.select("doc_id", "s.*").checkpoint(eager=True)
    nodes = known.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n").alias("n"), F.first("lead").alias("lead"))
    texts = docs.select(F.col(text_col).cast("string"))
    groups = partner_groups(texts.mapInArrow(_offered(size, percent), "shingle long, node long"), nodes.drop("least"), percent)
    links = set_links(texts.mapInArrow(_whole(size), "node long, shingles array<long>"), groups, percent)
    ids = component_ids(nodes.select("node", "least"), links)
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return known.join(ids, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
