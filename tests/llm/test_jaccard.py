"""The shingle join against all pairs by brute force, on texts made up here with odd ones among them."""

import random
import re

import numpy as np
import pytest

from chronoseq.llm import jaccard
from chronoseq.llm.jaccard import set_links, similar_documents, tree_join


def word_sets(text: str | None, size: int = 3) -> frozenset:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\v", " ").replace("\f", " ")
    words = [w for w in re.findall(r"[^\x20\x09-\x0D]+", words)]
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(rows: list[tuple], percent: int = 90) -> dict:
    sets = {i: word_sets(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(5), []
    passage = " ".join(f"p{k}" for k in range(60))
    for family in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 3, 12, 40, 120]))]
        for _ in range(rng.randint(1, 9)):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = f"n{rng.randrange(60)}"
            rows.append(" ".join(text) + (f" {passage}" if family % 5 == 0 else ""))
    rows += [None, "", " \n", "one", "One", "two words", "two  WORDS", "日本 語 x", "x" * 9000, passage, passage.upper(), "a a a a a a", "a a a"]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [jaccard.BLOCK, 300])
def test_components_equal_brute_force(spark, corpus, block, monkeypatch):
    monkeypatch.setattr(set_links, "__kwdefaults__", {"block": block})
    docs = spark.createDataFrame([(i, t, 1, "taken") for i, t in corpus], "doc_id long, text string, node int, n string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == components(corpus)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "alone here now"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (8, 0, 8)], key=str)
    assert similar_documents(docs.where("false")).count() == 0


def test_shared_shingles_are_counted_over_batches(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(jaccard, "COMMON", 5)
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 40, (300, 2)) // [4, 1], axis=0)
    pairs = np.concatenate([pairs, pairs[::3], [[99, 1]]])
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    batches = [pa.RecordBatch.from_arrays([pa.array(p[:, 0]), pa.array(p[:, 1])], ["shingle", "node"]) for p in np.array_split(pairs, 40)]
    got = [tuple(r.values()) for b in jaccard._shared(iter(batches)) for r in b.to_pylist()]
    different = sorted(set(map(tuple, pairs.tolist())))
    count = {s: sum(x == s for x, _ in different) for s, _ in different}
    assert sorted(got) == sorted((node, min(count[s], 5), s) for s, node in different if count[s] > 1)


def test_tree_join_labels_what_is_connected():
    rng = np.random.default_rng(2)
    paths = [np.unique(rng.choice(30, 25)) for _ in range(60)] + [np.arange(30)]
    sizes = np.array([len(p) for p in paths])
    label = tree_join(paths, sizes, 80)
    links = [(a, b) for a in range(61) for b in range(61) if 180 * len(np.intersect1d(paths[a], paths[b])) >= 80 * (sizes[a] + sizes[b])]
    want = np.arange(61)
    for _ in range(61):
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert [len({(x, y) for x, y in zip(label, want)}), len(set(want))] == [len(set(label))] * 2
