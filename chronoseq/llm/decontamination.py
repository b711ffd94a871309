"""Finds benchmark items inside documents: BM25 retrieval by block-max WAND, then an overlap check.

The index holds the test items, cut into entries of at most 64 words, with word pairs as terms, as
single words occur in almost every passage. Scores are BM25 divided by the score of the entry
itself, so 1 means that a passage holds every term and one threshold suits short and long items.
Documents are read in overlapping passages, each twice as long as an entry, so every entry lies
whole in one passage. An item found this way counts if the document holds both its question and its
answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoseq.session import new_output_dir

WORD = re.compile(r"\w+")
ENTRY_WORDS = 64
K1, B = 1.2, 0.75
#: Share of an entry's own score that a passage must reach.
THRESHOLD = 0.6
SHINGLE, OVERLAP = 5, 0.8
#: Postings per block; each block knows its largest impact.
BLOCK = 64
#: Characters of items that one index holds. More items are searched by more indexes.
INDEX_CHARS = 4_000_000
HITS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def entries_of(text: str) -> list[Counter]:
    """Word pairs of each entry of an item, with their counts."""
    words = words_of(text)
    size = -(-len(words) // max(1, -(-len(words) // ENTRY_WORDS))) or 1
    parts = [words[i:i + size] for i in range(0, len(words), size)]
    return [Counter(zip(p, p[1:])) for p in parts if len(p) > 1]


def question_and_answer(text: str) -> tuple[str, str]:
    """The answer follows the last question mark that has words after it, else it is the last sentence."""
    last = next((i for i in range(len(text) - 1, -1, -1) if WORD.match(text[i])), 0)
    for marks in ("?", ".!:;\n"):
        at = max(text.rfind(m, 0, last) for m in marks) + 1
        if WORD.search(text, 0, at):
            return text[:at], text[at:]
    return text, text


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class BlockMaxIndex:
    """An inverted index with impacts, searched by block-max WAND for all entries above a threshold."""

    def __init__(self, entries: list[Counter], frequency: dict, total: int, average: float):
        lists: dict[tuple, list] = defaultdict(list)
        for k, terms in enumerate(entries):
            length = sum(terms.values())
            impact = {t: math.log(1 + (total - frequency[t] + 0.5) / (frequency[t] + 0.5))
                      * n * (K1 + 1) / (n + K1 * (1 - B + B * length / average)) for t, n in terms.items()}
            whole = sum(impact.values())
            for t, x in impact.items():
                lists[t].append((k, x / whole))
        self.postings = {t: ([k for k, _ in p], [x for _, x in p]) for t, p in lists.items()}
        self.most = {t: max(p[1]) for t, p in self.postings.items()}
        self.blocks = {t: [max(p[1][i:i + BLOCK]) for i in range(0, len(p[1]), BLOCK)] for t, p in self.postings.items()}

    def search(self, terms, threshold: float) -> list[tuple[int, float]]:
        """Entries whose impacts over distinct ``terms`` reach the threshold, with their scores."""
        if sum(map(self.most.__getitem__, terms)) < threshold:
            return []
        out = []
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # entry, position, term

        def seek(cursor: list, entry: int) -> None:
            at = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(at, entry, cursor[1])
            cursor[0] = at[cursor[1]] if cursor[1] < len(at) else math.inf

        while True:
            cursors = sorted((c for c in cursors if c[0] != math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for i, c in enumerate(cursors):
                bound += self.most[c[2]]
                if bound >= threshold - 1e-9:
                    pivot = i
                    break
            if pivot < 0:
                return out
            entry = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == entry:
                pivot += 1
            ahead = cursors[:pivot + 1]
            bound, beyond = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
            for c in ahead:
                at = self.postings[c[2]][0]
                i = bisect_left(at, entry, c[1])
                if i < len(at):
                    bound += self.blocks[c[2]][i // BLOCK]
                    last = min(len(at), (i // BLOCK + 1) * BLOCK) - 1
                    beyond = min(beyond, at[last] + 1)
            if bound < threshold - 1e-9:  # no entry before the nearest end of a block can reach it
                for c in ahead:
                    seek(c, beyond)
                continue
            score = 0.0
            for c in ahead:
                seek(c, entry)
                if c[0] == entry:
                    score += self.postings[c[2]][1][c[1]]
                    seek(c, entry + 1)
            if score >= threshold - 1e-9:
                out.append((entry, score))


class ItemFinder:
    """Finds the items of one index in whole documents."""

    def __init__(self, items: list[tuple[int | None, str]], frequency: dict, total: int, average: float):
        self.items = [(key, *(shingles(words_of(part)) for part in question_and_answer(text))) for key, text in items]
        parts = [(i, e) for i, (_, text) in enumerate(items) for e in entries_of(text)]
        self.item_of = [i for i, _ in parts]
        self.index = BlockMaxIndex([e for _, e in parts], frequency, total, average)

    def find(self, text: str, threshold: float, overlap: float) -> list[tuple]:
        words = words_of(text)
        pairs, known = list(zip(words, words[1:])), self.index.most
        places = [i for i, p in enumerate(pairs) if p in known]
        best: dict[int, float] = {}
        for begin in range(0, max(1, len(words) - ENTRY_WORDS), ENTRY_WORDS):
            a, b = bisect_left(places, begin), bisect_left(places, begin + 2 * ENTRY_WORDS - 1)
            if a < b:
                for entry, score in self.index.search({pairs[i] for i in places[a:b]}, threshold):
                    item = self.item_of[entry]
                    best[item] = max(best.get(item, 0.0), score)
        if not best:
            return []
        held, out = shingles(words), []
        for item, score in sorted(best.items()):
            key, question, answer = self.items[item]
            # A part shorter than a shingle is looked for as a run of words.
            shares = [sum(s in held if len(s) == SHINGLE else self._runs(s, words) for s in part) / len(part)
                      for part in (question, answer)]
            if min(shares) >= overlap:
                out.append((key, score, *shares))
        return out

    @staticmethod
    def _runs(run: tuple, words: list[str]) -> bool:
        return any(tuple(words[i:i + len(run)]) == run for i, w in enumerate(words) if w == run[0])


def item_searches(text: Column, items: DataFrame, *, id_col: str = "item_id", text_col: str = "text", threshold: float = THRESHOLD,
                  overlap: float = OVERLAP, index_chars: int = INDEX_CHARS) -> Iterator[Column]:
    """The benchmark items that each whole text holds, one index of items after another: item_id, score and the
    two overlaps.

    Term statistics cover all items. Items are dealt into indexes of about ``index_chars`` characters. An index is
    built on the driver and sent out when its search is asked for, so finish the pass over the texts before asking for
    the next: then memory does not grow with the benchmark. A NULL text has no hits; items without two words are
    ignored; repeated items are each reported.
    """
    items = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    lots = max(1, math.ceil((items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) / index_chars))
    items = items.withColumn("lot", F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)).cast("int"))

    def pairs(batches):
        for rows in batches:
            found = [(lot, *pair, sum(e.values())) for lot, t in zip(rows.lot, rows.text) for e in entries_of(t) for pair in e]
            yield pd.DataFrame(found, columns=["lot", "a", "b", "length"])

    def lengths(batches):
        for rows in batches:
            yield pd.DataFrame({"length": [sum(e.values()) for t in rows.text for e in entries_of(t)]}, dtype="int64")

    total, average = items.select("text").mapInPandas(lengths, "length long").agg(F.count("length"), F.avg("length")).first()
    terms = (items.select("lot", "text").mapInPandas(pairs, "lot int, a string, b string, length long")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.collect_set("lot").alias("lots")))
    for lot in range(lots if total else 0):
        frequency = {(r.a, r.b): r.n for r in terms.where(F.array_contains("lots", lot)).select("a", "b", "n").collect()}
        rows = items.where(F.col("lot") == lot).orderBy("item_id", "text").collect()
        finder = ItemFinder([(r.item_id, r.text) for r in rows], frequency, total, average)
        yield _finder_udf(finder, threshold, overlap)(text)


def _finder_udf(finder: ItemFinder, threshold: float, overlap: float):
    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, h)) for h in finder.find(t or "", threshold, overlap)] for t in texts],
                         dtype=object)

    return F.pandas_udf(find, HITS).asNondeterministic()


def contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row per document and benchmark item that it holds; other columns are ignored.

    Each index is one pass over the documents, whose hits are stored in the shared folder."""
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "benchmark-hits")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    none = texts.select("doc_id", F.explode(F.array().cast(HITS)).alias("hit")).select("doc_id", "hit.*").where("false")
    none.write.parquet(folder)
    for hits in item_searches(F.col("text"), items, index_chars=index_chars):
        texts.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*").write.mode("append").parquet(folder)
    return spark.read.schema(none.schema).parquet(folder)


def without_items(docs: DataFrame, items: DataFrame, *, text_col: str = "text", index_chars: int = INDEX_CHARS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each index is one pass over the documents that the passes before it left; these are stored in between."""
    kept = None
    for hits in item_searches(F.col(text_col), items, index_chars=index_chars):
        if kept is not None:
            folder = new_output_dir(docs.sparkSession, "documents-without-items")
            kept.write.parquet(folder)
            docs = docs.sparkSession.read.parquet(folder)
        kept = docs.where(F.size(hits) == 0)
    return docs if kept is None else kept
