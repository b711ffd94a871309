"""Graded text quality by ordinal regression: one weight per hashed feature, shared by ordered thresholds.

The chance that a text's grade is at most ``k`` is ``sigmoid(threshold[k] - weights * features)``. So one
score orders all texts, and the thresholds turn it into an expected grade and the chance of reaching
any grade.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: Labelled texts that the model is fitted on, at most.
FIT_ROWS = 16_000
#: A feature counts if at least so many of those texts have it, and if their mean grade is so many
#: standard errors from that of all texts.
LEAST_TEXTS, LEAST_EFFECT = 3, 3.0
PUNCTUATION = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""


def features(text: str) -> np.ndarray:
    """Hashed features that a text has: its words, the marks around them, and shares of the whole text in steps."""
    raw = text.encode("utf-8", "surrogatepass").split()
    distinct = set(raw)
    names = {w.strip(PUNCTUATION).lower() for w in distinct}
    names |= {b"\0mark" + w[len(w.rstrip(PUNCTUATION)):] for w in distinct if w[-1] in PUNCTUATION}
    n = max(1, len(raw))
    names.add(b"\0distinct%d" % (8 * len(distinct) // n))
    names.add(b"\0upper%d" % (8 * sum(map(bytes.isupper, raw)) // n))
    names.add(b"\0words%d" % min(n.bit_length(), 8))
    return np.unique(np.fromiter((zlib.crc32(w) % BUCKETS for w in names), np.int32, len(names)))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, found: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in found], float)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Per text the chance of each grade from 1 on, or a better one."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(found: list[np.ndarray], grades: np.ndarray, *, steps: int = 300, rate: float = 0.05,
                penalty: float = 1e-4) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps with a ridge penalty.

    Grades are 0, 1, ... Without texts, or with one grade only, every text is expected to have the best one.
    """
    top = int(grades.max()) if len(grades) else 1
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(BUCKETS), np.full(max(top, 1), -10.0))
    at = np.concatenate(found)
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    texts = np.bincount(at, minlength=BUCKETS)
    mean = np.bincount(at, grades[owner], BUCKETS) / np.maximum(texts, 1)
    effect = np.abs(mean - grades.mean()) * np.sqrt(texts) / grades.std()
    kept = ((texts >= LEAST_TEXTS) & (effect >= LEAST_EFFECT))[at]
    names, at = np.unique(at[kept], return_inverse=True)
    owner = owner[kept]
    share = np.array([np.mean(grades >= k) for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log(1 / share - 1)
    # The first threshold and the logarithms of the gaps, so that thresholds stay in order.
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    x = np.concatenate([np.zeros(len(names)), start[:1], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        w, first, gaps = x[:len(names)], x[len(names)], x[len(names) + 1:]
        limits = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        scores = np.bincount(owner, w[at], len(grades))
        below = np.concatenate([np.zeros((len(grades), 1)), _sigmoid(limits - scores[:, None]), np.ones((len(grades), 1))], axis=1)
        high, low = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(high - low, 1e-9)
        slope = (1 - high - low) / len(grades)
        to_limits = np.zeros((len(grades), top + 2))
        to_limits[rows, grades + 1] -= high * (1 - high) / chance
        to_limits[rows, grades] += low * (1 - low) / chance
        by_limit = to_limits[:, 1:-1].sum(axis=0) / len(grades)
        after = np.cumsum(by_limit[::-1])[::-1]
        slopes = np.concatenate([np.bincount(at, slope[owner], len(names)) + penalty * w, after[:1], after[1:] * np.exp(gaps)])
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.99 * square + 0.01 * slopes ** 2
        x = x - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[names] = x[:len(names)]
    return OrdinalModel(weights, x[len(names)] + np.concatenate([[0], np.cumsum(np.exp(x[len(names) + 1:]))]))


def fit_grades(docs: DataFrame, labels: DataFrame, grade: Column, *, id_col: str = "doc_id", text_col: str = "text",
               fit_rows: int = FIT_ROWS, seed: int = 42) -> OrdinalModel:
    """Fit on at most ``fit_rows`` labelled documents, drawn by a hash of their id.

    ``grade`` is computed from ``labels``; rows where it or the id is NULL are left out. Where an id repeats,
    its smallest grade and text count. Only the drawn documents' hashed features reach the driver.
    """
    drawn = (labels.select(F.col(id_col).alias("_id"), grade.cast("int").alias("_grade")).dropna()
             .groupBy("_id").agg(F.min("_grade").alias("_grade")).orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(fit_rows))
    texts = (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
             .join(F.broadcast(drawn), "_id").groupBy("_id").agg(F.min("_text").alias("_text"), F.min("_grade").alias("_grade")))

    @F.pandas_udf("binary")
    def hashed(column: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in column], dtype=object)

    rows = sorted(texts.select("_id", "_grade", hashed("_text").alias("found")).collect())
    return fit_ordinal([np.frombuffer(r.found, np.int32) for r in rows], np.array([r._grade for r in rows], int))


def grade_text(text: Column, model: OrdinalModel) -> Column:
    """Struct of expected_grade and best_grade_chance for each whole text; NULL counts as empty."""
    used = np.flatnonzero(model.weights)
    values, limits = model.weights[used], model.thresholds

    def grades(texts: pd.Series) -> pd.DataFrame:
        weights = np.zeros(BUCKETS)
        weights[used] = values
        known = OrdinalModel(weights, limits)
        chances = known.at_least(known.score([features(t or "") for t in texts]))
        return pd.DataFrame({"expected_grade": chances.sum(axis=1), "best_grade_chance": chances[:, -1]})

    return F.pandas_udf(grades, "expected_grade double, best_grade_chance double").asNondeterministic()(text)
