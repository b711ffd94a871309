"""Scoring bundle samples with a sequence model trained outside Spark (for example a network
exported to ONNX).

Spark ML models are scored by ``model.transform``. A model that reads the bundle's dense tensors (a
static multi-hot vector of width S and a month-by-token matrix T x D) is scored here with
``mapInPandas``: Arrow batches of samples reach each Python worker, the worker builds the dense
tensors for ``batch_size`` samples at a time from the bundle's sparse id and value lists, and calls
the model once per batch. The model is loaded once per task by the caller's ``load_model``, so
only the small loader function is shipped with the plan.

The output carries the two raw class scores ``res`` and, through ``model.decide``, the predicted
class, its score and the class-1 probability, like the Spark ML scorer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chronoseq.operators.model import decide

Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


def dense_tensors(static_ids, dynamic_ids, dynamic_values, *, static_width: int, dynamic_width: int,
                  months: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense float32 inputs of a batch: ``[B, S]`` multi-hot and ``[B, T, D]`` valued matrices.

    Id ``i`` fills column ``i - 1``; ids outside ``1..width`` are ignored. A repeated id in one month
    keeps its largest value. ``dynamic_values`` may be None, which means 1.0 for every id.
    """
    b = len(static_ids)
    s = np.zeros((b, static_width), dtype=np.float32)
    d = np.zeros((b, months, dynamic_width), dtype=np.float32)
    for r in range(b):
        ids = np.asarray(static_ids[r] if static_ids[r] is not None else [], dtype=np.int64)
        ids = ids[(ids >= 1) & (ids <= static_width)]
        s[r, ids - 1] = 1.0
        steps = dynamic_ids[r] if dynamic_ids[r] is not None else []
        for t, step_ids in enumerate(steps[:months]):
            if step_ids is None or len(step_ids) == 0:
                continue
            ids = np.asarray(step_ids, dtype=np.int64)
            vals = (np.ones(len(ids)) if dynamic_values is None or dynamic_values[r] is None
                    else np.asarray(dynamic_values[r][t], dtype=np.float64))
            ok = (ids >= 1) & (ids <= dynamic_width)
            ids, vals = ids[ok], vals[ok]
            # Written in ascending value order, so the last (largest) value of a repeated id stays.
            order = np.argsort(vals, kind="stable")
            d[r, t, ids[order] - 1] = vals[order]
    return s, d


def score_with_model(data: DataFrame, load_model: Callable[[], Predictor], *, static_width: int,
                     dynamic_width: int, months: int, batch_size: int = 64, keep: tuple = ("idx",),
                     static: str = "static_data", dynamic: str = "dynamic_data",
                     values: str | None = "dynamic_values") -> DataFrame:
    """Raw class scores of every sample from a caller-supplied model.

    ``load_model()`` runs once per task on the worker and returns ``predict(static, dynamic)``, which
    maps ``[B, S]`` and ``[B, T, D]`` float32 arrays to a ``[B, 2]`` array of raw class scores.
    """
    keep = list(keep)
    cols = keep + [static, dynamic] + ([values] if values else [])
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data.select(*keep).schema.fields)
    schema = f"{key_fields}, res array<double>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = load_model()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                s, d = dense_tensors(chunk[static].tolist(), chunk[dynamic].tolist(),
                                     chunk[values].tolist() if values else None,
                                     static_width=static_width, dynamic_width=dynamic_width, months=months)
                res = np.asarray(predict(s, d), dtype=np.float64).reshape(len(chunk), 2)
                out = chunk[keep].reset_index(drop=True)
                out["res"] = list(res)
                yield out

    return decide(data.select(*cols).mapInPandas(run, schema))
