"""Scoring of patient histories with a delivered recurrent network (LSTM) that has its own code vocabulary.

The weights come as a table of connections. What a month's codes add to the gates does not depend on the
network's state, so it is summed by Spark per subject and month; only the short recurrence over months runs in
Arrow batches, for many subjects at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoseq.operators.joins import small_side

#: Input, forget, candidate and output gate of a hidden unit.
GATES = "ifgo"


def score_recurrent(samples: DataFrame, active: DataFrame, weights: DataFrame, *, key: str, months: int,
                    step: str = "month", code: str = "code") -> DataFrame:
    """Add ``res``, the network's two raw class scores after the last month, to every sample.

    ``active`` has the codes (``key``, ``step``, ``code``) that are on in months 1 to ``months``; repeats count once
    and codes without weights do nothing. ``weights`` has ``source`` (a code, ``bias`` or a hidden unit ``h1``,
    ``h2``...), ``target`` (a gate such as ``i1``, or ``score0``, ``score1``) and ``weight``. Its part between hidden
    units is as small as the network and is sent to the workers.
    """
    inner = weights.where(F.col("source").rlike("^(bias|h[0-9]+)$"))
    connections = {(r.source, r.target): r.weight for r in inner.collect()}
    units = max((int(s[1:]) for s, _ in connections if s != "bias"), default=0)
    gates = [f"{g}{k + 1}" for g in GATES for k in range(units)]
    scores = ["score0", "score1"]
    table = lambda sources, targets: np.array([[connections.get((s, t), 0.0) for t in targets] for s in sources], float).reshape(len(sources), len(targets))
    hidden = [f"h{k + 1}" for k in range(units)]
    recur, bias, out, out_bias = table(hidden, gates), table(["bias"], gates), table(hidden, scores), table(["bias"], scores)

    of_gate = [F.coalesce(F.sum(F.when(F.col("target") == g, F.col("weight"))), F.lit(0.0)) for g in gates]
    by_code = weights.join(inner.select("source").distinct(), "source", "left_anti").groupBy(F.col("source").alias(code)).agg(
        F.array(*of_gate).alias("_w"))
    added = (active.where(F.col(step).between(1, months)).select(key, step, code).distinct().join(small_side(by_code), code)
             .groupBy(key, step).agg(F.array(*[F.sum(F.col("_w")[k]) for k in range(len(gates))]).alias("_w")))
    history = added.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(step).cast("int").alias("m"), F.col("_w").alias("w")))).alias("_h"))

    @F.pandas_udf("array<double>")
    def scored(at: pd.Series, inputs: pd.Series) -> pd.Series:
        x = np.zeros((len(at), months, len(gates)))
        for row, (steps, sums) in enumerate(zip(at, inputs)):
            if steps is not None and len(steps):
                x[row, np.asarray(steps) - 1] = np.stack(sums)
        h, c = np.zeros((len(at), units)), np.zeros((len(at), units))
        sigmoid = lambda v: 0.5 * (1 + np.tanh(v / 2))
        for month in range(months):
            i, f, g, o = np.split(x[:, month] + bias + h @ recur, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
        return pd.Series(list(h @ out + out_bias))

    return samples.join(history, key, "left").withColumn("res", scored("_h.m", "_h.w")).drop("_h")
