"""Scoring with a caller-supplied model: dense tensors built per batch, checked against brute force."""

import numpy as np
import pytest

from chronoseq.operators.scoring import dense_tensors, score_with_model

S, D, T = 4, 5, 3


def linear_loader():
    # A made-up linear model: fixed weights on the static vector and on every matrix cell.
    ws = np.arange(1, S + 1, dtype=np.float32) / 10
    wd = (np.arange(T * D, dtype=np.float32).reshape(T, D) - 7) / 20

    def load():
        def predict(s, d):
            m = s @ ws + (d * wd).sum(axis=(1, 2))
            return np.stack([-m / 2, m / 2], axis=1)
        return predict
    return load, ws, wd


def brute_margin(static_ids, dyn_ids, dyn_vals, ws, wd):
    m = sum(float(ws[i - 1]) for i in set(static_ids or []) if 1 <= i <= S)
    for t, (ids, vals) in enumerate(zip(dyn_ids or [], dyn_vals or [])):
        if t >= T:
            break
        cell = {}
        for i, v in zip(ids or [], vals or []):
            if 1 <= i <= D:
                cell[i] = max(cell.get(i, v), v)
        m += sum(float(wd[t, i - 1]) * v for i, v in cell.items())
    return m


ROWS = [
    (1, [1, 3], [[2, 2], [], [5]], [[0.5, 2.0], [], [1.0]]),   # repeated id: the larger value stays
    (2, [], [[], [], []], [[], [], []]),                        # nothing at all
    (3, [4, 9], [[1, 6], [3], [4, 4, 4]], [[1.0, 1.0], [-2.0], [-1.0, -3.0, -0.5]]),  # ids beyond the widths
    (4, None, [[5], [1], [2], [3]], [[1.0], [1.0], [1.0], [9.0]]),  # NULL statics, a fourth month ignored
    (5, [2], [[1], [1], [1]], [[-1.0], [0.0], [3.0]]),
]


def test_dense_tensors_keep_the_largest_repeated_value():
    s, d = dense_tensors([[1, 3]], [[[2, 2], [], [5]]], [[[0.5, 2.0], [], [1.0]]],
                         static_width=S, dynamic_width=D, months=T)
    assert s.tolist() == [[1.0, 0.0, 1.0, 0.0]]
    assert d[0, 0, 1] == 2.0 and d[0, 2, 4] == 1.0 and d.sum() == 3.0


@pytest.mark.parametrize("batch_size", [1, 2, 64])
def test_scores_match_brute_force_across_batches(spark, batch_size):
    load, ws, wd = linear_loader()
    df = spark.createDataFrame(ROWS, "idx long, static_data array<int>, dynamic_data array<array<int>>, "
                                     "dynamic_values array<array<double>>").repartition(2)
    got = {r.idx: r for r in score_with_model(df, load, static_width=S, dynamic_width=D, months=T,
                                               batch_size=batch_size).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for idx, st, di, dv in ROWS:
        m = brute_margin(st, di, dv, ws, wd)
        assert got[idx].res == pytest.approx([-m / 2, m / 2], abs=1e-5)
        assert got[idx].prediction == (1 if m > 0 else 0)
        assert got[idx].probability == pytest.approx(1 / (1 + np.exp(-m)), abs=1e-5)


def test_recurrent_scores_equal_a_step_by_step_network(spark):
    from chronoseq.operators.recurrent import score_recurrent

    rng, sigmoid = np.random.default_rng(3), lambda v: 1 / (1 + np.exp(-v))
    gates = [f"{g}{k}" for g in "ifgo" for k in (1, 2)]
    weight = {(s, t): rng.normal() for s in ("A", "B", "C", "bias", "h1", "h2") for t in gates if rng.random() < 0.8}
    weight |= {(s, t): rng.normal() for s in ("bias", "h1", "h2") for t in ("score0", "score1")}
    active = [("s1", 1, "A"), ("s1", 1, "A"), ("s1", 3, "B"), ("s1", 3, "C"), ("s1", 9, "A"), ("s2", 2, "none"), ("s3", 0, "B")]
    samples = spark.createDataFrame([("s1", 1), ("s2", 2), ("s3", 3), ("s4", 4)], "subject string, idx int")
    got = score_recurrent(samples, spark.createDataFrame(active, "subject string, month int, code string"),
                          spark.createDataFrame([(*k, w) for k, w in weight.items()], "source string, target string, weight double"),
                          key="subject", months=4)
    for row in got.collect():
        h, c = np.zeros(2), np.zeros(2)
        total = lambda t, on: sum(weight.get((s, t), 0) for s in {*on, "bias"}) + sum(weight.get((f"h{k + 1}", t), 0) * h[k] for k in (0, 1))
        for month in range(1, 5):
            on = {x for s, m, x in active if s == row.subject and m == month}
            z = {g: np.array([total(f"{g}{k}", on) for k in (1, 2)]) for g in "ifgo"}
            c = sigmoid(z["f"]) * c + sigmoid(z["i"]) * np.tanh(z["g"])
            h = sigmoid(z["o"]) * np.tanh(c)
        assert np.allclose(row.res, [total("score0", ()), total("score1", ())], atol=1e-12)
