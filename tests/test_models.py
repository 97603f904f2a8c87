"""Applying supplied models: greedy generation and batch prediction, against plain Python."""

import numpy as np
import pytest

from kiln.operators.models import batch_predict, greedy_generate


def _echo_then_stop_scores():
    # next token = source token at the same position, then the end marker (id 2), as a score matrix
    def make():
        def model(sources, prefixes):
            scores = np.zeros((len(sources), 10))
            for r, (s, p) in enumerate(zip(sources, prefixes)):
                t = len(p) - 1
                scores[r, int(s[t]) if t < len(s) else 2] = 1.0
            return scores

        return model

    return make


def _echo_then_stop_ids():
    def make():
        def model(sources, prefixes):
            return np.array([int(s[len(p) - 1]) if len(p) - 1 < len(s) else 2 for s, p in zip(sources, prefixes)])

        return model

    return make


@pytest.mark.parametrize("factory", [_echo_then_stop_scores(), _echo_then_stop_ids()])
def test_greedy_generate(spark, factory):
    rows = [(i, [3 + (i + j) % 6 for j in range(i % 5)]) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, src array<long>")
    got = {r["k"]: r["generated"] for r in greedy_generate(df, ["k"], "src", factory, 1, 2, max_steps=70, chunk_rows=64).collect()}
    assert got == {k: [1, *src, 2] for k, src in rows}


def test_generation_stops_at_max_steps(spark):
    def make():
        return lambda sources, prefixes: np.full(len(sources), 5)

    df = spark.createDataFrame([(1, [4, 4])], "k long, src array<long>")
    assert greedy_generate(df, ["k"], "src", make, 1, 2, max_steps=3).first()["generated"] == [1, 5, 5, 5]


def test_batch_predict_matches_numpy(spark):
    rng = np.random.default_rng(3)
    w = rng.normal(size=(4, 3))
    x = rng.normal(size=(500, 4))

    def make():
        return lambda m: m @ w

    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(500)], "k long, f array<double>").repartition(5)
    got = {r["k"]: r["logits"] for r in batch_predict(df, "f", make, ["k"], 4).collect()}
    assert len(got) == 500
    assert np.allclose(np.array([got[i] for i in range(500)]), x @ w)
