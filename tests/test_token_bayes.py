"""The token classifier against a plain count."""

import re
from collections import Counter
from math import log

import numpy as np
import pytest

from kiln.operators.token_bayes import fit_token_bayes


def plain(train, texts):
    """Class scores by counting in one place."""
    classes = sorted({y for _, _, y in train if y is not None})
    counts = {c: Counter(t for _, tokens, y in train if y == c for t in tokens or []) for c in classes}
    size = len(set().union(*counts.values()))
    priors = Counter(y for _, _, y in train if y is not None)
    out = {}
    for key, tokens, _ in texts:
        known = [t for t in tokens or [] if any(t in counts[c] for c in classes)]
        scores = [log(priors[c] / priors.total()) + sum(log((counts[c][t] + 1) / (counts[c].total() + size)) for t in known) for c in classes]
        out[key] = classes[int(np.argmax(scores))]
    return out


def test_equals_a_plain_count(spark, tmp_path):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(300)])
    odd = [(1000, None, 1), (1001, [], 0), (1002, ["unheard"], 2), (1003, ["w1"], None)]
    rows = [(i, words[rng.zipf(1.3, int(rng.integers(1, 9))) % 300 - (i % 3)].tolist(), i % 3) for i in range(600)] + odd
    df = spark.createDataFrame(rows, "id long, tokens array<string>, y int")
    model = fit_token_bayes(df.filter("id % 2 = 0"), "tokens", "y", str(tmp_path / "model"))
    got = {r.id: r.predicted for r in model.predict(df, "id", "tokens").collect()}
    assert got == plain([r for r in rows if r[0] % 2 == 0], rows)


def test_more_tokens_than_a_million(spark, tmp_path):
    """Every token has weights of its own: each text is found by the one token that only its class has."""
    texts = spark.range(1_100_000).selectExpr("id", "array(concat('t', id), 'all') tokens", "id % 2 y")
    model = fit_token_bayes(texts, "tokens", "y", str(tmp_path / "model"))
    assert model.weights.count() == 1_100_001
    assert model.predict(texts, "id", "tokens").filter("predicted <> y").count() == 0


def test_no_labels(spark, tmp_path):
    with pytest.raises(ValueError):
        fit_token_bayes(spark.createDataFrame([], "tokens array<string>, y int"), "tokens", "y", str(tmp_path))


def test_tokens_are_counted_within_rows(spark, tmp_path):
    """Scoring keeps no table of all texts and tokens in a task's memory."""
    texts = spark.createDataFrame([(1, ["a", "b", "a"], 0), (2, ["b"], 1)], "id long, tokens array<string>, y int")
    scored = fit_token_bayes(texts, "tokens", "y", str(tmp_path / "model")).predict(texts, "id", "tokens")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Aggregate\(keys=\[_key#\d+L?\]", plan)
    assert not re.search(r"Aggregate\(keys=\[_key#\d+L?, token#\d+\]", plan)
