"""Correlations of many columns with missing values against a plain computation."""

import numpy as np
import pandas as pd
import pytest

from kiln.operators.correlation import correlations


def test_many_columns(spark):
    rng = np.random.default_rng(8)
    table = rng.normal(size=(400, 500)) @ np.diag(10.0 ** rng.integers(-3, 6, 500)) + rng.integers(-1000, 1000, 500)
    table[:, 1] = table[:, 0] * -2 + 5
    table[:, 2] = 0.1
    table[rng.random(table.shape) < 0.1] = np.nan
    names = [f"c{i}" for i in range(500)]
    frame = pd.DataFrame(table, columns=names).assign(part=["a", "b"] * 200)
    got = correlations(spark.createDataFrame(frame).repartition(5), names, "part").toPandas()
    assert len(got) == 2 * 500 * 500
    for part, own in got.groupby("part"):
        want = frame[frame.part == part][names].corr()
        want.iloc[2, :] = want.iloc[:, 2] = np.nan
        found = own.pivot(index="col_a", columns="col_b", values="corr").loc[names, names]
        assert np.allclose(found.to_numpy(float), want.to_numpy(), atol=1e-8, equal_nan=True)


def test_odd_rows(spark):
    rows = [("a", 1, None), ("a", 2, 3.0), ("b", 1, 1.0), ("b", 2, 2.0), ("b", 3, float("nan")), (None, 1, 2.0), (None, 2, 1.0)]
    df = spark.createDataFrame(rows, "part string, x int, y double")
    got = {(r.part, r.col_a, r.col_b): r["corr"] for r in correlations(df, ["x", "y"], "part").collect()}
    assert len(got) == 12 and got["a", "x", "y"] is None and got["a", "y", "y"] is None
    assert got["b", "x", "y"] == got["b", "y", "x"] == pytest.approx(1) and got[None, "x", "y"] == pytest.approx(-1)
    assert correlations(df.limit(0), ["x", "y"], "part").count() == 0
