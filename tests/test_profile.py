"""Profiling aggregates compared with NumPy on rows that include NULL and NaN."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.profile import (
    approx_quantile_profile,
    bincount,
    category_levels,
    describe,
    exact_quantiles,
    group_nonnull_counts,
    histogram,
    null_counts,
)

NAN = float("nan")


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    data = []
    for i in range(400):
        a = float(rng.exponential(3.0)) if i % 17 else None
        b = NAN if i % 23 == 0 else float(rng.normal())
        data.append((i, a, b, int(i % 7), "x" if i % 2 else None, 5.0))
    return spark.createDataFrame(data, "id long, a double, b double, c int, s string, k double")


def _present(values):
    return np.array([v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))], dtype=float)


def test_describe_matches_numpy(spark, table):
    rows = {r["column"]: r for r in describe(table, ["a", "b", "c", "k"]).collect()}
    pdf = table.toPandas()
    for col in ["a", "b", "c", "k"]:
        v = _present(pdf[col].tolist())
        r = rows[col]
        assert r["count"] == len(v)
        assert r["mean"] == pytest.approx(v.mean())
        assert r["std"] == pytest.approx(v.std(ddof=1), abs=1e-12)
        assert (r["min"], r["max"]) == (v.min(), v.max())
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])))


def test_null_counts_count_nan_as_missing(spark, table):
    got = {r["column"]: r["missing"] for r in null_counts(table, "t").collect()}
    pdf = table.toPandas()
    assert got["a"] == int(pdf["a"].isna().sum())
    assert got["b"] == sum(1 for i in range(400) if i % 23 == 0)
    assert got["s"] == 200 and got["id"] == 0


def test_group_nonnull_counts_drop_null_groups(spark, table):
    got = {(r["s"], r["column"]): r["nonnull"] for r in group_nonnull_counts(table, "s").collect()}
    assert set(k[0] for k in got) == {"x"}
    assert got[("x", "a")] == sum(1 for i in range(400) if i % 2 and i % 17)


def test_bincount_lists_zero_counts(spark):
    df = spark.createDataFrame([(0,), (3,), (3,), (None,)], "v int")
    assert sorted((r["value"], r["count"]) for r in bincount(df, "v").collect()) == [(0, 1), (1, 0), (2, 0), (3, 2)]


def test_bincount_rejects_negative_values(spark):
    with pytest.raises(Exception):
        bincount(spark.createDataFrame([(-1,)], "v int"), "v").collect()


def test_histogram_matches_numpy(spark, table):
    got = histogram(table, ["a", "k"], [], 10).collect()
    pdf = table.toPandas()
    for col in ["a", "k"]:
        v = _present(pdf[col].tolist())
        counts, edges = np.histogram(v, bins=10)
        mine = sorted((r["bin"], r["count"], r["lo_edge"]) for r in got if r["column"] == col)
        assert [m[1] for m in mine] == counts.tolist()
        assert [m[2] for m in mine] == pytest.approx(edges[:-1].tolist())


def test_category_levels_sorted(spark, table):
    got = [(r["level"], r["level_index"]) for r in category_levels(table, ["c"]).orderBy("level_index").collect()]
    assert got == [(str(i), i) for i in range(7)] or got == [(i, i) for i in range(7)]


def test_approx_quantiles_within_rank_error(spark):
    values = spark.range(20000).select(F.lit("g").alias("g"), F.lit("m").alias("m"), ((F.col("id") * 7919) % 20000).alias("v"))
    r = approx_quantile_profile(values, ["g"], "m", "v", rel_error=0.01).first()
    assert r["count"] == 20000 and r["min"] == 0 and r["max"] == 19999
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert abs(r[name] - q * 20000) <= 0.01 * 20000


def test_describe_with_a_sketch_stays_close(spark, table):
    exact = {r["column"]: r for r in describe(table, ["a", "b"]).collect()}
    approx = {r["column"]: r for r in describe(table, ["a", "b"], exact=False, rel_error=0.001).collect()}
    for col in ["a", "b"]:
        assert approx[col]["count"] == exact[col]["count"] and approx[col]["mean"] == pytest.approx(exact[col]["mean"])
        values = sorted(v for v in table.toPandas()[col].dropna().tolist())
        for name in ["q25", "q50", "q75"]:
            assert approx[col][name] in values
            spread = abs(values.index(approx[col][name]) - {"q25": 0.25, "q50": 0.5, "q75": 0.75}[name] * (len(values) - 1))
            assert spread <= 0.01 * len(values) + 1


def test_exact_quantiles_with_many_equal_values(spark):
    groups = {"flag": [0.0] * 700 + [1.0] * 300, "one": [5.0], "mixed": [float(i % 7) for i in range(50)], None: [2.0, 1.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    found = {(r.g, r._q): r._val for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.7, 1.0]).collect()}
    assert found == pytest.approx({(g, q): float(np.quantile(vs, q)) for g, vs in groups.items() for q in (0.0, 0.25, 0.7, 1.0)})
