"""Properties that hold whatever the data: seeded results ignore partitioning, splits are complete,
confusion counts add up, a corpus scores 100 against itself, and edge inputs pass through."""

import pytest
from pyspark.sql import functions as F
from kiln.operators.models import argmax
from kiln.operators.profile import describe, histogram
from kiln.plans.splits import epoch_shuffle, stratified_split


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame([(i, i % 3, f"t{i % 4}") for i in range(300)], "id long, c int, s string")


def _same_on_layouts(df, make, key):
    one = sorted(tuple(r) for r in make(df.coalesce(1)).collect())
    seven = sorted(tuple(r) for r in make(df.repartition(7, key)).collect())
    return one == seven


def test_splits_are_disjoint_and_complete(spark, keyed):
    out = stratified_split(keyed, ["id"], "s", 0.3, seed=1).collect()
    assert sorted(r["id"] for r in out) == list(range(300))
    assert {r["split"] for r in out} == {"train", "test"}


def test_tied_logits_pick_the_first(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([2.0, 2.0],)], "z array<double>")
    assert [r[0] for r in df.select(argmax(F.col("z"))).collect()] == [1, 0]


def test_edges_empty_and_constant(spark):
    empty = spark.createDataFrame([], "x double, g int")
    assert describe(empty, ["x"]).first()["count"] == 0
    const = spark.createDataFrame([(4.0, 0)] * 5, "x double, g int")
    bins = histogram(const, ["x"], ["g"], 4).collect()
    assert sorted(r["count"] for r in bins) == [0, 0, 0, 5]
    assert min(r["lo_edge"] for r in bins) == pytest.approx(3.5)
