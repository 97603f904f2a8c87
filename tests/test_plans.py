"""Global ranks, exact splits, permutations, batches and draws, checked against plain Python."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.functions.random import seeded_bits
from kiln.plans.ranking import rank_by_hash, rank_by_order
from kiln.plans.splits import (
    assign_batches,
    epoch_shuffle,
    random_split,
    stratified_split,
    stratum_quotas,
    tail_holdout,
    holdout_size,
)


@pytest.fixture(scope="module")
def rows(spark):
    # 1,000 keyed rows in uneven groups, one group NULL, one group a single row
    data = [(i, None if i % 97 == 0 else ("hot" if i % 3 else f"g{i % 5}"), float(i % 13)) for i in range(1000)]
    data.append((5000, "lonely", 1.0))
    return spark.createDataFrame(data, "id long, grp string, x double").repartition(7)


def test_rank_by_hash_is_dense_and_follows_the_hash(spark, rows):
    ranked = rank_by_hash(rows.withColumn("b", seeded_bits(3, "t", "id")), seeded_bits(3, "t", "id"), ["id"], ["grp"], buckets=16)
    got = ranked.select("grp", "id", "b", "rank").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["grp"], []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: (r["b"], r["id"]))
        assert [r["rank"] for r in members] == list(range(len(members)))


def test_rank_by_order_matches_a_sort(spark, rows):
    ranked = rank_by_order(rows.select("id", "grp", "x"), [F.col("x").desc(), "id"], ["grp"], buckets=5)
    got = ranked.collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["grp"], []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: (-r["x"], r["id"]))
        assert [r["rank"] for r in members] == list(range(len(members)))


def test_rank_by_order_keeps_every_row_under_equal_keys(spark):
    df = spark.range(300).select(F.lit(1).alias("k"), "id")
    ranks = sorted(r[0] for r in rank_by_order(df, ["k"], buckets=4).select("rank").collect())
    assert ranks == list(range(300))


def plain_quotas(counts, n_train):
    """Train rows of each stratum by largest remainder, ties to the smaller stratum, None last."""
    n = sum(counts.values())
    quotas = {s: c * n_train // n for s, c in counts.items()}
    fields = lambda s: [(v is None, v) for v in (s if isinstance(s, tuple) else (s,))]
    for s in sorted(counts, key=lambda s: (-(counts[s] * n_train % n), fields(s)))[: n_train - sum(quotas.values())]:
        quotas[s] += 1
    return quotas


def test_quotas_use_largest_remainder(spark):
    def quotas(counts, test_fraction):
        df = spark.createDataFrame(list(counts.items()), "grp string, rows long")
        return {r.grp: r.quota for r in stratum_quotas(df, ["grp"], test_fraction).collect()}

    assert quotas({"a": 5, "b": 3, "c": 2}, 0.3) == {"a": 4, "b": 2, "c": 1}
    assert quotas({None: 3, "x": 3}, 0.5) == {None: 1, "x": 2}
    assert quotas({"a": 2**61, "b": 2**61 + 1}, 0.0) == {"a": 2**61, "b": 2**61 + 1}
    assert quotas({}, 0.3) == {}


def test_many_strata_of_two_columns(spark):
    counts = {(a if a % 101 else None, b): 1 + (a * b) % 5 for a in range(20000) for b in range(5)}
    counts = {s: c + (s[0] is None) for s, c in counts.items()}
    rows = spark.createDataFrame([(*s, c) for s, c in counts.items()], "a int, b int, rows long")
    df = rows.select("a", "b", F.explode(F.sequence(F.lit(1), "rows")).alias("i")).withColumn("id", F.xxhash64("a", "b", "i"))
    split = stratified_split(df, ["id"], ["b", "a"], 0.3, seed=5)
    n = sum(counts.values())
    expected = plain_quotas({(b, a): c for (a, b), c in counts.items()}, n - math.ceil(0.3 * n))
    found = split.groupBy("a", "b").agg(F.count_if(F.col("split") == "train").alias("train"), F.count("*").alias("rows")).collect()
    assert {(r.b, r.a): r.train for r in found} == expected
    assert sum(r.rows for r in found) == n


def test_test_size_is_the_ceiling():
    assert holdout_size(1440, 0.2) == 288
    assert holdout_size(10, 0.25) == 3
    assert holdout_size(0, 0.3) == 0


def test_stratified_split_sizes_are_exact(spark, rows):
    out = stratified_split(rows, ["id"], "grp", 0.3, seed=11).select("id", "grp", "split").collect()
    n = len(out)
    assert n == 1001
    assert sum(r["split"] == "test" for r in out) == holdout_size(n, 0.3)
    counts = Counter(r["grp"] for r in out)
    quotas = plain_quotas(counts, n - holdout_size(n, 0.3))
    train = Counter(r["grp"] for r in out if r["split"] == "train")
    assert all(train[g] == quotas[g] for g in counts)


def test_stratified_split_ignores_partitioning(spark, rows):
    a = {r["id"]: r["split"] for r in stratified_split(rows, ["id"], "grp", 0.3, seed=11).collect()}
    b = {r["id"]: r["split"] for r in stratified_split(rows.repartition(3), ["id"], "grp", 0.3, seed=11).collect()}
    assert a == b


def test_random_split_sizes(spark, rows):
    out = random_split(rows, ["id"], [("train", 0.0), ("val", 0.15), ("test", 0.2)], seed=5).collect()
    c = Counter(r["part"] for r in out)
    assert c["val"] == math.ceil(0.15 * 1001) and c["test"] == math.ceil(0.2 * 1001)
    assert c["train"] == 1001 - c["val"] - c["test"]


def test_tail_holdout_takes_the_last_rows(spark, rows):
    out = tail_holdout(rows, ["id"], 0.2).select("id", "part").collect()
    ids = sorted(r["id"] for r in out)
    tail = sorted(r["id"] for r in out if r["part"] == "val")
    assert tail == ids[len(ids) - int(0.2 * len(ids)) :]


def test_epoch_shuffle_gives_a_permutation_per_epoch(spark, rows):
    out = epoch_shuffle(rows, ["id"], 3, seed=1).collect()
    for e in range(3):
        pos = sorted(r["position"] for r in out if r["epoch"] == e)
        assert pos == list(range(1001))
    first = {r["id"]: r["position"] for r in out if r["epoch"] == 0}
    second = {r["id"]: r["position"] for r in out if r["epoch"] == 1}
    assert first != second


def test_assign_batches_drop_last(spark):
    ranked = spark.range(10).withColumnRenamed("id", "r")
    kept = assign_batches(ranked, "r", 4, drop_last=True).collect()
    assert sorted((r["r"], r["batch_id"], r["slot"]) for r in kept) == [(i, i // 4, i % 4) for i in range(8)]
    assert assign_batches(ranked, "r", 4, drop_last=False).count() == 10
