"""Nearest vectors: recall against brute force, exact scores, equal and unusable vectors."""

import os
import subprocess
import sys

import numpy as np

from kiln.llm import neighbours


def brute_force(rows, k=5):
    rows = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _ in rows])
    unit = np.array([v / np.linalg.norm(v) for _, v in rows])
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        near = unit @ unit[i]
        order = [j for j in np.lexsort((ids, -near.round(12))) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), near[j]) for j in order]
    return out


def check(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want = brute_force(rows)
    got = {}
    for r in neighbours.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(want)
    assert all([len(v) for v in got.values()] == [len(want[q]) for q in got] for _ in [0])
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert found >= 0.9 * sum(map(len, want.values()))
    return got, want


def test_recall_on_given_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    check(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_equal_and_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(200)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(200, 400)]
    rows += [(400, None), (450, [0.0] * 4), (500, [1.0, None, 1.0, 1.0]), (550, [float("nan")] * 4), (600, [float("inf"), 1.0, 1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got, want = check(spark, str(tmp_path))
    assert [i for i, _ in got[200]] == [201, 202, 203, 204, 205] and [i for i, _ in got[350]] == [200, 201, 202, 203, 204]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, empty.select("vec_id")).count() == 0


def test_each_length_is_searched_by_itself(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4 if i < 300 else 3).tolist()) for i in range(400)] + [(400, [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, df.select("vec_id")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(range(400)) and all(len(v) == 5 for v in got.values())
    assert all((i < 300) == (q < 300) for q, found in got.items() for i in found)
    want = brute_force(rows[:300]) | brute_force(rows[300:400])
    assert sum(len(got[q] & {i for i, _ in want[q]}) for q in want) >= 0.9 * 5 * len(want)


def test_many_equal_scores_go_to_the_smallest_ids(spark):
    signs = np.array(list(np.ndindex(*[2] * 9))) * 2.0 - 1
    signs *= np.random.default_rng(2).choice([0.5, 1.0, 3.0, 4.0], (len(signs), 1))
    ids = np.random.default_rng(3).permutation(len(signs)).tolist()
    df = spark.createDataFrame(list(zip(ids, signs.tolist(), strict=True)), "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df.repartition(8), df.select("vec_id")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = np.sign(signs)
    for i, own in zip(ids, unit, strict=True):  # nine others differ in one sign
        assert got[i] == sorted(j for j, other in zip(ids, unit, strict=True) if own @ other == 7)[:5]


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(120)]
    df = spark.createDataFrame(rows + rows[:60] * 3 + [rows[50]] * 40, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, df.filter("vec_id % 50 = 0").select("vec_id")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in near] for q, near in brute_force(rows).items()}


WITHOUT_PACKAGE = """
import os, sys
sys.path.insert(0, sys.argv[1])  # this process only; its workers don't get the path
from pyspark.sql import functions as F
from kiln.llm.neighbours import nearest
from kiln.session import build_session
spark = build_session("local[2]", 2)
def find(_):
    import importlib.util
    return [importlib.util.find_spec("kiln") is None]
assert all(spark.sparkContext.parallelize([0], 1).mapPartitions(find).collect()), "workers see the package"
df = spark.range(3000).selectExpr("id vec_id", "array(sin(id), cos(id * 3), sin(id * 7)) embedding")
assert nearest(df, df.filter("vec_id % 1000 = 0").select("vec_id")).count() == 15
"""


def test_workers_need_no_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, root], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300)
    assert ran.returncode == 0, ran.stderr[-2000:]
