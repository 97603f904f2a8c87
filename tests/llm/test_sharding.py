"""Shards: prefix-free names, sizes within the limit, splits only where needed."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.llm.sharding import shard


def check(rows, limit):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.n_bytes)
        assert (r.shard_bytes, r.shard_rows) != (None, None)
    for r in rows:
        assert r.shard_bytes == sum(shards[r.shard]) and r.shard_rows == len(shards[r.shard])
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
    for name in names:  # a bucket is split only if it was too large
        if name:
            parent = [x for n in names if n.startswith(name[:-1]) for x in shards[n]]
            assert sum(parent) > limit
    return shards


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_given_documents(spark, limit):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    rows = shard(docs, limit=limit).collect()
    text = {r.doc_id: len((r.text or "").encode()) for r in docs.collect()}
    assert {r.doc_id: r.n_bytes for r in rows} == text and len(rows) == docs.count()
    assert (len(check(rows, limit)) == 1) == (limit == 10**9)


def test_one_key_with_most_rows_and_empty_table(spark):
    rows = [("hot", "x" * 10)] * 500 + [(None, None), ("big", "y" * 5000), ("c", "")]
    df = spark.createDataFrame(rows, "doc_id string, text string").selectExpr("*", "1 AS shard", "2 AS bits")
    out = shard(df, limit=100).collect()
    assert len(out) == len(rows)
    check(out, 100)
    assert shard(df.limit(0)).count() == 0


def test_rows_keep_all_columns_in_their_shard(spark):
    rows = [("hot", f"text {i}", i, "own") for i in range(300)] + [(None, None, i, None) for i in range(300, 310)]
    df = spark.createDataFrame(rows, "doc_id string, text string, file int, Shard string")
    out = shard(df, limit=500)
    assert out.columns == ["doc_id", "text", "file", "Shard_", "n_bytes", "shard", "shard_bytes", "shard_rows"]
    found = out.collect()
    assert sorted((tuple(r)[:4] for r in found), key=lambda r: r[2]) == rows
    folders = {r.at.rsplit("/", 2)[1] for r in out.select(F.input_file_name().alias("at")).collect()}
    assert len(folders) == len(check(found, 500)) > 1


def test_no_python_in_the_plan(spark, tables):
    plan = shard(spark.read.parquet(f"{tables}/documents.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
