"""File round trips and the streaming merges, on rows written by the tests themselves."""

import datetime as dt
import os
import tempfile

import pytest
from kiln.streaming.comments import RAW_SCHEMA, run_upsert_stream
from kiln.streaming.train_log import LOG_SCHEMA, run_curve_stream


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="kiln-io-")


def _ts(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


@pytest.mark.parametrize("compact_every", [1, 8])
def test_upsert_stream_keeps_latest_scrape_and_resumes(spark, folder, compact_every):
    # made-up scraped comments: id 1 is scraped twice, id 2 has a bad label, id 3 has no text
    first = [(1, "v", "old text", 0, "1.0", _ts(0), _ts(1)), (2, "v", "x", 0, "n/a", _ts(0), _ts(1)), (3, "v", None, 0, "2", _ts(0), _ts(1))]
    second = [(1, "v", "new text", 3, " 2.0 ", _ts(0), _ts(5)), (4, None, "", 0, "0.0", None, _ts(6)), (4, None, "", 0, "0.0", None, _ts(6))]
    paths = [f"{folder}/landing/chunk=0", f"{folder}/landing/chunk=1"]
    spark.createDataFrame(first, RAW_SCHEMA).write.parquet(paths[0])
    roots = dict(table_root=f"{folder}/table", rejected_root=f"{folder}/rejected", checkpoint=f"{folder}/ckpt", compact_every=compact_every)
    mid = {r["comment_id"]: r["label"] for r in run_upsert_stream(spark, f"{folder}/landing/*", **roots).collect()}
    assert mid == {1: 1}
    spark.createDataFrame(second, RAW_SCHEMA).write.parquet(paths[1])
    final = run_upsert_stream(spark, f"{folder}/landing/*", **roots).collect()
    assert sorted((r["comment_id"], r["comment"], r["label"]) for r in final) == [(1, "new text", 2), (4, "", 0)]
    rejected = spark.read.parquet(f"{folder}/rejected").select("comment_id", "reason").collect()
    assert sorted(tuple(r) for r in rejected) == [(2, "bad_label"), (3, "missing_comment")]


@pytest.mark.parametrize("compact_every", [1, 8])
def test_curve_stream_equals_batch_rollup(spark, folder, compact_every):
    # made-up log rows: step 1 of epoch 1 is relogged after a restart; one value is NaN
    rows = [
        (1, "r", 1, 0, "loss", 4.0, _ts(0), _ts(0)),
        (2, "r", 1, 1, "loss", 9.0, _ts(1), _ts(1)),
        (3, "r", 1, 1, "loss", 2.0, _ts(3), _ts(4)),
        (4, "r", 2, 0, "loss", float("nan"), _ts(5), _ts(5)),
        (5, "r", 2, 1, "loss", 1.0, _ts(6), _ts(6)),
    ]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    df.filter("entry_id in (1, 3)").write.parquet(f"{folder}/landing/chunk=0")
    df.filter("entry_id in (2, 4, 5)").write.parquet(f"{folder}/landing/chunk=1")
    curves = run_curve_stream(spark, f"{folder}/landing/*", f"{folder}/steps", f"{folder}/curves", f"{folder}/ckpt", compact_every=compact_every)
    got = sorted((r["epoch"], r["mean_value"], r["steps"]) for r in curves.collect())
    assert got == [(1, 3.0, 2), (2, 1.0, 1)]
