"""Padding, masks, target shifting, end-marker cuts, positions, embeddings and packing."""

import math

import pytest
from pyspark.sql import functions as F

from kiln.operators.sequences import (
    add_positions,
    causal_mask,
    embedding_lookup,
    pack,
    pad_in_batch,
    padding_mask,
    shift_targets,
    truncate_at_eos,
    unpack,
)


@pytest.fixture(scope="module")
def seqs(spark):
    rows = [(1, 0, [5, 6, 7]), (2, 0, [8]), (3, 1, [9, 9]), (4, 1, []), (5, 1, [4, 3, 2, 1])]
    return spark.createDataFrame(rows, "k long, batch long, ids array<long>")


def test_pad_in_batch(spark, seqs):
    got = {r["k"]: r["p"] for r in pad_in_batch(seqs, "ids", ["batch"], 0, "p").collect()}
    assert got == {1: [5, 6, 7], 2: [8, 0, 0], 3: [9, 9, 0, 0], 4: [0, 0, 0, 0], 5: [4, 3, 2, 1]}


def test_masks(spark):
    df = spark.createDataFrame([([1, 5, 0],)], "ids array<long>")
    r = df.select(padding_mask(F.col("ids"), 0).alias("p"), causal_mask(F.col("ids"), 0).alias("c")).first()
    assert r["p"] == [True, True, False]
    assert r["c"] == [[True, False, False], [True, True, False], [True, True, False]]


def test_shift_and_truncate(spark):
    df = spark.createDataFrame([([1, 7, 8, 2, 0],), ([1],), ([],), ([1, 7, 8],)], "ids array<long>")
    dec_in, dec_out = shift_targets(F.col("ids"))
    got = df.select(dec_in.alias("i"), dec_out.alias("o"), truncate_at_eos(F.col("ids"), 2).alias("t")).collect()
    assert [(r["i"], r["o"], r["t"]) for r in got] == [
        ([1, 7, 8, 2], [7, 8, 2, 0], [7, 8]),
        ([], [], []),
        ([], [], []),
        ([1, 7], [7, 8], [7, 8]),
    ]


def test_positions_add_sinusoids(spark):
    d = 4
    df = spark.createDataFrame([([[0.0] * d, [1.0] * d, [0.0] * d],)], "v array<array<double>>")
    got = df.select(add_positions(F.col("v"), d)).first()[0]
    for pos in range(3):
        base = 1.0 if pos == 1 else 0.0
        for j in range(d):
            angle = pos / 10000 ** ((j - j % 2) / d)
            want = base + (math.sin(angle) if j % 2 == 0 else math.cos(angle))
            assert got[pos][j] == pytest.approx(want)


def test_embedding_lookup_with_padding(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [2.0, 3.0])], "token_id long, vector array<double>")
    df = spark.createDataFrame([(1, [2, 0, 1]), (2, [])], "k long, ids array<long>")
    got = {r["k"]: r["v"] for r in embedding_lookup(df, ["k"], "ids", table, 0, 2, "v").collect()}
    assert got == {1: [[2.0, 3.0], [0.0, 0.0], [0.5, 1.0]], 2: []}
    bad = spark.createDataFrame([(1, [7])], "k long, ids array<long>")
    with pytest.raises(Exception):
        embedding_lookup(bad, ["k"], "ids", table, 0, 2, "v").collect()


def test_pack_then_unpack(spark, seqs):
    packed = pack(seqs.filter(F.size("ids") > 0), "batch", "k", "ids")
    rows = packed.collect()
    live = {(r["batch"], r["t"]): r["live"] for r in rows}
    assert live[(1, 0)] == 2 and live[(1, 1)] == 2 and live[(1, 2)] == 1 and live[(0, 1)] == 1
    seq = {r["k"]: r["seq"] for r in rows}
    assert seq[5] == 0 and seq[3] == 1 and seq[1] == 0 and seq[2] == 1
    back = {r["k"]: (r["length"], r["padded"]) for r in unpack(packed, "batch", "k", 0).collect()}
    assert back == {1: (3, [5, 6, 7]), 2: (1, [8, 0, 0]), 3: (2, [9, 9, 0, 0]), 5: (4, [4, 3, 2, 1])}


def test_embedding_join_plan_agrees(spark, monkeypatch):
    import kiln.operators.sequences as seq_ops

    table = spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(1, 6)], "token_id long, vector array<double>")
    df = spark.createDataFrame([(1, [2, 0, 5]), (2, []), (3, None)], "k long, ids array<long>")
    in_place = {r["k"]: r["v"] for r in embedding_lookup(df, ["k"], "ids", table, 0, 2, "v").collect()}
    monkeypatch.setattr(seq_ops, "EMBEDDING_BROADCAST_BYTES", 1)
    joined = {r["k"]: r["v"] for r in embedding_lookup(df, ["k"], "ids", table, 0, 2, "v").collect()}
    assert in_place == joined == {1: [[2.0, -2.0], [0.0, 0.0], [5.0, -5.0]], 2: [], 3: []}
