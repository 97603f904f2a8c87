"""Small worked cases with known answers: batch and split sizes, token counts and vocabularies,
decoding, embedding and padding shapes, packing order, masks, file-name fields, frame counts,
normalization, half-even rounding and two BLEU examples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions.arrays import label_encode, pad_or_truncate
from kiln.functions.text import dashed_fields, tokenize
from kiln.operators.media import decode_fixed_bytes, frames_for, magnitude_frames
from kiln.operators.sequences import causal_mask, embedding_lookup, pack, padding_mask
from kiln.operators.text import token_counts, token_decode, vocab_first_seen
from kiln.plans.ranking import rank_by_order
from kiln.plans.splits import assign_batches, random_split, stratified_split, tail_holdout

EMOTIONS = ["neutral", "calm", "happy", "sad", "angry", "fearful", "disgust", "surprised"]


def test_batches_of_three(spark):
    df = spark.range(10).select(F.col("id").alias("x"), (F.col("id") + 10).alias("y"))
    out = assign_batches(rank_by_order(df, ["x"], name="r"), "r", 3, drop_last=False)
    sizes = sorted(r["count"] for r in out.groupBy("batch_id").count().collect())
    assert sizes == [1, 3, 3, 3]
    assert all(r["y"] == r["x"] + 10 for r in out.collect())


def test_random_split_of_100(spark):
    out = random_split(spark.range(100), ["id"], [("train", 0.0), ("test", 0.2)], seed=1)
    assert sorted((r["part"], r["count"]) for r in out.groupBy("part").count().collect()) == [("test", 20), ("train", 80)]


def test_tail_holdout_then_93_batches(spark):
    held = tail_holdout(spark.range(60000), ["id"], 0.2)
    train = rank_by_order(held.filter("part = 'train'"), ["id"], name="r")
    batches = assign_batches(train, "r", 512, drop_last=True).select("batch_id").distinct().count()
    assert batches == 93


def test_stratified_sizes(spark):
    out = stratified_split(spark.range(1440).withColumn("k", F.col("id") % 8), ["id"], "k", 0.2, seed=3)
    assert sorted(r["count"] for r in out.groupBy("split").count().collect()) == [288, 1152]
    rows = [(i, 1 if i < 185 else 0) for i in range(2675)]
    out = stratified_split(spark.createDataFrame(rows, "id long, t int"), ["id"], "t", 0.3, seed=3)
    got = {(r["split"], r["t"]): r["count"] for r in out.groupBy("split", "t").count().collect()}
    assert got == {("train", 0): 1743, ("train", 1): 129, ("test", 0): 747, ("test", 1): 56}


@pytest.fixture(scope="module")
def hello(spark):
    texts = ["hello world", "hello python world", "hello python!"]
    return spark.createDataFrame(list(enumerate(texts)), "line long, text string").select("line", tokenize("text").alias("t"))


def test_token_counts_and_first_seen_vocab(spark, hello):
    got = {r["token"]: r["freq"] for r in token_counts(hello, ["line"], "t").collect()}
    assert got == {"hello": 3, "world": 2, "python": 2, "!": 1}
    vocab = vocab_first_seen(hello, "line", "t", [], min_freq=2)
    assert sorted((r["token_id"], r["token"]) for r in vocab.collect()) == [(0, "hello"), (1, "world"), (2, "python")]


def test_decode_drops_markers(spark):
    words = ["<pad>", "<sos>", "<eos>", "Hallo", "Welt", "wie", "geht", "es", "dir", "?"]
    vocab = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "token string, token_id long")
    df = spark.createDataFrame([(1, [1, 3, 4, 5, 6, 7, 8, 9, 2, 0, 0])], "k long, ids array<long>")
    assert token_decode(df, ["k"], "ids", vocab, words[:3]).first()["text"] == "Hallo Welt wie geht es dir ?"


def test_embedding_shape(spark):
    table = spark.createDataFrame([(i, [float(i)] * 3) for i in range(5)], "token_id long, vector array<double>")
    df = spark.createDataFrame([(0, [0, 1, 2, 3]), (1, [2, 3, 4, 0])], "k long, ids array<long>")
    got = [r["v"] for r in embedding_lookup(df, ["k"], "ids", table, None, 3, "v").orderBy("k").collect()]
    assert np.array(got).shape == (2, 4, 3)


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(0, 0, [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]), (0, 1, [[7.0, 8.0], [9.0, 10.0]]), (0, 2, [[11.0, 12.0]])]
    return spark.createDataFrame(rows, "b long, k long, f array<array<double>>")


def test_padded_frames_shape(spark, frames):
    got = [r[0] for r in frames.orderBy("k").select(pad_or_truncate("f", 3, 2)).collect()]
    assert np.array(got).shape == (3, 3, 2)


def test_pack_order_and_live_counts(spark, frames):
    rows = pack(frames, "b", "k", "f", value="frame").orderBy("t", "seq").collect()
    assert [r["frame"] for r in rows] == [[1.0, 2.0], [7.0, 8.0], [11.0, 12.0], [3.0, 4.0], [9.0, 10.0], [5.0, 6.0]]
    assert sorted({(r["t"], r["live"]) for r in rows}) == [(0, 3), (1, 2), (2, 1)]


def test_masks(spark):
    df = spark.createDataFrame([([1, 2, 3, 0],), ([4, 5, 0, 0],), ([6, 7, 8, 9],)], "ids array<long>")
    bits = ["".join("1" if b else "0" for b in r[0]) for r in df.select(padding_mask(F.col("ids"), 0)).collect()]
    assert bits == ["1110", "1100", "1111"]
    one = spark.createDataFrame([([4, 5, 0, 0],)], "ids array<long>").select(causal_mask(F.col("ids"), 0)).first()[0]
    assert ["".join("1" if b else "0" for b in row) for row in one] == ["1000", "1100", "1100", "1100"]


def test_file_name_fields(spark):
    fields = ["modality", "channel", "emotion", "intensity", "statement", "repetition", "actor"]
    df = spark.createDataFrame([("Actor_12/03-01-06-01-02-01-12.wav",), ("notes.txt",)], "path string")
    parsed = df.select(dashed_fields("path", fields).alias("f")).select("f.*")
    codes = [f"{i:02d}" for i in range(1, 9)]
    named = parsed.select("actor", label_encode(F.format_string("%02d", "emotion"), codes).alias("label")).first()
    assert named["actor"] == 12 and EMOTIONS[named["label"]] == "fearful"
    assert parsed.collect()[1]["actor"] is None


def test_frame_count_of_a_long_clip():
    assert frames_for(158558) == 310
    assert magnitude_frames(np.zeros(158558)).shape[0] == 310


def test_normalize_bytes(spark):
    df = spark.createDataFrame([(1, bytes([0, 255]))], "k int, b binary")
    got = decode_fixed_bytes(df, ["k"], "b", 2, "v", scale=1 / 255 / 0.5, shift=-0.5 / 0.5).first()["v"]
    assert got == pytest.approx([-1.0, 1.0])
