"""Stripping, tokens, label parsing, vocabularies and id encoding on small built rows."""

import pytest

from kiln.functions.text import parse_label, strip, tokenize
from kiln.operators.text import token_counts, token_decode, token_encode, vocab_by_frequency, vocab_first_seen


def test_strip_removes_every_kind_of_white_space(spark):
    df = spark.createDataFrame([("\tA dog runs. \r",), ("  ",), (None,), ("x ",)], "t string")
    assert [r[0] for r in df.select(strip("t")).collect()] == ["A dog runs.", "", None, "x"]


def test_tokenize_splits_words_and_punctuation(spark):
    df = spark.createDataFrame([("Zwei Hunde, 3 Katzen!",), ("Café's été",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["Zwei", "Hunde", ",", "3", "Katzen", "!"], ["Café", "'", "s", "été"], [], None]


def test_parse_label(spark):
    df = spark.createDataFrame([("2.0",), (" 2 ",), ("1",), ("n/a",), ("2.5",), (None,), ("NaN",), ("3.0",)], "t string")
    assert [r[0] for r in df.select(parse_label("t")).collect()] == [2, 2, 1, None, None, None, None, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, ["b", "a", "b", "c"]), (2, ["a", "b"]), (3, []), (4, ["d", "<unk>"]), (5, None)]
    return spark.createDataFrame(rows, "doc long, tokens array<string>")


def test_token_counts(spark, docs):
    got = {r["token"]: (r["freq"], r["docs"]) for r in token_counts(docs, ["doc"], "tokens").collect()}
    assert got == {"a": (2, 2), "b": (3, 2), "c": (1, 1), "d": (1, 1), "<unk>": (1, 1)}


def test_vocab_by_frequency_orders_by_count_then_token(spark, docs):
    vocab = vocab_by_frequency(token_counts(docs, ["doc"], "tokens"), ["<unk>", "<pad>"])
    got = [(r["token"], r["token_id"]) for r in vocab.orderBy("token_id").collect()]
    assert got == [("<unk>", 0), ("<pad>", 1), ("b", 2), ("a", 3), ("c", 4), ("d", 5)]


def test_vocab_first_seen_orders_by_first_occurrence(spark, docs):
    vocab = vocab_first_seen(docs, "doc", "tokens", ["<pad>", "<sos>", "<eos>", "<unk>"], min_freq=1)
    got = [r["token"] for r in vocab.orderBy("token_id").collect()]
    assert got == ["<pad>", "<sos>", "<eos>", "<unk>", "b", "a", "c", "d"]
    two = vocab_first_seen(docs, "doc", "tokens", ["<pad>", "<sos>", "<eos>", "<unk>"], min_freq=2)
    assert [r["token"] for r in two.orderBy("token_id").collect()][4:] == ["b", "a"]


def test_encode_then_decode(spark, docs):
    vocab = vocab_by_frequency(token_counts(docs.filter("doc < 3"), ["doc"], "tokens"), ["<unk>", "<pad>"])
    enc = token_encode(docs, ["doc"], "tokens", vocab, unk_id=0)
    got = {r["doc"]: r["token_ids"] for r in enc.collect()}
    assert got == {1: [2, 3, 2, 4], 2: [3, 2], 3: [], 4: [0, 0], 5: []}
    dec = {r["doc"]: r["text"] for r in token_decode(enc, ["doc"], "token_ids", vocab, drop_tokens=["<pad>"]).collect()}
    assert dec == {1: "b a b c", 2: "a b", 3: "", 4: "<unk> <unk>", 5: ""}


def test_join_plan_for_large_vocabularies_agrees(spark, docs, monkeypatch):
    import kiln.operators.text as text_ops

    vocab = vocab_by_frequency(token_counts(docs, ["doc"], "tokens"), ["<unk>", "<pad>"])
    in_place = {r["doc"]: r["token_ids"] for r in token_encode(docs, ["doc"], "tokens", vocab, unk_id=0).collect()}
    monkeypatch.setattr(text_ops, "BROADCAST_BYTES", 2)
    monkeypatch.setattr(text_ops, "HOT_TOKENS", 1)
    joined = {r["doc"]: r["token_ids"] for r in token_encode(docs, ["doc"], "tokens", vocab, unk_id=0).collect()}
    assert joined == in_place == {1: [2, 3, 2, 4], 2: [3, 2], 3: [], 4: [5, 0], 5: []}


def test_decode_plans_agree(spark, docs, monkeypatch):
    import kiln.operators.text as text_ops

    vocab = vocab_by_frequency(token_counts(docs, ["doc"], "tokens"), ["<unk>", "<pad>"])
    ids = spark.createDataFrame([(1, [2, 1, 3, 99]), (2, []), (3, None), (4, [1, 1])], "k long, ids array<long>")
    in_place = {r["k"]: r["text"] for r in token_decode(ids, ["k"], "ids", vocab, drop_tokens=["<pad>"]).collect()}
    monkeypatch.setattr(text_ops, "BROADCAST_BYTES", 2)
    joined = {r["k"]: r["text"] for r in token_decode(ids, ["k"], "ids", vocab, drop_tokens=["<pad>"]).collect()}
    assert in_place == joined == {1: "b a <unk>", 2: "", 3: "", 4: ""}


def test_encode_many_rows_across_slices(spark, monkeypatch):
    import kiln.operators.text as text_ops

    words = ["w%d" % i for i in range(50)]
    rows = [(i, [words[(i * 7 + j) % 50] for j in range(i % 9)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc long, tokens array<string>").coalesce(1)
    vocab = vocab_by_frequency(token_counts(docs, ["doc"], "tokens"), ["<unk>", "<pad>"])
    in_place = {r["doc"]: r["token_ids"] for r in token_encode(docs, ["doc"], "tokens", vocab, unk_id=0).collect()}
    monkeypatch.setattr(text_ops, "BROADCAST_BYTES", 2)
    joined = {r["doc"]: r["token_ids"] for r in token_encode(docs, ["doc"], "tokens", vocab, unk_id=0).collect()}
    assert len(in_place) == 3000 and in_place == joined
    ids = {r["token"]: r["token_id"] for r in vocab.collect()}
    assert all(in_place[i] == [ids[t] for t in toks] for i, toks in rows)


def test_repeated_keys_give_the_same_rows_at_every_size(spark, monkeypatch):
    import kiln.operators.text as text_ops

    docs = spark.createDataFrame([(1, ["a", "b"]), (1, ["b"]), (1, ["b"]), (2, []), (3, None), (4, ["new", None])], "k int, t array<string>")
    vocab = spark.createDataFrame([("a", 2, 1), ("b", 3, 3)], "token string, token_id long, freq long")

    def both():
        coded = text_ops.token_encode(docs, ["k"], "t", vocab, 0)
        texts = text_ops.token_decode(coded, ["k"], "token_ids", vocab, ["a"])
        return sorted(map(tuple, coded.collect())), sorted(map(tuple, texts.collect()))

    small = both()
    monkeypatch.setattr(text_ops, "BROADCAST_BYTES", 2)
    assert both() == small
    assert small[0] == [(1, [2, 3]), (1, [3]), (1, [3]), (2, []), (3, []), (4, [0, 0])]


def test_token_counts_merge_rows_of_one_document(spark):
    rows = [(1, ["a", "b", "a", None]), (1, ["a", "c"]), (2, ["a"]), (3, []), (4, None), (None, ["b"]), (None, ["b", "b"])]
    df = spark.createDataFrame(rows, "doc long, tokens array<string>")
    got = {r["token"]: (r["freq"], r["docs"]) for r in token_counts(df, ["doc"], "tokens").collect()}
    assert got == {"a": (4, 2), "b": (4, 2), "c": (1, 1), None: (1, 1)}


def test_token_counts_hold_one_entry_per_token(spark):
    df = spark.range(0, 60_000, 1, 2).selectExpr("id AS doc", "transform(sequence(1, 20), i -> concat('t', i)) AS tokens")
    counts = token_counts(df, ["doc"], "tokens")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = counts._jdf.queryExecution().executedPlan()
        assert len(plan.executeCollect()) == 20
        widest = _widest_aggregate(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 20 <= widest < 1000


def _widest_aggregate(plan) -> int:
    """The most rows that any aggregate of an executed plan gave."""
    own = 0
    if "Aggregate" in plan.nodeName():
        own = plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    inner = [_widest_aggregate(children.apply(i)) for i in range(children.size())]
    return max([own, *inner])
