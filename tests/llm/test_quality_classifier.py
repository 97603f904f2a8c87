"""Quality scores: accuracy on held-out documents and defined scores for odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kiln.llm import quality_classifier as qc


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = qc.score_documents(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    good = rows[rows.quality == 1]
    assert (good.predicted == 1).mean() > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.93


def test_odd_rows():
    # Texts made up for this test.
    texts = [b"a fine day in the park"] * 20 + [b"buy$$$ now$$$ cheap$$$"] * 20 + [None, b""]
    model = qc.train(texts, np.array([1] * 20 + [0] * 20 + [0, 0]))
    words = qc.WordSays(model)
    assert words.score(b"the fine park") > 0.5 > words.score(b"cheap$$$ day$$$")
    assert words.score(None) == words.score(b" \n") == model.unknown
    assert qc.train([], np.array([], int)).unknown == 0.5


def test_features_of_many_words_are_those_of_each():
    # Words made up for this test, with broken encodings, a zero byte and repeated n-grams.
    words = [b"a", b"aaaa", b"banana", "größe".encode(), "\u6f22\u5b57\U0001f600".encode(), b"\xff\xfeab", b"a\0b", b"<a>", b"x" * 64]
    place, bucket = qc.features_of_many(words)
    for i, word in enumerate(words):
        assert sorted(bucket[place == i]) == sorted(qc.features(word)), word


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_texts_scored_together_get_their_own_scores(monkeypatch, size):
    # Texts made up for this test.
    texts = [b"the cat", b"cat cat", b"cat", None, b"", b" \n", b" the  the\tcat\x0b\x0c\r", b"\xff \xc3( a\0b", b"w" * 200 + b" cat", b"the cat"]
    model = qc.QualityModel(np.random.default_rng(5).normal(size=qc.BUCKETS), 0.2, 0.7)
    monkeypatch.setattr(qc, "GROUP_BYTES", size)

    def expected(text):
        words = (text or b"").split()
        found = [b for word in words for b in qc.features(word)] + [qc.REPEAT for a, b in zip(words, words[1:]) if a == b]
        return 1 / (1 + np.exp(-model.says[found].mean() - 0.2)) if words else 0.7

    scores = qc.WordSays(model).scores(pa.array(texts, pa.binary()))
    np.testing.assert_allclose(scores, [*map(expected, texts)], rtol=1e-12)
    assert not len(qc.WordSays(model).scores(pa.array([], pa.binary())))


def test_an_ngram_of_several_words_is_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(qc.xxhash, "xxh32_intdigest", lambda part, real=xxhash.xxh32_intdigest: hashed.append(part) or real(part))
    model = qc.QualityModel(np.zeros(qc.BUCKETS), 0.0, 0.5)
    qc.WordSays(model).scores(pa.array([b"walking talking", b"talking stalking"], pa.binary()))
    assert len(hashed) == len(set(hashed))


def test_training_finds_the_features_of_each_word():
    # Texts made up for this test.
    found = qc._features_by_word([b"the cat a", None, b"", b"cat banana " + b"w" * 200])
    assert found.keys() == {b"the", b"cat", b"a", b"banana"}
    assert all(sorted(found[word]) == sorted(qc.features(word)) for word in found)
