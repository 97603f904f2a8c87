"""Segmentations: the best few by score against all segmentations, and exact decoding."""

import os
import tracemalloc

import numpy as np
import pytest

from kiln.llm.segmentation import SPACE, Lattice, Speller, decode, segment, segment_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice():
    with open(MODEL, "rb") as file:
        return Lattice(file.read(), 4)


@pytest.fixture(scope="module")
def spell():
    with open(MODEL, "rb") as file:
        speller = Speller(file.read())
    return lambda ids: speller.decode(np.frombuffer(ids, "<u4"))


def all_scores(lattice, text):
    if not text:
        return [0.0]
    out = []
    for k in range(1, len(text) + 1):
        if text[:k] in lattice.pieces:
            out += [lattice.pieces[text[:k]][0] + s for s in all_scores(lattice, text[k:])]
    if text[0] not in lattice.pieces:
        out += [lattice.byte_score * len(text[0].encode()) + s for s in all_scores(lattice, text[1:])]
    return out


# Texts made up for this test.
@pytest.mark.parametrize("text", ["the cat", "a", "aa aa aa", " two  gaps ", "x\ny é", "\U0001f9ff ok", "notions"])
def test_best_scores_and_decoding(lattice, spell, text):
    found = lattice.segment(text)
    want = sorted(all_scores(lattice, SPACE + text.replace(" ", SPACE)), reverse=True)[:4]
    assert [s for s, _ in found] == pytest.approx(want)
    assert len({ids for _, ids in found}) == len(found)
    assert all(spell(ids) == text for _, ids in found)


def test_given_documents(spark, lattice, spell, odd_tables):
    rows = segment_documents(spark, odd_tables).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(docs)
    assert all(spell(lattice.segment(t)[0][1]) == t for t in docs.values() if t)
    assert all(r.n_pieces == 0 for r in rows if not docs[r.doc_id])
    for r in rows:
        assert len(r.ids) == r.n_pieces and spell(np.array(r.ids, "<u4").tobytes()) == (docs[r.doc_id] or "")
        assert r.text == ((docs[r.doc_id] or "") if r["rank"] == 1 else None)


def test_decoding_a_table(spark, lattice):
    ids = np.frombuffer(lattice.segment(" é \U0001f9ff ok")[0][1], "<i4").tolist()
    rows = spark.createDataFrame([(1, ids), (2, []), (3, None), (4, [1, *ids, 2])], "n int, ids array<int>")
    got = {r.n: r.text for r in decode(rows, MODEL).collect()}
    assert got == {1: " é \U0001f9ff ok", 2: "", 3: None, 4: " é \U0001f9ff ok"}


def test_long_text_without_spaces(lattice, spell):
    """A long text without spaces takes memory in proportion to its length, not to its square."""
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("etaoinshrdlu"), 100_000))  # made up for this test
    tracemalloc.start()
    found = lattice.segment(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 600 * len(text)
    assert len({ids for _, ids in found}) == 4 and all(spell(ids) == text for _, ids in found)
    scores = [s for s, _ in found]
    assert scores == sorted(scores, reverse=True)
    assert text not in lattice


def test_words_together_as_one_by_one(lattice):
    """Short words take their steps together, with the results that each has alone."""
    rng = np.random.default_rng(7)
    letters = list("etaoinshrdlu,.\n\0é\U0001f9ff\u0e01") + [SPACE]  # made up for this test
    words = ["", *("".join(rng.choice(letters, size)) for size in rng.integers(1, 40, 3000))]
    scores, losses, starts, lengths, ids = lattice.best(words)
    for word, score, loss, start, length in zip(words, scores, losses, starts, lengths, strict=True):
        want = lattice.best_of_long(SPACE + word)
        assert (score, loss) == want[:2] and ids[start : start + length].tolist() == want[2].tolist()


def test_few_words_are_looked_at_alone(lattice, monkeypatch):
    """However many different words a text has, only those that may take a second choice are gone through one by one."""
    alone, forward = [], lattice.forward
    monkeypatch.setattr(lattice, "forward", lambda word: alone.append(word) or forward(word))
    assert len(lattice.segment(" ".join(f"word{i}" for i in range(5000)))) == 4
    assert len(alone) <= 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(segment(empty, MODEL), MODEL).collect() == []
