"""Spelling variants equal a plain comparison of every word with every other one."""

import random
from collections import Counter

import pytest

from kiln.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def texts_of(spark, words):
    rows = [(i % 7, " ".join([word] * n)) for i, (word, n) in enumerate(words.items())]
    return spark.createDataFrame(rows, "n long, text string")


@pytest.mark.parametrize("tile_letters", [spelling.TILE_LETTERS, 64])
def test_equals_all_pairs(spark, monkeypatch, tile_letters):
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile_letters)
    draw = random.Random(5)
    words = Counter({"".join(draw.choices("abcé", k=draw.randint(5, 7))): draw.randint(3, 40) for _ in range(400)})
    result = found(spelling.group_variants(texts_of(spark, words)))
    assert result == expected(words)
    assert any(form for form, *_ in result.values())


def test_chains_ties_and_odd_texts(spark):
    words = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "ooooo": 3, "ooooa": 6, "oooob": 6}
    rows = [(None, None), (1, ""), (2, "Ab 12 ___"), (3, "rare1rare")]
    rows += [(4, f"{word}-{word.upper()}\n{word}") for word, n in words.items() for _ in range(n // 3)]
    df = spark.createDataFrame(rows, "word long, text string")
    assert found(spelling.group_variants(df)) == expected(words)
    assert expected(words)["aaaaa"][1] == "aabbb"
    assert expected(words)["ooooo"][0] == "ooooa"
    assert found(spelling.group_variants(df.limit(0))) == {}


def test_very_long_words(spark):
    long = "ab" * 40000
    words = {long: 6, long[:777] + long[778:]: 3, long[:-1] + "c": 3}
    result = found(spelling.group_variants(texts_of(spark, words)))
    assert {w: r[:1] + r[2:] for w, r in result.items()} == {
        long: (None, 6, 2, None), long[:777] + long[778:]: (long, 3, 1, 6), long[:-1] + "c": (long, 3, 1, 6)
    }


def test_no_table_of_words_is_broadcast(spark, monkeypatch):
    plans = []
    store = spelling.materialize

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    monkeypatch.setattr(spelling, "materialize", noted)
    result = spelling.group_variants(texts_of(spark, {"aaaaa": 3, "aaaab": 6, "aaabb": 12}))
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)
