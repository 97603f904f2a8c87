"""Near-duplicate components against a comparison of all pairs of full shingle sets."""

import os
from itertools import combinations

import pytest

from kiln.llm import near_duplicates as nd
from kiln.llm.components import connect


def shingles(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return frozenset()
    width = min(words, len(found))
    return frozenset(tuple(found[i : i + width]) for i in range(len(found) - width + 1))


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    name = {i: i for i in sets}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    classes = {}
    for i, s in sorted(sets.items()):
        if s:
            name[i] = classes.setdefault(s, i)
    by_size = sorted(classes.items(), key=lambda x: len(x[0]))
    for (s, i), (t, j) in combinations(by_size, 2):
        if 100 * len(s) >= percent * len(t):
            common = len(s & t)
            if 100 * common >= percent * (len(s) + len(t) - common):
                a, b = sorted((root(i), root(j)))
                name[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_given_documents_match_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert found(nd.duplicate_groups(spark, folder)) == brute_force(rows, 3, 85)


@pytest.mark.parametrize("block", [4096, 8])
def test_chained_copies_and_odd_rows(spark, block, monkeypatch):
    # Word chains made up for this test: each text changes one more word of the one before it.
    monkeypatch.setattr(nd, "BLOCK_ROWS", block)
    words = [f"w{i}" for i in range(200)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "ONE\ttwo"), (5, "one")]
    for i in range(60):
        words[(i * 37) % 200] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
        rows.append((200 + i, " ".join([*words[:90], f"x{i}", f"y{i}", *words[92:]])))
    df = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, component string, id int")
    got = nd.near_duplicates(df, words=5, similarity=0.8)
    assert found(got) == brute_force(rows, 5, 80)
    kept = {r.doc_id for r in got.filter("kept").collect()}
    assert kept == {i for i, (_, c) in found(got).items() if i == c}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A b c d")], "doc_id long, text string")
    got = [tuple(r) for r in nd.near_duplicates(df, words=3).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 2, 1, False)], key=str)
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    names = connect(links, str(tmp_path))
    assert names.count() == 300 and names.filter("component <> 0").isEmpty()
