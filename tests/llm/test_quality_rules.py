"""The rule-based verdict against a plain-Python count of every measure, on small and odd texts."""

import re

import pytest

from kiln.llm.quality_rules import judge, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    starts = {}
    for i in range(len(words) - 4):
        starts.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for found in starts.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


# Texts made up for this test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "x x x x x x x",
    "a b c d e f\na b c d e f\n\n \na b c d e f",
    "no break   stays é # $$ |x| <b>",
    "the cat sat on the mat and the dog ran to the old red barn in the rain",
    "THE!! CAT!! SAT!! ON!! THE!! MAT!! AND!! THE!! DOG!! RAN!! AWAY!!",
    "word " * 20000,
    "a b c d e x a b c d e y b c d e x",
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    return {r.doc_id: r for r in judge(df.unionAll(df)).collect()}


def test_measures_match_plain_python(judged):
    for i, text in enumerate(TEXTS):
        r = judged[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == expected(text), text


def test_verdicts(judged):
    assert judged[8].kept
    assert not judged[9].kept and not judged[9].base_failed
    assert all(judged[i].base_failed and not judged[i].kept for i in (0, 1, 2, 3, 5, 10))


def test_empty_table_and_plan(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    out = judge_documents(spark, str(tmp_path))
    assert out.count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_filter_on_the_verdict_stays_above_the_measures(spark):
    df = spark.createDataFrame([(1, "the cat sat on the mat")], "doc_id long, text string")
    plan = judge(df).filter("kept").select("doc_id")._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert "xxhash64" not in condition
