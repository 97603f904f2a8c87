"""Conversation repair equals trying out every row of edits; conversations cut into many blocks equal whole ones."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from kiln.llm import conversation_repair as cr

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
TURNS = "conv_id long, turn long, role string, text string, edit string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(SPACE)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def apply(turns, faults, segments, closing):
    """Cost and repaired turns, or None if the edits are not allowed."""
    cost, repaired = 0, []

    def free():
        repaired.append(["assistant" if repaired and repaired[-1][0][:1] == "u" else "user", ""])

    for (role, text), fault, segment in zip(turns, faults, segments, strict=True):
        for edit in segment:
            if edit == "I":
                free()
                cost += 5
            elif edit == "D":
                cost += 2
            elif fault in ("blank", "duplicate"):
                return None
            else:
                free()
                cost += (edit == "R") + 5 * (fault == "truncated")
                repaired[-1] = [role if edit == "K" else repaired[-1][0], text]
    for _ in range(closing):
        free()
        cost += 5
    initials = "".join(role[:1] or "-" for role, _ in repaired)
    return (cost, repaired) if re.fullmatch("(s?(ua)+)?", initials) else None


def expected(turns):
    """Every row of edits with up to two insertions in a place."""
    faults = faults_of(turns)
    options = ["I" * k + edit for k in range(3) for edit in "KRD"]
    tried = []
    for segments in product(options, repeat=len(turns)):
        for closing in range(3):
            if done := apply(turns, faults, segments, closing):
                tried.append((done[0], "".join(segments) + "I" * closing, done[1]))
    cost, audit, repaired = min(tried)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256(text.encode()).hexdigest())


def found(df):
    return {r.conv_id: tuple(r)[1:] for r in cr.audits(cr.repair(df)).collect()}


@pytest.mark.parametrize("block_turns", [cr.BLOCK_TURNS, 1, 2])
def test_equals_trying_everything(spark, monkeypatch, block_turns):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block_turns)
    draw = random.Random(11)
    # Short conversations made up for this test, most of them broken.
    texts = ["Yes.", "No!", "Why", "", " \t", "Well. ", "a "]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    conversations = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 4))] for i in range(120)}
    rows = [(i, turn, *said, "clash") for i, said_all in conversations.items() for turn, said in enumerate(said_all)]
    result = found(spark.createDataFrame(draw.sample(rows, len(rows)), TURNS))
    assert {i: r[1:] for i, r in result.items()} == {i: expected(turns) for i, turns in conversations.items()}


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 3, "user", "Hi.", None), (1, 3, "user", "Hi.", None), (1, 7, "assistant", "Ho.", None)]
    rows += [(None, 1, "user", "Hi.", None), (2, None, "user", "x", None)]
    df = spark.createDataFrame(rows, TURNS)
    hello = sha256(b"user:Hi.\nassistant:Ho.").hexdigest()
    nothing = sha256(b"").hexdigest()
    result = found(df)
    assert result[1] == (3, 1, 1, 0, 2, 4, "DKDK", hello)
    assert result[2] == (0, 0, 0, 1, 0, 2, "D", nothing)
    assert result[None][5:7] == (2, "D")
    assert found(df.limit(0)) == {}


def test_long_conversation_keeps_its_turns(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK_TURNS", 512)
    text = lambda i: f"{i}" + "x" * (200000 if i == 5 else 0) + "."
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", text(i), None) for i in range(20001)]
    repaired = cr.repair(spark.createDataFrame(rows, TURNS))
    assert {r.edit: r["count"] for r in repaired.groupBy("edit").count().collect()} == {"K": 20000, "D": 1}
    audit = found(spark.createDataFrame(rows, TURNS))[9]
    assert audit[5:7] == (2, "K" * 20000 + "D")
