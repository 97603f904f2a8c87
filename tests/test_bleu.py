"""Corpus BLEU against a published worked example and a brute-force implementation."""

import math
from collections import Counter

import pytest

from kiln.functions.text import bleu_tokens

# The worked example of the sacreBLEU documentation: three hypotheses, two reference streams.
HYPS = ["The dog bit the man.", "It wasn't surprising.", "The man had just bitten him."]
REFS = [
    ["The dog bit the man.", "It was not unexpected.", "The man bit him first."],
    ["The dog had bit the man.", "No one was surprised.", "The man had bitten the dog."],
]


def test_bleu_tokens(spark):
    df = spark.createDataFrame([("It wasn't 3.5-fold, ok?",), (None,), ("",), ("a&amp;b",)], "t string")
    got = [r[0] for r in df.select(bleu_tokens("t")).collect()]
    assert got == [["It", "wasn't", "3.5", "-", "fold", ",", "ok", "?"], [], [], ["a", "&", "b"]]


def _brute_bleu(hyps, refs):
    """Plain Python corpus BLEU: clipped counts against the max over references, closest reference
    length (shorter on ties), exponential smoothing of zero-match orders."""
    matches, totals = [0] * 4, [0] * 4
    sys_len = ref_len = 0
    for i, hyp in enumerate(hyps):
        seg_refs = [stream[i] for stream in refs]
        sys_len += len(hyp)
        ref_len += min((abs(len(r) - len(hyp)), len(r)) for r in seg_refs)[1]
        for n in range(1, 5):
            hc = Counter(tuple(hyp[j : j + n]) for j in range(len(hyp) - n + 1))
            best = Counter()
            for r in seg_refs:
                for g, c in Counter(tuple(r[j : j + n]) for j in range(len(r) - n + 1)).items():
                    best[g] = max(best[g], c)
            matches[n - 1] += sum(min(c, best[g]) for g, c in hc.items())
            totals[n - 1] += sum(hc.values())
    if matches[0] == 0:
        return 0.0
    smooth, logs = 1.0, 0.0
    for m, t in zip(matches, totals):
        if t == 0:
            return 0.0
        if m == 0:
            smooth *= 2
            p = 100.0 / (smooth * t)
        else:
            p = 100.0 * m / t
        logs += math.log(p)
    bp = 1.0 if sys_len >= ref_len else math.exp(1 - ref_len / sys_len)
    return bp * math.exp(logs / 4)
