"""Text quality from learned subword embeddings: hashed word and character n-gram vectors, averaged per text.

Every word contributes the vector of itself and of its character n-grams; a word that repeats the one before
it also contributes a mark, as repetition is a sign of poor text. The average goes through a softmax over
two classes. Vectors and output are trained by stochastic gradient descent in NumPy on a bounded sample of
labelled rows (``SAMPLE_ROWS``).

As the output is linear in the average, scoring needs one number per word. Texts are scored in groups, so that
a word or n-gram that returns within a group is looked up once. Whole texts are scored, each by its own words.
A text without words gets the share of good texts in the sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.labelled import labelled_sample, learnable
from kiln.session import read_table

SAMPLE_ROWS = 6_000
BUCKETS = 1 << 16
WIDTH = 8
GRAMS = (2, 3)
EPOCHS = 8
BATCH = 32
#: Texts are scored together up to about this many bytes, a longer text alone.
GROUP_BYTES = 4 << 20
#: So many words of at most so many bytes get their features at once: 100 MB at most, about.
TABLE_WORDS = 10_000
TABLE_BYTES = 64
REPEAT = 0  # the feature that marks a repeated word


def _marked(word: bytes) -> str:
    return f"<{word.decode('utf-8', 'replace')}>"


def _buckets(parts: Iterable[str]) -> np.ndarray:
    return 1 + np.fromiter(map(xxhash.xxh32_intdigest, parts), np.int64) % (BUCKETS - 1)


def features(word: bytes) -> np.ndarray:
    """Buckets of a word and of its character n-grams, with marks at both ends."""
    letters = _marked(word)
    return _buckets({letters[i : i + n] for n in GRAMS for i in range(len(letters) - n + 1)} | {letters})


def features_of_many(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ``features`` of many short words: for each feature the place of its word in ``words``, and its bucket.

    An n-gram that several words share is hashed once. The letters form a table as wide as the longest word.
    """
    marked = [*map(_marked, words)]
    sizes = np.array([*map(len, marked)])
    letters = np.array(marked).view(np.uint32).reshape(len(marked), -1)  # code points
    whole = np.flatnonzero(~np.isin(sizes, GRAMS))  # a word of one letter is an n-gram itself
    places, buckets = [whole], [_buckets(marked[i] for i in whole)]
    for n in GRAMS:
        place, start = np.nonzero(np.arange(letters.shape[1]) <= sizes[:, None] - n)
        shape = (sys.maxunicode + 1,) * n
        gram, distinct = pd.factorize(np.ravel_multi_index([letters[place, start + i] for i in range(n)], shape))
        codes = [column.tolist() for column in np.unravel_index(distinct, shape)]
        hashed = _buckets(map("".join, zip(*(map(chr, column) for column in codes), strict=True)))
        place, gram = np.divmod(pd.unique(place * len(distinct) + gram), len(distinct))  # once per word
        places.append(place)
        buckets.append(hashed[gram])
    return np.concatenate(places), np.concatenate(buckets)


@dataclass(frozen=True)
class QualityModel:
    """Per feature its say for good quality, the intercept, and the score of a text without words."""

    says: np.ndarray
    intercept: float
    unknown: float


def _features_by_word(texts: list[bytes | None]) -> dict[bytes, np.ndarray]:
    """The features of every short word of ``texts``."""
    words = {word for text in texts for word in (text or b"").split() if len(word) <= TABLE_BYTES}
    found = {}
    for some in batched(words, TABLE_WORDS):
        place, bucket = features_of_many(some)
        ends = np.cumsum(np.bincount(place))
        found.update(zip(some, np.split(bucket[np.argsort(place)].astype(np.int32), ends[:-1]), strict=True))
    return found


def _bag(text: bytes | None, seen: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    words = (text or b"").split()
    found = []
    for word in words:
        if word not in seen:
            seen[word] = features(word).astype(np.int32)
        found.append(seen[word])
    repeats = sum(map(eq, words, words[1:]))
    every = np.concatenate([*found, np.full(repeats, REPEAT, np.int32)]) if words else np.empty(0, np.int32)
    return np.unique(every, return_counts=True)


def train(texts: list[bytes | None], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax output by stochastic gradient descent over small batches of texts."""
    seen = _features_by_word(texts)
    bags = [_bag(text, seen) for text in texts]
    used = np.array([i for i, (b, _) in enumerate(bags) if len(b)], np.int64)
    good = float(labels.mean()) if len(labels) else 0.5
    if not len(used) or good in (0.0, 1.0):
        return QualityModel(np.zeros(BUCKETS), 0.0, good)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    output, bias = np.zeros((WIDTH, 2)), np.log([1 - good, good])
    steps, total = 0, EPOCHS * (len(used) // BATCH + 1)
    for _ in range(EPOCHS):
        order = rng.permutation(used)
        for at in range(0, len(order), BATCH):
            rate = 2.0 * (1 - steps / total)
            steps += 1
            batch = order[at : at + BATCH]
            sizes = np.array([len(bags[i][0]) for i in batch])
            ids = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] / bags[i][1].sum() for i in batch])
            starts = np.cumsum(sizes) - sizes
            average = np.add.reduceat(vectors[ids] * share[:, None], starts)
            logits = average @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(batch)), labels[batch]] -= 1
            back = chance @ output.T
            output -= rate * average.T @ chance / len(batch) * 4
            bias -= rate * chance.mean(axis=0)
            np.subtract.at(vectors, ids, rate * 4 * share[:, None] * np.repeat(back, sizes, axis=0))
    says = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(says, float(bias[1] - bias[0]), good)


class WordSays:
    """Scores texts by what their words say."""

    def __init__(self, model: QualityModel):
        self.model = model

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per word the sum of its features' says, and the number of features."""
        says, sizes = np.zeros(len(words)), np.zeros(len(words), np.int64)
        short = np.array([len(word) <= TABLE_BYTES for word in words], bool)
        for i in np.flatnonzero(~short):
            found = features(words[i])
            says[i], sizes[i] = self.model.says[found].sum(), len(found)
        for some in batched(np.flatnonzero(short), TABLE_WORDS):
            place, bucket = features_of_many([words[i] for i in some])
            says[[*some]] = np.bincount(place, self.model.says[bucket])
            sizes[[*some]] = np.bincount(place)
        return says, sizes

    def _group(self, texts: pa.Array) -> np.ndarray:
        split = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))  # looks at bytes only, so they need not be valid text
        filled = pc.not_equal(split.flatten(), "")  # white space at either end of a text leaves an empty word
        text = pc.list_parent_indices(split).filter(filled).to_numpy()
        words = split.flatten().filter(filled).view(pa.binary()).dictionary_encode()
        word = words.indices.to_numpy()
        says, sizes = self._words(words.dictionary.to_pylist())
        repeats = np.bincount(text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
        total = np.bincount(text, says[word], len(texts)) + repeats * self.model.says[REPEAT]
        size = np.bincount(text, sizes[word], len(texts)) + repeats
        chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(size, 1) + self.model.intercept, -700, 700)))
        return np.where(size > 0, chance, self.model.unknown)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each of the binary ``texts``."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // GROUP_BYTES, prepend=-1))
        return np.concatenate([np.empty(0), *(self._group(texts[a:b]) for a, b in pairwise([*starts, len(texts)]))])

    def score(self, text: bytes | None) -> float:
        return float(self.scores(pa.array([text], pa.binary()))[0])


def score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality, as a column."""

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordSays(model)
        for bodies in parts:
            yield pa.array(words.scores(bodies))

    return scored(F.coalesce(text, F.lit("")).cast("binary"))


def fit(sample: DataFrame) -> QualityModel:
    """A model from labelled rows (``body`` binary, ``label`` 0 or 1)."""
    rows = sample.select("body", "label").collect()
    return train([r.body for r in rows], np.array([r.label for r in rows], np.int64))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those never used for learning."""
    model = fit(labelled_sample(spark, tables, "quality", SAMPLE_ROWS))
    docs = read_table(spark, tables, "documents")
    scored = docs.select("doc_id", (~learnable("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
