"""Toxic documents by weak supervision: many term voters, a generative label model, a linear classifier.

1. Voters. A lexicon voter fires on one word, a pattern voter on a word beginning. They are mined from
   labelled rows: terms found clearly more often in toxic texts than the share of toxic texts explains.
2. Label model. Expectation maximization over the hidden class estimates how often each voter fires on toxic
   and on clean texts, and how reliable the given labels are as one more voter. Voters that fire together beyond what the two classes explain
   are correlated, and share their say.
3. A logistic classifier over the same terms is trained on the posterior labels and scores every text.

Only a bounded sample of labelled rows (``SAMPLE_ROWS``) takes part in fitting; every whole text is scored.
An empty or NULL text gets the score of a text without any known term. Each row is scored alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.labelled import labelled_sample, learnable
from kiln.session import read_table

SAMPLE_ROWS = 20_000
MAX_VOTERS = 1024
MIN_TEXTS = 5
PREFIXES = (4, 5, 6, 7, 8)
EDGES = ".,;:!?\"'()[]{}<>*_-#%&$|"
#: Each task keeps the terms of this many words of at most so many bytes: 120 MB at most, about.
CACHE_WORDS = 500_000
CACHED_BYTES = 64
BLOCK_ROWS = 1024


def terms(word: bytes) -> tuple[str, ...]:
    """The lexicon term and the pattern terms of one word."""
    plain = word.decode("utf-8", "replace").lower().strip(EDGES)
    if not plain:
        return ()
    return (plain, *[f"{plain[:n]}*" for n in PREFIXES if len(plain) > n])


class TermIndex(dict):
    """Word -> numbers of its known terms, filled as short words turn up and emptied when it grows too large."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.known[t] for t in terms(word) if t in self.known)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = found
        return found

    def fired(self, text: bytes | None) -> set[int]:
        fired: set[int] = set()
        for found in map(self.__getitem__, set((text or b"").split())):
            if found:
                fired.update(found)
        return fired


@dataclass(frozen=True)
class ToxicityModel:
    """Known terms with their weights, and the intercept."""

    known: dict[str, int]
    weights: np.ndarray
    intercept: float


def mine_voters(sample: DataFrame) -> list[str]:
    """Terms that mark the rows with ``label`` 1 of ``sample`` (body, label), most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for body, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (toxic if label else clean).update({t for w in set((body or b"").split()) for t in terms(w)})
            names = list(toxic.keys() | clean.keys())
            columns = [pa.array(names), *(pa.array([c[t] for t in names], pa.int64()) for c in (toxic, clean))]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])

    counts = sample.select("body", "label").mapInArrow(count, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    marked = counts.filter(F.col("toxic") >= MIN_TEXTS).filter(share >= 0.75)
    return [r.term for r in marked.orderBy(F.desc("toxic"), "term").limit(MAX_VOTERS).collect()]


def label_model(votes: np.ndarray, marks: np.ndarray, turns: int = 50) -> np.ndarray:
    """Posterior probability that each row is toxic, from 0/1 ``votes`` and the annotators' own ``marks``.

    Expectation maximization over the hidden class. A voter that does not fire abstains, so silence of
    the many voters of other languages is no evidence. The annotators are one more voter, who never
    abstains and can err. Voters that the classes leave correlated share their say where they fire together.
    """
    votes = votes.astype(np.float32, copy=False)
    rows, voters = np.nonzero(votes)  # few voters fire on a text, so the sums run over these places only
    together = (votes.T @ votes).astype(float)
    posterior = np.where(votes.any(axis=1), 0.9, 0.05)
    weight = np.ones(len(rows))
    for turn in range(turns):
        classes = np.stack([posterior, 1 - posterior])
        fired = np.stack([np.bincount(voters, c[rows], votes.shape[1]) for c in classes])
        rates = (fired + 0.05) / (classes.sum(axis=1, keepdims=True) + 1)
        toxic, clean = rates
        if turn % 10 == 5:
            # products of what the classes leave unexplained, votes - classes.T @ rates, without that matrix
            explained = fired.T @ rates
            left = (together - explained - explained.T + rates.T @ (classes @ classes.T) @ rates) / len(votes)
            spread = np.sqrt(np.maximum(left.diagonal(), 0)) + 1e-9
            related = np.abs(left / np.outer(spread, spread))
            np.fill_diagonal(related, 0)
            weight = 1 / (1 + _shared(votes, rows, voters, np.where(related > 0.2, related, 0)))
        right = np.clip((posterior @ marks + (1 - posterior) @ (1 - marks)) / len(marks), 0.5, 0.99)
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        belief = np.bincount(rows, weight * np.log(toxic / clean)[voters], len(votes)) + (2 * marks - 1) * np.log(right / (1 - right))
        updated = _sigmoid(belief + np.log(prior / (1 - prior)))
        done = np.abs(updated - posterior).max() < 1e-6
        posterior = updated
        if done and turn > 5:
            break
    return posterior


def _shared(votes: np.ndarray, rows: np.ndarray, voters: np.ndarray, related: np.ndarray) -> np.ndarray:
    """For every vote, how far the other votes on its row are related to it, a block of rows at a time."""
    found = np.empty(len(rows))
    for start in range(0, len(votes), BLOCK_ROWS):
        here = slice(*np.searchsorted(rows, [start, start + BLOCK_ROWS]))
        found[here] = (votes[start : start + BLOCK_ROWS] @ related)[rows[here] - start, voters[here]]
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def train_classifier(votes: np.ndarray, target: np.ndarray, turns: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, with a wide normal prior on the weights.

    Rows without any vote are alike, so they enter as one weighted row. Sums run over blocks of rows.
    """
    fired = votes.any(axis=1)
    quiet = ~fired
    rows = np.ones((fired.sum() + 1, votes.shape[1] + 1), np.float32)
    rows[:-1, :-1], rows[-1, :-1] = votes[fired], 0
    count = np.append(np.ones(fired.sum()), quiet.sum())
    soft = np.append(target[fired], target[quiet].mean() if quiet.any() else 0)
    penalty = np.append(np.full(votes.shape[1], 1 / 16), 1e-3)
    weights = np.zeros(rows.shape[1])
    for _ in range(turns):
        slope, bend = -penalty * weights, np.diag(penalty)
        for start in range(0, len(rows), BLOCK_ROWS):
            here = slice(start, start + BLOCK_ROWS)
            part = rows[here].astype(float)
            guess = _sigmoid(part @ weights)
            slope = slope + part.T @ (count[here] * (soft[here] - guess))
            bend = bend + (part * (count[here] * guess * (1 - guess) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 4 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit(sample: DataFrame) -> ToxicityModel:
    """A model from labelled rows (``body`` binary, ``label`` 0 or 1); without any it calls nothing toxic."""
    voters = mine_voters(sample)
    known = {t: i for i, t in enumerate(voters)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TermIndex(known)
        for batch in batches:
            fired = [sorted(index.fired(body)) for body in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), batch.column(1)], ["fired", "label"])

    rows = sample.select("body", "label").mapInArrow(vote, "fired array<int>, label int").toPandas()
    if not len(rows) or not known:
        return ToxicityModel({}, np.zeros(0), -5.0)
    votes = np.zeros((len(rows), len(known)), np.float32)
    for i, fired in enumerate(rows["fired"]):
        votes[i, list(fired)] = 1
    posterior = label_model(votes, rows["label"].to_numpy(float))
    weights, intercept = train_classifier(votes, posterior)
    return ToxicityModel(known, weights, intercept)


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, as a column."""

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TermIndex(model.known)
        weights = model.weights.tolist()
        for bodies in parts:
            sums = [model.intercept + sum(weights[i] for i in index.fired(body)) for body in bodies]
            yield pd.Series(_sigmoid(np.array(sums, float)))

    return scored(F.coalesce(text, F.lit("")).cast("binary"))


def learn(spark: SparkSession, tables: str) -> ToxicityModel:
    """The model fitted on a bounded sample of the labelled documents that are not held out."""
    return fit(labelled_sample(spark, tables, "toxic", SAMPLE_ROWS))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those never used for learning."""
    model = learn(spark, tables)
    docs = read_table(spark, tables, "documents")
    scored = docs.select("doc_id", (~learnable("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
