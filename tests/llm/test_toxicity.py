"""Toxicity scores: accuracy on held-out documents, the label model on drawn votes, odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_documents(spark, folder):
    scored = toxicity.score_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "toxic", "score").toPandas()
    hit = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert hit >= 0.85 * (rows.toxic == 1).sum()  # some junk texts are labelled toxic without cause
    assert hit >= 0.9 * (rows.predicted == 1).sum()
    assert rows.score.between(0, 1).all()


def test_label_model_corrects_wrong_marks():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.15
    group = rng.integers(0, 3, 4000)[:, None] == np.repeat(np.arange(3), 4)  # each language has its own voters
    votes = rng.random((4000, 12)) < np.where(truth[:, None] & group, 0.7, 0.0005)
    votes = np.hstack([votes, votes[:, :1], votes[:, :1]])  # two copies of one voter
    marks = (truth ^ (rng.random(4000) < 0.1)).astype(float)
    posterior = toxicity.label_model(votes, marks)
    heard = votes.any(axis=1)
    assert ((posterior > 0.5) == truth)[heard].mean() > 0.95 > 0.93 > (marks == truth)[heard].mean()


def test_odd_rows(spark):
    # Insults made up for this test.
    bodies = [(b"you zorgle fool", 1)] * 8 + [(b"a fine day", 0)] * 30 + [(None, 0), (b"", 0)]
    sample = spark.createDataFrame(bodies, "body binary, label int")
    model = toxicity.fit(sample)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Zorgle!"), (4, "a fine day " * 50000)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(model, F.col("text")).alias("s")).collect()}
    assert got[1] == got[2] < 0.5 and got[4] < 0.5 < got[3]
    nothing = toxicity.fit(sample.limit(0))
    assert docs.filter(toxicity.score(nothing, F.col("text")) >= 0.5).count() == 0
