"""A naive Bayes text classifier that is a table: one row per token of the training texts.

Fitting counts tokens per class; scoring joins a text's tokens with their weights and sums them. No vocabulary meets in
one place and no two tokens share a weight, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.text import row_token_counts
from kiln.session import materialize


@dataclass(frozen=True)
class TokenBayes:
    """``weights`` holds for each token the logarithm of its share in every class, in the order of ``classes``."""

    weights: DataFrame
    classes: list
    priors: list[float]

    def predict(self, texts: DataFrame, key: str, tokens: str) -> DataFrame:
        """``texts`` with the likeliest class as ``predicted``; equal scores go to the first class.

        ``key`` tells the rows apart. Tokens that no training text had say nothing, so a text without any known token
        gets the most frequent class.
        """
        counts = row_token_counts(texts.select(F.col(key).alias("_key"), F.col(tokens).alias("_tokens")), ["_key"], "_tokens")
        places = range(len(self.classes))
        found = counts.join(self.weights, "token").groupBy("_key").agg(*[F.sum(F.col("n") * F.col("shares")[i]).alias(f"_s{i}") for i in places])
        scores = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) + F.lit(self.priors[i]) for i in places])
        names = F.array(*map(F.lit, self.classes))
        scored = texts.join(found, texts[key] == found["_key"], "left")
        return scored.withColumn("predicted", names[F.array_position(scores, F.array_max(scores)).cast("int") - 1]).select(*texts.columns, "predicted")


def fit_token_bayes(train: DataFrame, tokens: str, label: str, path: str, smoothing: float = 1.0) -> TokenBayes:
    """Fit on the rows with a ``label``, of which there must be few different ones. The weights are written to ``path``."""
    known = train.filter(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.col(tokens).alias("tokens"))
    rows = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not rows:
        raise ValueError(f"no row has a value in {label}")
    classes = sorted(rows)
    per_class = [F.count_if(F.col("label") == c).alias(f"n{i}") for i, c in enumerate(classes)]
    counts = materialize(known.select("label", F.explode("tokens").alias("token")).filter("token IS NOT NULL").groupBy("token").agg(*per_class), f"{path}/counts")
    size, *totals = counts.agg(F.count("*"), *[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(classes))]).first()
    shares = [F.log((F.col(f"n{i}") + smoothing) / F.lit(total + smoothing * max(size, 1))) for i, total in enumerate(totals)]
    weights = materialize(counts.select("token", F.array(*shares).alias("shares")), f"{path}/weights")
    every = sum(rows.values())
    return TokenBayes(weights, classes, [log(rows[c] / every) for c in classes])
