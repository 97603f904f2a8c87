"""Fitting and scoring over tables.

Fits are distributed MLlib estimators on a vector column (each iteration is one aggregate over the
partitions). Scoring with a model trained elsewhere goes through ``batch_predict``: the caller gives
a factory returning a NumPy batch function, which runs on Arrow batches inside ``mapInArrow``, so no
row crosses into Python one at a time and nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.slices import slices


def _vectorized(df: DataFrame, features: str) -> DataFrame:
    if "features_vec" in df.columns:
        return df
    return df.withColumn("features_vec", array_to_vector(F.col(features)))


def fit_classifier(
    train: DataFrame, features: str, label: str, kind: str = "logistic", layers: list[int] | None = None, max_iter: int = 100, seed: int = 7, reg: float = 0.0
):
    """Fit a classifier on an array<double> feature column; returns a PipelineModel."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier

    data = _vectorized(train, features).withColumn("_label", F.col(label).cast("double"))
    if kind == "mlp":
        est = MultilayerPerceptronClassifier(
            featuresCol="features_vec", labelCol="_label", layers=layers, maxIter=max_iter, seed=seed, blockSize=256
        )
    else:
        est = LogisticRegression(featuresCol="features_vec", labelCol="_label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[est]).fit(data)


def fit_regressor(train: DataFrame, features: str, target: str, max_iter: int = 100):
    """Least-squares linear regression on an array<double> feature column; returns a PipelineModel."""
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import LinearRegression

    data = _vectorized(train, features).withColumn("_target", F.col(target).cast("double"))
    est = LinearRegression(featuresCol="features_vec", labelCol="_target", maxIter=max_iter, regParam=0.0, solver="normal")
    return Pipeline(stages=[est]).fit(data)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def accuracy_by(df: DataFrame, by: list[str], label: str, predicted: str) -> DataFrame:
    """Rows and percentage of rows whose prediction equals the label, per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.count_if(F.col(label) == F.col(predicted)) / F.count(F.lit(1))).alias("accuracy"),
    )


def batch_predict(
    df: DataFrame,
    features: str,
    make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]],
    keep: list[str],
    width: int,
    out_col: str = "logits",
) -> DataFrame:
    """Run a caller's batch predictor over every row: Arrow batches of the fixed-width ``features``
    array become an (n, width) matrix, and the predictor's (n, k) output becomes ``out_col``.

    ``make_predictor`` is called once per task, so a model is loaded once per partition, not per row.
    """
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = make_predictor()
        for batch in slices(batches, 256):
            if batch.num_rows == 0:
                continue
            feats = batch.column(batch.schema.get_field_index(features))
            flat = np.asarray(feats.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            x = flat.reshape(batch.num_rows, width)
            y = np.asarray(predict(x), dtype=np.float64)
            k = y.shape[1]
            offsets = pa.array(np.arange(0, (batch.num_rows + 1) * k, k, dtype=np.int32))
            logits = pa.ListArray.from_arrays(offsets, pa.array(y.reshape(-1)))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [logits]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out_col])

    return df.select(*keep, features).mapInArrow(run, schema)


def argmax(vec) -> "F.Column":
    """0-based index of the largest entry, first on ties."""
    return (F.array_position(vec, F.array_max(vec)) - 1).cast("long")


def predict_sequences(
    df: DataFrame,
    keep: list[str],
    ids: str,
    make_predictor: Callable[[], Callable[[list[np.ndarray]], np.ndarray]],
    n_classes: int,
    out_col: str = "logits",
) -> DataFrame:
    """Run a caller's predictor over variable-length id sequences, one Arrow batch at a time.

    The predictor receives a list of int64 arrays and returns an (n, n_classes) matrix.
    """
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = make_predictor()
        for batch in slices(batches, 1024):
            if batch.num_rows == 0:
                continue
            col = batch.column(batch.schema.get_field_index(ids))
            lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
            values = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.int64)
            seqs = np.split(values, np.cumsum(lengths)[:-1])
            y = np.asarray(predict(seqs), dtype=np.float64).reshape(batch.num_rows, n_classes)
            offs = pa.array(np.arange(0, (batch.num_rows + 1) * n_classes, n_classes, dtype=np.int32))
            logits = pa.ListArray.from_arrays(offs, pa.array(y.reshape(-1)))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [logits]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out_col])

    return df.select(*keep, ids).mapInArrow(run, schema)


def sinusoid_text_model():
    """A fixed three-class text model: logit k is the mean over positions of sin((k+1) * id / 1000);
    an empty sequence scores 0 for every class."""

    def predict(seqs: list[np.ndarray]) -> np.ndarray:
        k = np.arange(1, 4, dtype=np.float64)
        out = np.zeros((len(seqs), 3))
        for i, s in enumerate(seqs):
            if len(s):
                out[i] = np.sin(np.outer(s.astype(np.float64) / 1000.0, k)).mean(axis=0)
        return out

    return predict


def linear_digit_model():
    """A fixed ten-class linear model over 784 inputs: weight (k, i) = sin(k + i/100) / 784."""
    k = np.arange(10, dtype=np.float64)[:, None]
    i = np.arange(784, dtype=np.float64)[None, :]
    w = np.sin(k + i / 100.0) / 784.0

    def predict(x: np.ndarray) -> np.ndarray:
        return x @ w.T

    return predict


def greedy_generate(
    df: DataFrame,
    keep: list[str],
    src: str,
    make_model: Callable[[], Callable[[list[np.ndarray], list[list[int]]], np.ndarray]],
    sos: int,
    eos: int,
    max_steps: int = 70,
    out_col: str = "generated",
    chunk_rows: int = 256,
) -> DataFrame:
    """Translate each source id sequence with a caller's next-token model, greedily.

    Every output starts with ``sos``; at each step the model scores the next token for all unfinished
    rows of a chunk at once and the likeliest is appended, until ``eos`` or ``max_steps`` generated
    tokens. The model returns either scores of shape (rows, vocabulary) or the chosen token ids of
    shape (rows,). Rows go to the model in chunks of ``chunk_rows``, which bounds the score matrix a
    task holds. The model factory runs once per task (load weights there, e.g. from storage).
    """
    in_schema = df.select(*keep).schema
    schema = T.StructType([*in_schema.fields, T.StructField(out_col, T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        for batch in slices(batches, 4 * chunk_rows):
            if batch.num_rows == 0:
                continue
            col = batch.column(batch.schema.get_field_index(src))
            lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
            values = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.int64)
            sources = np.split(values, np.cumsum(lengths)[:-1])
            outs = [[sos] for _ in range(batch.num_rows)]
            for start in range(0, batch.num_rows, chunk_rows):
                live = list(range(start, min(start + chunk_rows, batch.num_rows)))
                for _ in range(max_steps):
                    if not live:
                        break
                    scores = np.asarray(model([sources[i] for i in live], [outs[i] for i in live]))
                    nxt = scores if scores.ndim == 1 else scores.argmax(axis=1)
                    still = []
                    for row, tok in zip(live, nxt.tolist()):
                        outs[row].append(int(tok))
                        if int(tok) != eos:
                            still.append(row)
                    live = still
            gen = pa.array(outs, type=pa.list_(pa.int64()))
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [gen]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out_col])

    return df.select(*keep, src).mapInArrow(run, schema)


def aligned_dictionary_model(dictionary: DataFrame, vocab_size: int, unk: int, eos: int, max_bytes: int = 1 << 28):
    """Factory of a position-aligned next-token model from a table (src_id, tgt_id): the token after a
    prefix of length t is the dictionary translation of source token t, and the end marker once the
    source is used up. Every executor gets the table once, as 8 bytes per source id; a table of more than
    ``max_bytes`` is refused."""
    top = dictionary.agg(F.max("src_id")).first()[0]
    size = 1 if top is None else top + 1
    if 8 * size > max_bytes:
        raise ValueError(f"a dictionary over {size} source ids takes more than {max_bytes} bytes on every executor")
    table = dictionary.select("src_id", "tgt_id").toArrow()
    translations = np.full(size, unk, dtype=np.int64)
    translations[table.column("src_id").to_numpy()] = table.column("tgt_id").to_numpy()
    shared = dictionary.sparkSession.sparkContext.broadcast(translations)

    def factory():
        dense = shared.value

        def model(sources: list[np.ndarray], prefixes: list[list[int]]) -> np.ndarray:
            """The chosen next token of every row (ids below ``vocab_size``)."""
            out = np.full(len(sources), eos, dtype=np.int64)
            for r, (s, p) in enumerate(zip(sources, prefixes)):
                t = len(p) - 1
                if t < len(s):
                    src = int(s[t])
                    out[r] = dense[src] if 0 <= src < len(dense) else unk
            if len(out) and out.max() >= vocab_size:
                raise ValueError(f"token id {out.max()} is outside the vocabulary of {vocab_size}")
            return out

        return model

    return factory
