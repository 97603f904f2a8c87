"""Sequence operators: padding within batches, packing and unpacking, masks, target shifting,
end-marker truncation, embedding lookup and position features.

Windows here are always partitioned by a batch (a few hundred rows at most), never by the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.slices import finder, slices
from kiln.operators.text import numbered, pad_to


def pad_in_batch(df: DataFrame, ids: str, batch_cols: list[str], pad_id: int, out: str) -> DataFrame:
    """Right-pad ``ids`` with ``pad_id`` to the longest sequence of the same batch.

    The batch maxima are an aggregate (one row per batch) joined back, rather than a window, so the
    sequences themselves are not shuffled by batch when the maxima are small enough for adaptive
    execution to broadcast them; beyond that size the join falls back to a shuffle.
    """
    longest = df.groupBy(*batch_cols).agg(F.max(F.size(F.col(ids))).alias("_longest"))
    joined = df.join(longest, [df[c].eqNullSafe(longest[c]) for c in batch_cols])
    for c in batch_cols:
        joined = joined.drop(longest[c])
    return joined.withColumn(out, pad_to(F.col(ids), F.col("_longest"), pad_id)).drop("_longest")


def padding_mask(ids: Column, pad_id: int) -> Column:
    """True where the id is not padding."""
    return F.transform(ids, lambda t: t != F.lit(pad_id))


def causal_mask(ids: Column, pad_id: int) -> Column:
    """T x T booleans: cell (i, j) is true when j <= i and id j is not padding."""
    keep = F.transform(ids, lambda t: t != F.lit(pad_id))
    return F.transform(ids, lambda _, i: F.transform(keep, lambda k, j: (j <= i) & k))


def shift_targets(ids: Column) -> tuple[Column, Column]:
    """Decoder input (all but the last id) and expected output (all but the first)."""
    n = F.greatest(F.size(ids) - 1, F.lit(0))
    return F.slice(ids, 1, n), F.slice(ids, 2, n)


def truncate_at_eos(ids: Column, eos: int) -> Column:
    """Drop the first element, then cut before the first ``eos`` after it (keep all when none)."""
    rest = F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))
    pos = F.array_position(rest, F.lit(eos))
    return F.when(pos > 0, F.slice(rest, 1, pos - 1)).otherwise(rest)


def add_positions(vectors: Column, d_model: int) -> Column:
    """Add sin(pos / 10000^(2i/d)) to dimension 2i and the cosine to 2i+1; pos counts from 0."""

    def per_position(vec, pos):
        def per_dim(x, j):
            angle = pos.cast("double") / F.pow(F.lit(10000.0), (j - F.pmod(j, F.lit(2))).cast("double") / F.lit(float(d_model)))
            return x + F.when(F.pmod(j, F.lit(2)) == 0, F.sin(angle)).otherwise(F.cos(angle))

        return F.transform(vec, per_dim)

    return F.transform(vectors, per_position)


EMBEDDING_BROADCAST_BYTES = 256 << 20


def _embed_in_place(df: DataFrame, key: list[str], ids: str, table: DataFrame, pad_id: int | None, dim: int, out: str) -> DataFrame:
    """Vectors gathered inside each task from a broadcast (size-checked) id-to-vector matrix."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql import types as T

    t = table.select("token_id", F.col("vector").cast("array<double>").alias("vector")).toArrow()
    token_ids = t.column("token_id").combine_chunks()
    matrix = np.asarray(pc.list_flatten(t.column("vector").combine_chunks()).to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dim)
    shared = df.sparkSession.sparkContext.broadcast((token_ids, matrix))
    schema = T.StructType([*df.select(*key).schema.fields, T.StructField(out, T.ArrayType(T.ArrayType(T.DoubleType())))])

    def run(batches):
        known, vectors = shared.value
        find = finder(known)
        for batch in slices(batches, 256):
            col = batch.column(batch.schema.get_field_index(ids))
            lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False).astype(np.int32)
            flat = pc.list_flatten(col)
            found = find(flat)
            rows = pa.array(found, mask=found < 0)
            is_pad = pc.equal(flat, pad_id) if pad_id is not None else pa.array(np.zeros(len(flat), dtype=bool))
            missing = pc.and_(pc.is_null(rows), pc.invert(pc.fill_null(is_pad, False)))
            if pc.any(missing).as_py():
                bad = pc.filter(flat, missing)[0].as_py()
                raise ValueError(f"embedding_lookup: unknown id {bad}")
            picked = vectors[pc.fill_null(rows, 0).to_numpy(zero_copy_only=False)]
            picked[pc.fill_null(is_pad, False).to_numpy(zero_copy_only=False)] = 0.0
            inner_offsets = pa.array(np.arange(0, (len(flat) + 1) * dim, dim, dtype=np.int32))
            inner = pa.ListArray.from_arrays(inner_offsets, pa.array(picked.reshape(-1), type=pa.float64()))
            offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
            np.cumsum(lengths, out=offsets[1:])
            outer = pa.ListArray.from_arrays(pa.array(offsets), inner)
            cols = [batch.column(batch.schema.get_field_index(c)) for c in key] + [outer]
            yield pa.RecordBatch.from_arrays(cols, names=[*key, out])

    return df.select(*key, ids).mapInArrow(run, schema)


def embedding_lookup(df: DataFrame, key: list[str], ids: str, table: DataFrame, pad_id: int | None, dim: int, out: str) -> DataFrame:
    """Replace each id by its vector from ``table`` (token_id, vector); ``pad_id`` gives zeros and an
    id missing from the table fails the job.

    A table within the broadcast bound is gathered inside each task, so rows never move. A larger
    one is joined: the padding id, the hottest key by far, is resolved without the join and the rest
    is shuffled by id, then regrouped per row.
    """
    if table.count() * 8 * (dim + 1) <= EMBEDDING_BROADCAST_BYTES:
        return _embed_in_place(df, key, ids, table, pad_id, dim, out)
    stored = numbered(df.select(*key, F.col(ids).alias("_ids")))
    exploded = stored.select("_row", F.posexplode("_ids").alias("_pos", "_id"))
    real = exploded.filter(~F.col("_id").eqNullSafe(F.lit(pad_id)))
    lookup = table.select(F.col("token_id").alias("_id"), F.col("vector").alias("_v"))
    found = real.join(lookup, "_id", "left").withColumn(
        "_v", F.when(F.col("_v").isNull(), F.raise_error(F.concat(F.lit("embedding_lookup: unknown id "), F.col("_id").cast("string")))).otherwise(F.col("_v"))
    )
    zeros = F.array(*[F.lit(0.0) for _ in range(dim)])
    padded = exploded.filter(F.col("_id").eqNullSafe(F.lit(pad_id))).withColumn("_v", zeros)
    vectors = F.struct("_pos", F.col("_v").cast("array<double>").alias("_v"))
    grouped = found.unionByName(padded).groupBy("_row").agg(F.sort_array(F.collect_list(vectors)).alias("_s"))
    sequence = F.coalesce(F.col("_s._v"), F.array().cast("array<array<double>>"))
    return stored.join(grouped, "_row", "left").select(*key, sequence.alias(out))


def pack(df: DataFrame, batch: str, key: str, ids: str, value: str = "token_id") -> DataFrame:
    """Time-major packing: one row per (batch, t, seq) for t < length; seq orders the batch's
    sequences by length descending then key; live = sequences of the batch longer than t. The
    elements (ids or whole frames) keep their type in ``value``."""
    w = Window.partitionBy(batch).orderBy(F.size(F.col(ids)).desc(), F.col(key))
    lengths = F.collect_list(F.size(F.col(ids))).over(Window.partitionBy(batch))
    ordered = df.select(batch, key, ids, (F.row_number().over(w) - 1).cast("int").alias("seq"), lengths.alias("_lens"))
    exploded = ordered.select(batch, key, "seq", "_lens", F.posexplode(F.col(ids)).alias("t", "_value"))
    return exploded.select(
        batch,
        F.col("t").cast("int").alias("t"),
        "seq",
        key,
        F.col("_value").alias(value),
        F.size(F.filter(F.col("_lens"), lambda n: n > F.col("t"))).cast("int").alias("live"),
    )


def unpack(packed: DataFrame, batch: str, key: str, pad_id: int) -> DataFrame:
    """Inverse of ``pack``: per (batch, key) the length and the tokens in t order, right-padded to the
    batch's longest."""
    grouped = packed.groupBy(batch, key).agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.sort_array(F.collect_list(F.struct("t", "token_id"))).alias("_s")
    )
    tokens = F.transform(F.col("_s"), lambda s: s["token_id"])
    longest = F.max("length").over(Window.partitionBy(batch))
    return grouped.select(batch, key, "length", pad_to(tokens, longest, pad_id).alias("padded"))



def fit_frame_scaler(train: DataFrame, frames: str) -> DataFrame:
    """Per feature position: mean and population variance over every frame of every training row.

    Frames are exploded and aggregated by feature index, so a long sequence is spread over tasks and
    the result has one row per feature.
    """
    flat = train.select(F.explode(F.col(frames)).alias("_f")).select(F.posexplode(F.col("_f")).alias("feature", "_v"))
    return flat.groupBy("feature").agg(F.avg("_v").alias("mean"), F.var_pop("_v").alias("var"))


def apply_frame_scaler(df: DataFrame, frames: str, stats: DataFrame) -> DataFrame:
    """Scale every frame of ``frames`` feature-wise: (x - mean) / sqrt(var), or x - mean when the
    variance is 0. The statistics become two arrays in a one-row broadcast table."""
    row = stats.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("feature", "mean"))), lambda s: s["mean"]).alias("_means"),
        F.transform(F.sort_array(F.collect_list(F.struct("feature", "var"))), lambda s: s["var"]).alias("_vars"),
    )

    def scale(frame):
        centred = F.zip_with(frame, F.col("_means"), lambda x, m: x - m)
        return F.zip_with(centred, F.col("_vars"), lambda c, v: F.when(v == 0, c).otherwise(c / F.sqrt(v)))

    scaled = df.crossJoin(F.broadcast(row)).withColumn(frames, F.transform(F.col(frames), scale))
    return scaled.drop("_means", "_vars")
