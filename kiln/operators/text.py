"""Token statistics, vocabularies and id encoding/decoding over a corpus table.

A vocabulary is a DataFrame (token, token_id, freq), never a driver dictionary. Encoding explodes
tokens with their positions, looks their ids up with a join and regroups per row. A vocabulary whose
bytes are under a fixed limit is looked up inside the tasks instead, with the same result; beyond it the most
frequent tokens (the hot keys of the join) are broadcast and the rest go through a shuffle join, so
no single task receives every occurrence of a frequent word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.plans.ranking import rank_by_order
from kiln.operators.slices import finder, slices
from kiln.session import checkpoint_dir

BROADCAST_BYTES = 64 << 20
HOT_TOKENS = 20_000


def row_token_counts(rows: DataFrame, keep: list[str], tokens: str) -> DataFrame:
    """``keep``, token, n: every different token of each row with its occurrences there.

    Equal tokens stand side by side once a row's tokens are sorted, so a task counts them row by row and holds no
    more than one row, however many rows it reads.
    """
    ordered = rows.select(*keep, F.sort_array(F.col(tokens)).alias("_sorted"))
    places = F.sequence(F.lit(0), F.greatest(F.size("_sorted") - 1, F.lit(0)))
    first = lambda i: (i == 0) | ~F.get("_sorted", i).eqNullSafe(F.get("_sorted", i - 1))
    starts = ordered.select(*keep, "_sorted", F.filter(places, first).alias("_starts"))
    end = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_sorted"))
    runs = F.transform("_starts", lambda i, k: F.struct(F.get("_sorted", i).alias("token"), (end(k) - i).cast("long").alias("n")))
    return starts.select(*keep, F.explode(runs).alias("_run")).select(*keep, "_run.token", "_run.n").filter(F.col("n") > 0)


def token_counts(docs: DataFrame, key: list[str], tokens: str) -> DataFrame:
    """(token, freq, docs): occurrences over all documents and documents containing the token.

    Rows with the same ``key`` are one document. Only the tokens of such rows are told apart by document; those of
    all others are added up per token at once, so a task holds one entry per token, not one per document and token.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy(*key)) == 1
    marked = docs.select(*key, F.col(tokens).alias("_tokens")).withColumn("_alone", alone)
    document = [F.when(~F.col("_alone"), F.col(k)).alias(f"_key{i}") for i, k in enumerate(key)]
    counts = row_token_counts(marked, [*key, "_alone"], "_tokens").groupBy("token", "_alone", *document)
    counts = counts.agg(F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    documents = F.sum(F.when(F.col("_alone"), F.col("_rows")).otherwise(1))
    return counts.groupBy("token").agg(F.sum("_n").cast("long").alias("freq"), documents.cast("long").alias("docs"))


def _with_specials(ranked: DataFrame, specials: list[str]) -> DataFrame:
    spark = ranked.sparkSession
    special_rows = spark.createDataFrame([(t, i) for i, t in enumerate(specials)], "token string, token_id long").withColumn(
        "freq", F.lit(None).cast("long")
    )
    # a corpus token spelled like a special token is ordinary only when it is not already special
    body = ranked.filter(~F.col("token").isin(specials)) if specials else ranked
    return special_rows.unionByName(body)


def vocab_by_frequency(counts: DataFrame, specials: list[str], min_freq: int = 1) -> DataFrame:
    """Ids after ``specials`` by descending freq, ties by ascending code-point order of the token."""
    kept = counts.filter(F.col("freq") >= min_freq).filter(~F.col("token").isin(specials)).select("token", "freq")
    ranked = rank_by_order(kept, [F.col("freq").desc(), F.col("token").asc()], name="_r")
    ranked = ranked.select("token", (F.col("_r") + len(specials)).alias("token_id"), "freq")
    return _with_specials(ranked, specials)


def vocab_first_seen(docs: DataFrame, order_col: str, tokens: str, specials: list[str], min_freq: int = 2) -> DataFrame:
    """Ids after ``specials`` in order of first occurrence by (order_col, position), freq >= min_freq."""
    exploded = docs.select(F.col(order_col).alias("_o"), F.posexplode(F.col(tokens)).alias("_p", "token"))
    firsts = (
        exploded.filter(~F.col("token").isin(specials))
        .groupBy("token")
        .agg(F.count(F.lit(1)).cast("long").alias("freq"), F.min(F.struct("_o", "_p")).alias("_first"))
        .filter(F.col("freq") >= min_freq)
        .select("token", "freq", F.col("_first._o").alias("_o"), F.col("_first._p").alias("_p"))
    )
    ranked = rank_by_order(firsts, ["_o", "_p"], name="_r")
    ranked = ranked.select("token", (F.col("_r") + len(specials)).alias("token_id"), "freq")
    return _with_specials(ranked, specials)


def _fits_in_tasks(vocab: DataFrame) -> bool:
    size = vocab.agg(F.sum(F.octet_length("token") + 16)).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique ``_row``, stored so that a task that runs again finds the same numbers."""
    checkpoint_dir(df.sparkSession)
    return df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _lookup(exploded: DataFrame, vocab: DataFrame, token_col: str, id_col: str) -> DataFrame:
    """Left-join ids onto exploded tokens: the most frequent tokens by broadcast, the rest by a shuffle."""
    lookup = vocab.select(F.col("token").alias(token_col), F.col("token_id").alias(id_col), "freq")
    hot = lookup.filter(F.col("freq").isNotNull()).orderBy(F.col("freq").desc(), F.col(token_col)).limit(HOT_TOKENS)
    marked = exploded.join(F.broadcast(hot.select(token_col, F.col(id_col).alias("_hot"))), token_col, "left")
    hits = marked.filter(F.col("_hot").isNotNull()).withColumnRenamed("_hot", id_col)
    rest = marked.filter(F.col("_hot").isNull()).drop("_hot").join(lookup.drop("freq"), token_col, "left")
    return hits.unionByName(rest)


def _encode_in_place(docs: DataFrame, key: list[str], tokens: str, vocab: DataFrame, unk_id: int, out: str, carry: list[str]) -> DataFrame:
    """Token ids looked up inside each task with Arrow's vectorized hash lookup against a broadcast
    copy of the (size-checked) vocabulary: no explode, no shuffle, rows stay where they are."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql import types as T

    table = vocab.select("token", "token_id").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((table.column("token").combine_chunks(), table.column("token_id").combine_chunks()))
    keep = [*key, *carry]
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField(out, T.ArrayType(T.LongType()))])

    def run(batches):
        words, ids = shared.value
        find, ids = finder(words), ids.to_numpy(zero_copy_only=False)
        for batch in slices(batches, 1024):
            col = batch.column(batch.schema.get_field_index(tokens))
            lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False).astype(np.int32)
            offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
            np.cumsum(lengths, out=offsets[1:])
            found = find(pc.list_flatten(col))
            coded = pa.array(np.where(found < 0, unk_id, ids[found]) if len(ids) else np.full(len(found), unk_id), pa.int64())
            encoded = pa.ListArray.from_arrays(pa.array(offsets), coded)
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [encoded]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out])

    return docs.select(*keep, tokens).mapInArrow(run, schema)


def token_encode(
    docs: DataFrame, key: list[str], tokens: str, vocab: DataFrame, unk_id: int, out: str = "token_ids", carry: list[str] = ()
) -> DataFrame:
    """Replace each token by its id (``unk_id`` when unknown); documents without tokens get [].

    ``carry`` columns ride along unchanged (one value per document). A vocabulary within the broadcast
    bound is looked up inside each task; a larger one goes through the join plan, with its most
    frequent tokens broadcast and the rest shuffled.
    """
    carry = list(carry)
    if _fits_in_tasks(vocab):
        return _encode_in_place(docs, key, tokens, vocab, unk_id, out, carry)
    rows = numbered(docs.select(*key, *carry, F.col(tokens).alias("_tokens")))
    exploded = rows.select("_row", F.posexplode("_tokens").alias("_pos", "_tok"))
    ided = _lookup(exploded, vocab, "_tok", "_id").withColumn("_id", F.coalesce("_id", F.lit(unk_id).cast("long")))
    grouped = ided.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_pos", "_id"))).alias("_s"))
    found = F.coalesce(F.col("_s._id"), F.array().cast("array<long>"))
    return rows.join(grouped, "_row", "left").select(*key, *carry, found.alias(out))


def _decode_in_place(df: DataFrame, key: list[str], ids: str, vocab: DataFrame, drop_tokens: list[str], unk: str, out: str) -> DataFrame:
    """Texts assembled inside each task from a broadcast (size-checked) id-to-token table."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql import types as T

    table = vocab.select("token_id", "token").toArrow()
    shared = df.sparkSession.sparkContext.broadcast((table.column("token_id").combine_chunks(), table.column("token").combine_chunks()))
    dropped = pa.array(list(drop_tokens), type=pa.string())
    schema = T.StructType([*df.select(*key).schema.fields, T.StructField(out, T.StringType())])

    def run(batches):
        known, words = shared.value
        find = finder(known)
        for batch in slices(batches, 1024):
            col = batch.column(batch.schema.get_field_index(ids))
            lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(col)
            found = find(flat)
            toks = pc.fill_null(pc.take(words, pa.array(found, mask=found < 0)), unk)
            keep = pc.invert(pc.is_in(toks, value_set=dropped)) if len(dropped) else pa.array(np.ones(len(toks), dtype=bool))
            owner = np.repeat(np.arange(len(lengths)), lengths)
            kept_owner = owner[keep.to_numpy(zero_copy_only=False)]
            counts = np.bincount(kept_owner, minlength=len(lengths)).astype(np.int32)
            offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
            np.cumsum(counts, out=offsets[1:])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pc.filter(toks, keep))
            text = pc.binary_join(lists, " ")
            cols = [batch.column(batch.schema.get_field_index(c)) for c in key] + [text]
            yield pa.RecordBatch.from_arrays(cols, names=[*key, out])

    return df.select(*key, ids).mapInArrow(run, schema)


def token_decode(df: DataFrame, key: list[str], ids: str, vocab: DataFrame, drop_tokens: list[str] = (), unk: str = "<unk>", out: str = "text") -> DataFrame:
    """Space-joined tokens of an id sequence; ``drop_tokens`` are removed wherever they occur; an id
    missing from the vocabulary reads as ``unk``; an empty result is ''.

    A vocabulary within the broadcast bound is applied inside each task; a larger one is joined.
    """
    if _fits_in_tasks(vocab):
        return _decode_in_place(df, key, ids, vocab, list(drop_tokens), unk, out)
    rows = numbered(df.select(*key, F.col(ids).alias("_ids")))
    exploded = rows.select("_row", F.posexplode("_ids").alias("_pos", "_id"))
    lookup = vocab.select(F.col("token_id").alias("_id"), F.col("token").alias("_tok"))
    joined = exploded.join(lookup, "_id", "left").withColumn("_tok", F.coalesce("_tok", F.lit(unk)))
    joined = joined.filter(~F.col("_tok").isin(list(drop_tokens)))
    grouped = joined.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_pos", "_tok"))).alias("_s"))
    text = F.coalesce(F.array_join("_s._tok", " "), F.lit(""))
    return rows.join(grouped, "_row", "left").select(*key, text.alias(out))


def pad_to(ids: Column, length: Column, pad_id: int) -> Column:
    """Right-pad an id array with ``pad_id`` to ``length``."""
    return F.concat(ids, F.array_repeat(F.lit(pad_id).cast("long"), F.greatest(length - F.size(ids), F.lit(0))))
