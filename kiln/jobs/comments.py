"""Jobs over scraped video comments: cleaning to a labelled text file, token statistics and
vocabularies, the tokenized sentiment dataset with padded batches, its sequence views, profiles of
the skewed video keys, exact random splits and per-epoch shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.arrays import sequence_lengths
from kiln.functions.random import seeded_bits
from kiln.functions.text import parse_label, tokenize
from kiln.operators import profile
from kiln.operators import sequences as seq
from kiln.operators import text as txt
from kiln.plans.ranking import rank_by_hash, rank_by_order
from kiln.plans.splits import epoch_shuffle as _epoch_shuffle
from kiln.plans.splits import random_split, stratified_split
from kiln.session import materialize, read_table, run_folder
from kiln.sources.files import NULL_MARK, read_labeled_csv, relative_path, write_labeled_csv
from kiln.sources.quoted_csv import csv_records

SPLIT_SEED = 2022
FREQ_SPECIALS = ["<unk>", "<pad>"]
UNK_ID, PAD_ID = 0, 1


def comments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comments")


def _distinct_comments(spark: SparkSession, base: str) -> DataFrame:
    """One row per comment_id: repeated rows are identical re-scraped copies."""
    return comments(spark, base).dropDuplicates(["comment_id"])


def clean_and_rejected(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Kept rows (comment_id, video_id, comment, likes, label, times) and rejected rows with a reason."""
    d = _distinct_comments(spark, base).withColumn("label", parse_label("sentiment"))
    reason = F.when(F.col("comment").isNull(), F.lit("missing_comment")).when(F.col("label").isNull(), F.lit("bad_label"))
    d = d.withColumn("reason", reason)
    return d.filter(F.col("reason").isNull()).drop("reason"), d.filter(F.col("reason").isNotNull())


def kept_comments(spark: SparkSession, base: str) -> DataFrame:
    return clean_and_rejected(spark, base)[0]


def comment_missing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw comment rows (repeats kept) missing the text or the sentiment label: the rows that cleaning
    will drop for a hole, listed before they are dropped."""
    from kiln.operators.rows import missing_rows

    raw = comments(spark, base).select("comment_id", "video_id", "comment", "sentiment", "scraped_at")
    return missing_rows(raw, ["comment", "sentiment"])


COMMENT_MISSING_ROWS_SQL = """
SELECT comment_id, video_id, comment, sentiment, scraped_at FROM comments WHERE comment IS NULL OR sentiment IS NULL
"""


def comment_csv_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned comment file: rows with a comment and a valid 0/1/2 sentiment label, one per comment id,
    text kept exactly. Writes missing-value counts of the raw input, rejected rows with reasons, the
    headed CSV (quoted, so line breaks, commas and quotes survive) and row counts per label; returns the
    rows read back from the CSV."""
    out = run_folder(spark, "comment_csv_clean")
    raw = comments(spark, base)
    profile.null_counts(raw, "comments").write.mode("overwrite").parquet(f"{out}/input_missing")
    kept, rejected = clean_and_rejected(spark, base)
    rejected.select("comment_id", "video_id", "comment", "sentiment", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    clean = kept.select("comment_id", "comment", "label")
    write_labeled_csv(clean, f"{out}/clean_csv")
    back = read_labeled_csv(spark, f"{out}/clean_csv", "comment_id long, comment string, label long")
    back = back.withColumn("comment", F.coalesce("comment", F.lit(NULL_MARK)))  # kept comments are never missing
    back.groupBy("label").count().write.mode("overwrite").parquet(f"{out}/label_counts")
    return back


COMMENT_CSV_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT ON (comment_id) * FROM comments),
l AS (SELECT comment_id, comment,
        TRY_CAST(regexp_replace(sentiment, '^[\\s\\p{Z}\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\p{Z}\\x{85}\\x{1C}-\\x{1F}]+$', '', 'g') AS DOUBLE) AS v
      FROM d)
SELECT comment_id, comment, CAST(v AS BIGINT) AS label FROM l
WHERE comment IS NOT NULL AND v IN (0, 1, 2) AND NOT isnan(v)
"""


def video_comment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per video (NULL as its own group): kept comments, counts per sentiment class and total likes.
    The aggregate combines map-side, so the one very large video is summed in parts."""
    kept = kept_comments(spark, base)
    return kept.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("label") == 0).alias("negative"),
        F.count_if(F.col("label") == 1).alias("neutral"),
        F.count_if(F.col("label") == 2).alias("positive"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
    )


VIDEO_COMMENT_PROFILE_SQL = (
    "WITH k AS (" + COMMENT_CSV_CLEAN_SQL.replace("SELECT comment_id, comment, CAST(v AS BIGINT) AS label FROM l", "SELECT video_id, likes, CAST(v AS BIGINT) AS label FROM l").replace(
        "l AS (SELECT comment_id, comment,", "l AS (SELECT comment_id, comment, video_id, likes,"
    )
    + """)
SELECT video_id, count(*) AS comments, count_if(label = 0) AS negative, count_if(label = 1) AS neutral,
       count_if(label = 2) AS positive, CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM k GROUP BY video_id"""
)


def approx_quantile_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per video and measure (likes, comment length in code points): exact count, min and max, and
    approximate quartiles whose rank error is at most 0.1% of the group's count."""
    d = _distinct_comments(spark, base)
    values = d.select(
        "video_id",
        F.explode(
            F.array(
                F.struct(F.lit("likes").alias("measure"), F.col("likes").cast("double").alias("value")),
                F.struct(F.lit("n_chars").alias("measure"), F.length("comment").cast("double").alias("value")),
            )
        ).alias("_m"),
    ).select("video_id", "_m.measure", "_m.value").filter(F.col("value").isNotNull())
    return profile.approx_quantile_profile(values, ["video_id"], "measure", "value", rel_error=0.001)


def group_nonnull_counts(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL count of every comment column per raw sentiment value (class sizes before cleaning)."""
    return profile.group_nonnull_counts(comments(spark, base), "sentiment")


GROUP_NONNULL_COUNTS_SQL = """
SELECT sentiment, c AS "column", CAST(n AS BIGINT) AS nonnull FROM (
  SELECT sentiment, count(comment_id) AS comment_id, count(video_id) AS video_id, count(comment) AS comment,
         count(likes) AS likes, count(published_at) AS published_at, count(scraped_at) AS scraped_at
  FROM comments WHERE sentiment IS NOT NULL GROUP BY sentiment)
UNPIVOT (n FOR c IN (comment_id, video_id, comment, likes, published_at, scraped_at))
"""


# ---------------------------------------------------------------- tokens and vocabularies


def _token_docs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct comments with text, tokenized."""
    d = _distinct_comments(spark, base).filter(F.col("comment").isNotNull())
    return d.select("comment_id", tokenize("comment").alias("tokens"))


def token_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Tokens seen at least twice in the comment corpus, with occurrences and containing comments."""
    return txt.token_counts(_token_docs(spark, base), ["comment_id"], "tokens").filter(F.col("freq") >= 2)


def _frequency_vocab(docs: DataFrame) -> DataFrame:
    return txt.vocab_by_frequency(txt.token_counts(docs, ["comment_id"], "tokens"), FREQ_SPECIALS)


def vocab_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary of the comment corpus: '<unk>' 0, '<pad>' 1, then tokens by descending frequency,
    ties by code-point order."""
    return _frequency_vocab(_token_docs(spark, base))


def sentiment_dataset(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The tokenized sentiment dataset and its vocabulary, both written under ``out``."""
    kept = kept_comments(spark, base).select("comment_id", "label", tokenize("comment").alias("tokens"))
    kept = materialize(kept, f"{out}/tokens")
    vocab = materialize(_frequency_vocab(kept), f"{out}/vocab")
    encoded = txt.token_encode(kept, ["comment_id"], "tokens", vocab, UNK_ID, carry=["label"])
    split = stratified_split(encoded, ["comment_id"], "label", 0.2, SPLIT_SEED)
    split = materialize(split, f"{out}/split")
    train = rank_by_hash(split.filter(F.col("split") == "train"), seeded_bits(SPLIT_SEED, "batch", "comment_id"), ["comment_id"], name="_r")
    test = rank_by_order(split.filter(F.col("split") == "test"), ["comment_id"], name="_r")
    ranked = train.unionByName(test).withColumn("batch_id", F.floor(F.col("_r") / 8).cast("long")).drop("_r")
    padded = seq.pad_in_batch(ranked, "token_ids", ["split", "batch_id"], PAD_ID, "padded_ids")
    data = materialize(padded.select("comment_id", "split", "label", "token_ids", "batch_id", "padded_ids"), f"{out}/dataset")
    return data, vocab


def comment_sentiment_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Kept comments tokenized and encoded with the frequency vocabulary, split 80/20 stratified by
    label (seed 2022), cut into batches of 8 (random for train, by comment id for test) and padded with
    the '<pad>' id to each batch's longest. Writes the vocabulary, the split table and counts."""
    out = run_folder(spark, "comment_sentiment_dataset")
    data, _ = sentiment_dataset(spark, base, out)
    data.select("comment_id", "split").write.mode("overwrite").parquet(f"{out}/split_table")
    data.groupBy("split", "label").count().write.mode("overwrite").parquet(f"{out}/split_counts")
    return data


def test_sequences(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Test rows of the sentiment dataset (with padded_ids) and the vocabulary they were encoded with."""
    out = run_folder(spark, "sentiment_test_rows")
    data, vocab = sentiment_dataset(spark, base, out)
    return data.filter(F.col("split") == "test"), vocab


def embed(rows: DataFrame, table: DataFrame, dim: int) -> DataFrame:
    """Every id of ``padded_ids`` replaced by its vector from ``table`` (token_id, vector); the pad id
    is a zero vector and an id missing from the table fails the job."""
    return seq.embedding_lookup(rows, ["comment_id"], "padded_ids", table, PAD_ID, dim, "vectors")


def with_positions(embedded: DataFrame, dim: int) -> DataFrame:
    """Embedded sequences plus sinusoidal position values, so order is visible to order-free models."""
    return embedded.select("comment_id", seq.add_positions(F.col("vectors"), dim).alias("vectors"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Test batches packed time-major without padding, longest sequence first, with live counts."""
    rows, _ = test_sequences(spark, base)
    return seq.pack(rows, "batch_id", "comment_id", "token_ids")


def unpack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Padded sequences and lengths rebuilt from the packed test batches (pad id 1)."""
    return seq.unpack(pack_sequences(spark, base), "batch_id", "comment_id", PAD_ID)


def predict_text(spark: SparkSession, base: str) -> DataFrame:
    """Raw comment text to class probabilities with the frequency vocabulary and a supplied model
    (here a fixed sinusoid model of the token ids); unknown tokens map to '<unk>'."""
    from kiln.operators.models import predict_sequences, sinusoid_text_model

    docs = _token_docs(spark, base)
    vocab = _frequency_vocab(docs)
    encoded = txt.token_encode(docs, ["comment_id"], "tokens", vocab, UNK_ID)
    scored = predict_sequences(encoded, ["comment_id"], "token_ids", sinusoid_text_model, 3)
    names = read_table(spark, base, "class_names").filter(F.col("label_set") == "sentiment").select(
        F.col("label_id").alias("predicted"), "name"
    )
    from kiln.operators.features import softmax
    from kiln.operators.models import argmax

    probs = scored.select("comment_id", softmax(F.col("logits")).alias("probs"), argmax(F.col("logits")).alias("predicted"))
    return probs.join(F.broadcast(names), "predicted", "left").select("comment_id", "probs", "predicted", "name")


def comment_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A naive Bayes sentiment classifier over token counts, fitted on the train split of the sentiment
    dataset; rows and accuracy (percent) per split. The fitted weights are saved with the run."""
    from kiln.operators.models import accuracy_by
    from kiln.operators.token_bayes import fit_token_bayes

    out = run_folder(spark, "comment_text_classifier")
    data, _ = sentiment_dataset(spark, base, out)
    tokens = kept_comments(spark, base).select("comment_id", tokenize("comment").alias("tokens"))
    rows = data.select("comment_id", "split", "label").join(tokens, "comment_id")
    model = fit_token_bayes(rows.filter(F.col("split") == "train"), "tokens", "label", f"{out}/model")
    return accuracy_by(model.predict(rows, "comment_id", "tokens"), ["split"], "label", "predicted")


# ---------------------------------------------------------------- splits and shuffles


def random_split_exact(spark: SparkSession, base: str) -> DataFrame:
    """Comment ids split 80/20 at random with exact sizes (test = ceil(0.2 n)), seed 2022."""
    ids = comments(spark, base).select("comment_id").distinct()
    return random_split(ids, ["comment_id"], [("train", 0.8), ("test", 0.2)], SPLIT_SEED).select("comment_id", "part")


def epoch_shuffle(spark: SparkSession, base: str) -> DataFrame:
    """A fresh seeded permutation position of every comment id for each of 3 epochs."""
    ids = comments(spark, base).select("comment_id").distinct()
    return _epoch_shuffle(ids, ["comment_id"], 3, SPLIT_SEED).select(F.col("epoch").cast("int"), "comment_id", "position")


def comment_subset_by_keys(spark: SparkSession, base: str) -> DataFrame:
    """Kept comments marked as members of a key list (the ids scored on the sentiment test split) or
    of its complement."""
    kept = kept_comments(spark, base).select("comment_id", "label")
    scores = read_table(spark, base, "model_scores")
    keys = scores.filter((F.col("task") == "sentiment") & (F.col("split") == "test")).select(F.col("example_id").alias("comment_id")).distinct()
    keys = keys.withColumn("member", F.lit(True))
    return kept.join(keys, "comment_id", "left").select("comment_id", "label", F.coalesce("member", F.lit(False)).alias("member"))


COMMENT_SUBSET_BY_KEYS_SQL = (
    "WITH k AS ("
    + COMMENT_CSV_CLEAN_SQL
    + """), keys AS (SELECT DISTINCT example_id FROM model_scores WHERE task = 'sentiment' AND split = 'test')
SELECT comment_id, label, comment_id IN (SELECT example_id FROM keys) AS member FROM k"""
)


_TOKENS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (comment_id) comment_id, comment FROM comments WHERE comment IS NOT NULL),
t AS (SELECT comment_id, unnest(regexp_extract_all(comment, '[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]')) AS token FROM d),
c AS (SELECT token, CAST(count(*) AS BIGINT) AS freq, CAST(count(DISTINCT comment_id) AS BIGINT) AS docs FROM t GROUP BY token)
"""

TOKEN_FREQUENCY_SQL = _TOKENS_SQL + "SELECT token, freq, docs FROM c WHERE freq >= 2"

VOCAB_BY_FREQUENCY_SQL = (
    _TOKENS_SQL
    + """SELECT '<unk>' AS token, CAST(0 AS BIGINT) AS token_id, CAST(NULL AS BIGINT) AS freq
UNION ALL SELECT '<pad>', 1, NULL
UNION ALL SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, token COLLATE C) + 1 AS BIGINT), freq FROM c"""
)


def comment_sequence_lengths(spark: SparkSession, base: str) -> DataFrame:
    """The token length of every kept comment beside the padded length of its batch, as packing needs it to
    skip the padding. Comments form batches of 8 in comment_id order."""
    out = run_folder(spark, "comment_sequence_lengths")
    kept = materialize(kept_comments(spark, base).select("comment_id", tokenize("comment").alias("tokens")), f"{out}/tokens")
    vocab = materialize(_frequency_vocab(kept), f"{out}/vocab")
    encoded = txt.token_encode(kept, ["comment_id"], "tokens", vocab, UNK_ID)
    ranked = rank_by_order(encoded, ["comment_id"], name="_r").withColumn("batch_id", F.floor(F.col("_r") / 8).cast("long"))
    padded = seq.pad_in_batch(ranked, "token_ids", ["batch_id"], PAD_ID, "padded")
    return padded.select("comment_id", "batch_id", sequence_lengths("padded", PAD_ID).alias("length"), F.size("padded").alias("padded_length"))


def labelled_comment_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the headed comment exports under ``root``: the first field is the text, the second the
    label, further ones are ignored. A record too short for both is kept apart in ``rejected`` with the
    fields it has, so nobody has to search the files for it."""
    records = csv_records(spark, root).withColumn("field_count", F.size("fields"))
    enough = F.col("field_count") >= 2
    return records.select(
        relative_path("path", root).alias("path"),
        "row_index",
        "field_count",
        F.when(enough, F.get("fields", F.lit(0))).alias("text"),
        F.when(enough, F.get("fields", F.lit(1))).alias("label"),
        F.when(~enough, F.col("fields")).alias("rejected"),
    )
