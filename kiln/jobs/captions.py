"""Jobs over parallel caption files and stored machine translations: the aligned corpus, first-seen
vocabularies, encoded and padded translator batches with their masks and shifted targets, decoding,
greedy generation with a supplied model, and corpus BLEU reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.random import seeded_bits
from kiln.functions.text import bleu_tokens, strip, tokenize
from kiln.operators import bleu as B
from kiln.operators import sequences as seq
from kiln.operators import text as txt
from kiln.plans.ranking import rank_by_hash, rank_by_order
from kiln.session import materialize, read_table, run_folder
from kiln.sources.files import file_paths, relative_path, text_lines

SPECIALS = ["<pad>", "<sos>", "<eos>", "<unk>"]
PAD, SOS, EOS, UNK = 0, 1, 2, 3
BATCH = 128
SEED = 2022


def caption_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "caption_lines")


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    lines = caption_lines(spark, base).filter(F.col("lang").isin("en", "de")).select("split", "lang", "line_no", strip("text").alias("text"))
    en = lines.filter(F.col("lang") == "en").select("split", "line_no", F.col("text").alias("src"))
    de = lines.filter(F.col("lang") == "de").select("split", "line_no", F.col("text").alias("tgt"))
    paired = en.join(de, ["split", "line_no"], "full")
    unmatched = F.col("src").isNull() | F.col("tgt").isNull()
    msg = F.concat(F.lit("caption_parallel_corpus: unequal line counts in split "), F.col("split"), F.lit(" at line "), F.col("line_no").cast("string"))
    return paired.select("split", "line_no", F.when(unmatched, F.raise_error(msg)).otherwise(F.col("src")).alias("src"), "tgt")


def caption_parallel_corpus(spark: SparkSession, base: str) -> DataFrame:
    """English and German caption lines of each split, stripped of outer white space (blank lines kept
    as ''), aligned by position; the job fails when a line exists in one language only. Writes the
    line count per split and language."""
    out = run_folder(spark, "caption_parallel_corpus")
    caption_lines(spark, base).groupBy("split", "lang").count().write.mode("overwrite").parquet(f"{out}/line_counts")
    pairs = materialize(_pairs(spark, base), f"{out}/pairs")  # an unmatched line fails here, whatever is read later
    return pairs


CAPTION_PARALLEL_CORPUS_SQL = """
WITH l AS (SELECT split, lang, line_no,
             regexp_replace(text, '^[\\s\\x{0B}\\p{Z}\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\x{0B}\\p{Z}\\x{85}\\x{1C}-\\x{1F}]+$', '', 'g') AS text
           FROM caption_lines WHERE lang IN ('en', 'de'))
SELECT coalesce(e.split, d.split) AS split, coalesce(e.line_no, d.line_no) AS line_no, e.text AS src, d.text AS tgt
FROM (SELECT * FROM l WHERE lang = 'en') e FULL JOIN (SELECT * FROM l WHERE lang = 'de') d USING (split, line_no)
"""


# ---------------------------------------------------------------- caption text files

FILE_LANGUAGES = ("en", "de", "fr")


def caption_file_lines(spark: SparkSession, root: str, numbered: bool = True) -> tuple[DataFrame, DataFrame]:
    """The caption files ``<root>/<split>/<doc>.<lang>`` (split, doc, lang) and their stripped lines.

    The files of a document hold the same sentences line by line, so unequal line counts raise an error
    before any row is returned.
    """

    def named(df: DataFrame, path: str) -> DataFrame:
        place, pattern = relative_path(path, root), r"^([^/]*)/(.*)\.([^./]*)$"
        parts = [F.regexp_extract(place, pattern, i + 1).alias(c) for i, c in enumerate(key)]
        return df.select(*parts, *[c for c in df.columns if c in ("line_no", "text")]).filter(F.col("lang").isin(*FILE_LANGUAGES))

    key = ["split", "doc", "lang"]
    files = named(file_paths(spark, root), "path")
    lines = named(text_lines(spark, root, numbered), "file").withColumn("text", strip("text"))
    counts = files.join(lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), key, "left").fillna(0, ["n"])
    uneven = counts.groupBy("split", "doc").agg(F.min("n").alias("low"), F.max("n").alias("high")).filter("low < high").first()
    if uneven:
        raise ValueError(f"the files of {uneven.split}/{uneven.doc} have between {uneven.low} and {uneven.high} lines")
    return files, lines


def caption_line_files(spark: SparkSession, root: str) -> DataFrame:
    """Caption text files aligned line by line: one row per line of a document with that line in each
    language, '' when blank and NULL when the document has no file in the language."""
    _, lines = caption_file_lines(spark, root)
    texts = [F.max(F.when(F.col("lang") == lang, F.col("text"))).alias(lang) for lang in FILE_LANGUAGES]
    return lines.groupBy("split", "doc", "line_no").agg(*texts)


def caption_unknown_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many English and German caption tokens of each split the training lines of that language do not
    hold, which tells how much a translator with that vocabulary must guess. Tokens are counted before
    they are compared, so a frequent token is one row per split."""
    files, lines = caption_file_lines(spark, root, numbered=False)
    files, lines = (df.filter(F.col("lang").isin("en", "de")) for df in (files, lines))
    tokens = lines.select("split", "lang", F.explode(tokenize("text")).alias("token"))
    counts = tokens.groupBy("lang", "token", "split").agg(F.count(F.lit(1)).alias("n"))
    trained = F.max(F.col("split") == "train").over(Window.partitionBy("lang", "token"))
    totals = counts.withColumn("new", ~trained).groupBy("split", "lang").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("new"), F.col("n"))).alias("unknown"), F.count_if("new").alias("unknown_words")
    )
    numbers = ["tokens", "unknown", "unknown_words"]
    listed = files.select("split", "lang").distinct().join(totals, ["split", "lang"], "left").fillna(0, numbers)
    share = F.when(F.col("tokens") > 0, F.col("unknown") / F.col("tokens"))
    return listed.select("split", "lang", *numbers, share.alias("unknown_share"))


def vocabularies(pairs: DataFrame, min_freq: int = 1) -> tuple[DataFrame, DataFrame]:
    """First-seen source and target vocabularies fitted on the training pairs; every token seen at
    least ``min_freq`` times gets an id."""
    train = pairs.filter(F.col("split") == "train")
    src = txt.vocab_first_seen(train.select("line_no", tokenize("src").alias("t")), "line_no", "t", SPECIALS, min_freq)
    tgt = txt.vocab_first_seen(train.select("line_no", tokenize("tgt").alias("t")), "line_no", "t", SPECIALS, min_freq)
    return src, tgt


def vocab_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary of the German training captions: '<pad>', '<sos>', '<eos>', '<unk>', then tokens seen
    at least twice, numbered in order of first occurrence by line and position."""
    lines = caption_lines(spark, base).filter((F.col("split") == "train") & (F.col("lang") == "de"))
    docs = lines.select("line_no", tokenize(strip("text")).alias("t"))
    return txt.vocab_first_seen(docs, "line_no", "t", SPECIALS)


def translation_batches(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encoded, batched and padded pairs plus both vocabularies, all written under ``out``."""
    pairs = materialize(_pairs(spark, base), f"{out}/pairs")
    src_vocab, tgt_vocab = vocabularies(pairs)
    src_vocab = materialize(src_vocab, f"{out}/src_vocab")
    tgt_vocab = materialize(tgt_vocab, f"{out}/tgt_vocab")
    toks = pairs.select("split", "line_no", tokenize("src").alias("src_t"), tokenize("tgt").alias("tgt_t"))
    enc = txt.token_encode(toks, ["split", "line_no"], "src_t", src_vocab, UNK, out="src_raw", carry=["tgt_t"])
    enc = txt.token_encode(enc, ["split", "line_no"], "tgt_t", tgt_vocab, UNK, out="tgt_raw", carry=["src_raw"])

    def bound(c: str):
        return F.concat(F.array(F.lit(SOS).cast("long")), F.col(c), F.array(F.lit(EOS).cast("long")))

    enc = enc.select("split", "line_no", "src_raw", bound("src_raw").alias("src_ids"), bound("tgt_raw").alias("tgt_ids"))
    enc = materialize(enc, f"{out}/encoded")
    train = rank_by_hash(enc.filter(F.col("split") == "train"), seeded_bits(SEED, "caption_batches", "line_no"), ["line_no"], name="_r")
    ordered = rank_by_order(enc.filter(F.col("split") != "train"), ["line_no"], ["split"], name="_r")
    ranked = train.unionByName(ordered).withColumn("batch_id", F.floor(F.col("_r") / BATCH).cast("long")).drop("_r")
    padded = seq.pad_in_batch(ranked, "src_ids", ["split", "batch_id"], PAD, "src_padded")
    padded = seq.pad_in_batch(padded, "tgt_ids", ["split", "batch_id"], PAD, "tgt_padded")
    data = materialize(padded, f"{out}/batches")
    return data, src_vocab, tgt_vocab


COLUMNS = ["split", "line_no", "batch_id", "src_ids", "tgt_ids", "src_padded", "tgt_padded"]


def caption_translation_batches(spark: SparkSession, base: str) -> DataFrame:
    """Caption pairs encoded with first-seen vocabularies fitted on training pairs, wrapped in start and
    end ids, cut into batches of 128 (random for train, in line order otherwise) and padded per side
    to the batch's longest. Writes both vocabularies and the largest padded length per side."""
    out = run_folder(spark, "caption_translation_batches")
    data, _, _ = translation_batches(spark, base, out)
    data.agg(F.max(F.size("src_padded")).alias("src_max"), F.max(F.size("tgt_padded")).alias("tgt_max")).write.mode("overwrite").parquet(
        f"{out}/padded_lengths"
    )
    return data.select(*COLUMNS)


def _batches(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return translation_batches(spark, base, run_folder(spark, "caption_batches"))


def batch_max_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Longest source and target id sequence per validation batch, and over all of them (batch NULL)."""
    data, _, _ = _batches(spark, base)
    val = data.filter(F.col("split") == "val")
    return val.rollup("batch_id").agg(
        F.max(F.size("src_ids")).cast("int").alias("src_max"), F.max(F.size("tgt_ids")).cast("int").alias("tgt_max")
    )


def padding_mask(spark: SparkSession, base: str) -> DataFrame:
    """True at every non-padding position of each padded source sequence."""
    data, _, _ = _batches(spark, base)
    return data.select("split", "line_no", seq.padding_mask(F.col("src_padded"), PAD).alias("mask"))


def shift_targets(spark: SparkSession, base: str) -> DataFrame:
    """Decoder input and expected output from each padded target (drop the last / the first id)."""
    data, _, _ = _batches(spark, base)
    dec_in, dec_out = seq.shift_targets(F.col("tgt_padded"))
    return data.select("split", "line_no", dec_in.alias("dec_in"), dec_out.alias("dec_out"))


def causal_mask(spark: SparkSession, base: str) -> DataFrame:
    """Square decoder attention mask of each validation row: no future positions, no padding columns."""
    data, _, _ = _batches(spark, base)
    dec_in, _ = seq.shift_targets(F.col("tgt_padded"))
    val = data.filter(F.col("split") == "val").select("line_no", dec_in.alias("dec_in"))
    return val.select("line_no", seq.causal_mask(F.col("dec_in"), PAD).alias("mask"))


def truncate_at_eos(spark: SparkSession, base: str) -> DataFrame:
    """Target id sequences without the start id and cut before the first end id."""
    data, _, _ = _batches(spark, base)
    return data.select("split", "line_no", seq.truncate_at_eos(F.col("tgt_ids"), EOS).alias("ids"))


def token_decode(spark: SparkSession, base: str) -> DataFrame:
    """Test target ids decoded with the target vocabulary; padding, start and end markers removed."""
    data, _, tgt_vocab = _batches(spark, base)
    test = data.filter(F.col("split") == "test")
    return txt.token_decode(test, ["split", "line_no"], "tgt_ids", tgt_vocab, SPECIALS[:3])


# ---------------------------------------------------------------- generation with a supplied model


def fit_aligned_dictionary(encoded: DataFrame, path: str) -> DataFrame:
    """A position-aligned dictionary from training pairs: for each source id, the target id seen most
    often at the same position (ties to the smaller id). Written as the model artifact."""
    train = encoded.filter(F.col("split") == "train")
    pairs = train.select(F.posexplode("src_raw").alias("pos", "src_id"), "tgt_ids").select(
        "src_id", F.get(F.col("tgt_ids"), F.col("pos") + 1).alias("tgt_id")
    )
    counts = pairs.filter(F.col("tgt_id").isNotNull()).groupBy("src_id", "tgt_id").count()
    best = counts.groupBy("src_id").agg(F.max_by("tgt_id", F.struct("count", -F.col("tgt_id"))).alias("tgt_id"))
    return materialize(best, path)


def _generated(spark: SparkSession, base: str, split: str = "test") -> tuple[DataFrame, DataFrame, DataFrame]:
    from kiln.operators.models import aligned_dictionary_model, greedy_generate

    out = run_folder(spark, "caption_generation")
    data, _, tgt_vocab = translation_batches(spark, base, out)
    encoded = spark.read.parquet(f"{out}/encoded")
    dictionary = fit_aligned_dictionary(encoded, f"{out}/dictionary")
    vocab_size = int(tgt_vocab.agg(F.max("token_id")).first()[0]) + 1
    factory = aligned_dictionary_model(dictionary, vocab_size, UNK, EOS)
    rows = encoded.filter(F.col("split") == split).join(data.select("split", "line_no"), ["split", "line_no"], "left_semi")
    gen = greedy_generate(rows, ["split", "line_no"], "src_raw", factory, SOS, EOS, 70)
    return gen, data, tgt_vocab


def batch_generate(spark: SparkSession, base: str) -> DataFrame:
    """Greedy translation of every test caption with a supplied next-token model (a dictionary aligned
    by position, fitted on the training pairs), up to the end marker or 70 steps."""
    gen, _, _ = _generated(spark, base)
    return gen


def translation_report(spark: SparkSession, base: str) -> DataFrame:
    """Test captions translated with the supplied model, cut at the end marker and decoded, beside the
    references decoded from their ids, with the corpus BLEU of the whole test set on every row."""
    gen, data, tgt_vocab = _generated(spark, base)
    cut = gen.select("split", "line_no", seq.truncate_at_eos(F.col("generated"), EOS).alias("out_ids"))
    hyp = txt.token_decode(cut, ["split", "line_no"], "out_ids", tgt_vocab, [], out="output")
    test = data.filter(F.col("split") == "test")
    ref = txt.token_decode(test, ["split", "line_no"], "tgt_ids", tgt_vocab, SPECIALS[:3], out="reference")
    aligned = ref.join(hyp, ["split", "line_no"], "left").withColumn("output", F.coalesce("output", F.lit("")))
    aligned = materialize(aligned, f"{run_folder(spark, 'translation_report')}/aligned")
    hyps = aligned.select(F.lit("model").alias("system"), "line_no", F.col("line_no").alias("hyp_id"), bleu_tokens("output").alias("tokens"))
    refs = aligned.select("line_no", F.lit(1).alias("ref_no"), bleu_tokens("reference").alias("tokens"))
    score = B.with_bleu(B.bleu_statistics(hyps, refs, ["system"], ["line_no"])).select("bleu")
    return aligned.crossJoin(F.broadcast(score)).select("line_no", "reference", "output", "bleu")


# ---------------------------------------------------------------- BLEU over stored outputs


def _hypotheses(spark: SparkSession, base: str) -> DataFrame:
    mt = read_table(spark, base, "mt_outputs").dropDuplicates(["output_id"])
    return mt.select("output_id", "system", "lang", "line_no", bleu_tokens(strip(F.coalesce("hypothesis", F.lit("")))).alias("tokens"))


def _caption_refs(spark: SparkSession, base: str) -> DataFrame:
    test = caption_lines(spark, base).filter(F.col("split") == "test")
    return test.select("lang", "line_no", F.lit(1).alias("ref_no"), strip("text").alias("text"))


def _alt_refs(spark: SparkSession, base: str) -> DataFrame:
    alt = read_table(spark, base, "caption_alt_refs")
    return alt.select("lang", "line_no", F.col("ref_no").cast("int").alias("ref_no"), strip("text").alias("text"))


def _usable(refs: DataFrame) -> DataFrame:
    kept = refs.filter(F.col("text").isNotNull() & (F.length("text") > 0))
    return kept.select("lang", "line_no", "ref_no", bleu_tokens("text").alias("tokens"))


def _scored(hyps: DataFrame, refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """BLEU statistics per system over segments with a reference, and the skipped segment counts."""
    seg = ["lang", "line_no"]
    has_ref = refs.select(*seg).distinct().withColumn("_has", F.lit(True))
    marked = hyps.join(has_ref, seg, "left")
    scored = marked.filter(F.col("_has").isNotNull()).drop("_has").withColumnRenamed("output_id", "hyp_id")
    skipped = marked.groupBy("system").agg(F.count_if(F.col("_has").isNull()).cast("long").alias("skipped"))
    stats = B.with_bleu(B.bleu_statistics(scored, refs, ["system"], seg))
    return stats, skipped


def system_bleu_report(spark: SparkSession, base: str) -> DataFrame:
    """Corpus BLEU of each stored translation system against the test caption of its target language:
    score, four smoothed precisions, brevity penalty, lengths, segments scored and skipped."""
    stats, skipped = _scored(_hypotheses(spark, base), _usable(_caption_refs(spark, base)))
    out = skipped.join(stats, "system", "left")
    return out.select(
        "system", F.coalesce("bleu", F.lit(0.0)).alias("bleu"), "p1", "p2", "p3", "p4", "bp",
        F.coalesce("sys_len", F.lit(0)).cast("long").alias("sys_len"), F.coalesce("ref_len", F.lit(0)).cast("long").alias("ref_len"),
        F.coalesce("segments", F.lit(0)).cast("long").alias("segments"), F.col("skipped").alias("segments_skipped"),
    )


def multi_reference_bleu(spark: SparkSession, base: str) -> DataFrame:
    """Corpus BLEU of each system against all references of a segment (the caption and the extra
    references; NULL or empty ones dropped); segments left without reference are counted."""
    refs = _usable(_caption_refs(spark, base).unionByName(_alt_refs(spark, base)))
    stats, skipped = _scored(_hypotheses(spark, base), refs)
    out = skipped.join(stats, "system", "left")
    return out.select(
        "system", F.coalesce("bleu", F.lit(0.0)).alias("bleu"), "bp",
        F.coalesce("sys_len", F.lit(0)).cast("long").alias("sys_len"), F.coalesce("ref_len", F.lit(0)).cast("long").alias("ref_len"),
        F.coalesce("segments", F.lit(0)).cast("long").alias("segments"), "skipped",
    )


def ngram_precision(spark: SparkSession, base: str) -> DataFrame:
    """Clipped n-gram matches and hypothesis n-gram totals for n = 1..4 of system 'sys_base' against
    all usable references."""
    refs = _usable(_caption_refs(spark, base).unionByName(_alt_refs(spark, base)))
    hyps = _hypotheses(spark, base).filter(F.col("system") == "sys_base")
    stats, _ = _scored(hyps, refs)
    pairs = [F.struct(F.lit(n).alias("n"), F.col(f"m{n}").alias("matches"), F.col(f"t{n}").alias("total")) for n in range(1, 5)]
    return stats.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.n", "_p.matches", "_p.total")


def batch_mean_bleu(spark: SparkSession, base: str) -> DataFrame:
    """Validation-style BLEU of system 'sys_big': segments in line order cut into batches of 128, each
    batch scored as its own corpus, plus the unweighted mean of the batch scores (batch NULL)."""
    refs = _usable(_caption_refs(spark, base))
    hyps = _hypotheses(spark, base).filter(F.col("system") == "sys_big")
    seg = ["lang", "line_no"]
    kept = hyps.join(refs.select(*seg).distinct(), seg, "left_semi")
    ranked = rank_by_order(kept.select("output_id", *seg), ["line_no", "output_id"], name="_r")
    batched = ranked.select("output_id", F.floor(F.col("_r") / BATCH).cast("long").alias("batch_id"))
    scored = kept.join(batched, "output_id").withColumnRenamed("output_id", "hyp_id")
    stats = B.with_bleu(B.bleu_statistics(scored, refs, ["batch_id"], seg))
    per_batch = stats.select("batch_id", "segments", "bleu")
    mean = per_batch.agg(F.lit(None).cast("long").alias("batch_id"), F.sum("segments").cast("long").alias("segments"), F.avg("bleu").alias("bleu"))
    return per_batch.unionByName(mean)
