"""Jobs over speech clip folders: an index of usable clips with the fields of their dashed names,
a stratified split by emotion, per-frame spectra (magnitude, mel, cepstral, chroma), padded and
scaled cepstral sequences, and a fitted emotion classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.arrays import label_encode
from kiln.functions.text import dashed_fields
from kiln.operators import media
from kiln.operators.rows import label_subset
from kiln.plans.splits import stratified_split
from kiln.session import materialize, read_table, run_folder
from kiln.sources.files import binary_files, file_paths, relative_path

FIELDS = ["modality", "channel", "emotion_code", "intensity", "statement", "repetition", "actor"]
NAME_PATTERN = r"^(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})\.wav$"
SEED = 2023
MAX_FRAMES = 310
N_MFCC = 10
SUBSET = ("calm", "happy", "fearful", "disgust")


def speech_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "speech_files")


def clip_index(spark: SparkSession, base: str, out: str | None = None, with_content: bool = False) -> DataFrame:
    """Usable clips with their name fields, label, emotion name, rate, samples and duration."""
    files = speech_files(spark, base).withColumn("name", F.substring_index("path", "/", -1))
    emotions = read_table(spark, base, "class_names").filter(F.col("label_set") == "emotion").select(
        F.col("code").alias("_code"), F.col("label_id").alias("label"), F.col("name").alias("emotion")
    )
    parsed = files.withColumn("_fields", dashed_fields("path", FIELDS))
    named = parsed.select("*", *[F.col(f"_fields.{f}").alias(f) for f in FIELDS]).drop("_fields")
    # eight emotion names: a fixed, tiny lookup keyed by the two-digit code as found in file names
    named = named.join(F.broadcast(emotions), F.format_string("%02d", named["emotion_code"]) == emotions["_code"], "left")
    keep = [c for c in named.columns if c != "content"] + (["content"] if with_content else [])
    all_rows = media.wav_header(named, keep)
    wav = F.col("path").endswith(".wav")
    good_name = F.col("name").rlike(NAME_PATTERN)
    reason = (
        F.when(~wav, F.lit("not_wav"))
        .when(~good_name, F.lit("bad_name"))
        .when(F.col("label").isNull(), F.lit("unknown_emotion"))
        .when(F.col("rate").isNull(), F.lit("unreadable"))
    )
    all_rows = all_rows.withColumn("reason", reason)
    if out:
        all_rows.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    kept = all_rows.filter(F.col("reason").isNull())
    cols = [
        "path",
        F.col("actor").cast("int").alias("actor"),
        F.col("emotion_code").cast("int").alias("emotion_code"),
        F.col("intensity").cast("int").alias("intensity"),
        F.col("statement").cast("int").alias("statement"),
        F.col("repetition").cast("int").alias("repetition"),
        F.col("channel").cast("int").alias("channel"),
        F.col("label").cast("long").alias("label"),
        "emotion",
        "rate",
        "samples",
        (F.col("samples") / F.col("rate")).alias("duration"),
    ]
    return kept.select(*cols, *(["content"] if with_content else []))


def speech_clip_index(spark: SparkSession, base: str) -> DataFrame:
    """Usable speech clips: '.wav' files whose names have seven dashed two-digit fields, a known
    emotion code and a readable 16-bit PCM body. Writes the rejected files with their reason."""
    out = run_folder(spark, "speech_clip_index")
    return materialize(clip_index(spark, base, out), f"{out}/index")


def speech_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """The usable clips of a folder tree with their path below ``root``, time of change, size and bytes. A
    clip is usable when it is a readable 16-bit PCM '.wav' file, whatever its name says. Every file is read
    once; the rejected ones are written with their reason."""
    out = run_folder(spark, "speech_folder_scan")
    files = binary_files(spark, root).withColumn("path", relative_path("path", root))
    reason = F.when(~F.col("path").endswith(".wav"), F.lit("not_wav")).when(F.col("rate").isNull(), F.lit("unreadable"))
    scanned = materialize(media.wav_header(files, files.columns).withColumn("reason", reason), f"{out}/scanned")
    listed = file_paths(spark, root).select(relative_path("path", root).alias("path"))
    judged = listed.join(scanned.select("path", "reason"), "path", "left_anti").withColumn("reason", F.lit("empty"))
    judged = judged.unionByName(scanned.filter("reason IS NOT NULL").select("path", "reason"))
    judged.write.mode("overwrite").parquet(f"{out}/rejected")
    return scanned.filter("reason IS NULL").select(*files.columns)


def _split(clips: DataFrame) -> DataFrame:
    return stratified_split(clips, ["path"], "label", 0.2, SEED)


def speech_split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Usable clips split 80/20 stratified by emotion (seed 2023): clips per split and emotion.
    Writes the membership table."""
    out = run_folder(spark, "speech_split_summary")
    split = materialize(_split(clip_index(spark, base)), f"{out}/membership")
    return split.groupBy("split", "label").agg(F.first("emotion").alias("emotion"), F.count(F.lit(1)).cast("long").alias("clips"))


def _clips_with_content(spark: SparkSession, base: str) -> DataFrame:
    return clip_index(spark, base, with_content=True).select("path", "content")


def audio_spectrogram(spark: SparkSession, base: str) -> DataFrame:
    """Magnitude spectrum (bins 0..1024) of each centred 2048-sample Hann frame, hop 512, per clip."""
    feats = media.audio_features(_clips_with_content(spark, base), "path", "spectrogram")
    return feats.select("path", "frame", F.col("values").alias("mag"))


def audio_mel(spark: SparkSession, base: str) -> DataFrame:
    """Energy in 128 mel bands of each frame of each clip."""
    return media.audio_features(_clips_with_content(spark, base), "path", "mel").select("path", "frame", F.col("values").alias("mel"))


def audio_mfcc(spark: SparkSession, base: str) -> DataFrame:
    """Ten cepstral coefficients of each frame of each clip."""
    return media.audio_features(_clips_with_content(spark, base), "path", "mfcc").select("path", "frame", F.col("values").alias("mfcc"))


def audio_chroma(spark: SparkSession, base: str) -> DataFrame:
    """Twelve pitch-class energies (peak-normalized) of each frame of each clip."""
    return media.audio_features(_clips_with_content(spark, base), "path", "chroma").select("path", "frame", F.col("values").alias("chroma"))


def emotion_features(spark: SparkSession, base: str, out: str) -> DataFrame:
    clips = clip_index(spark, base, with_content=True)
    split = _split(clips.drop("content")).select("path", "split", "label")
    seqs = media.audio_features(clips.select("path", "content"), "path", "mfcc", long_form=False, pad_frames=MAX_FRAMES)
    data = materialize(seqs.join(split, "path"), f"{out}/unscaled")
    # statistics per coefficient over every frame (padding frames included) of the training clips
    frames = data.filter(F.col("split") == "train").select(F.explode("frames").alias("f"))
    stats = frames.select(F.posexplode("f").alias("j", "v")).groupBy("j").agg(F.avg("v").alias("mean"), F.var_pop("v").alias("var"))
    stats = materialize(stats, f"{out}/scaler")
    row = stats.agg(F.sort_array(F.collect_list(F.struct("j", "mean", "var"))).alias("s"))
    means = F.transform(F.col("s"), lambda s: s["mean"])
    sds = F.transform(F.col("s"), lambda s: F.when(s["var"] > 0, F.sqrt(s["var"])).otherwise(F.lit(1.0)))
    scaled = data.crossJoin(F.broadcast(row.select(means.alias("_m"), sds.alias("_s")))).select(
        "path",
        "split",
        "label",
        F.transform("frames", lambda fr: F.transform(fr, lambda v, j: (v - F.col("_m")[j]) / F.col("_s")[j])).alias("frames"),
    )
    return scaled


def speech_emotion_features(spark: SparkSession, base: str) -> DataFrame:
    """Per usable clip: ten cepstral coefficients per frame, truncated or zero-padded to 310 frames,
    split 80/20 by emotion and standardized per coefficient with training statistics."""
    out = run_folder(spark, "speech_emotion_features")
    return materialize(emotion_features(spark, base, out), f"{out}/features")


def speech_emotion_classifier(spark: SparkSession, base: str) -> DataFrame:
    """A logistic regression on the flattened scaled cepstral sequences of training clips; the test
    confusion matrix over the eight emotions with the test accuracy on every row."""
    from pyspark.ml.functions import array_to_vector

    from kiln.operators.models import fit_classifier

    out = run_folder(spark, "speech_emotion_classifier")
    data = materialize(emotion_features(spark, base, out).withColumn("features", F.flatten("frames")).drop("frames"), f"{out}/features")
    model = fit_classifier(data.filter(F.col("split") == "train"), "features", "label", kind="logistic", max_iter=50)
    test = model.transform(data.filter(F.col("split") == "test").withColumn("features_vec", array_to_vector("features")))
    test = test.select("label", F.col("prediction").cast("long").alias("predicted"))
    acc = test.agg((100.0 * F.avg((F.col("label") == F.col("predicted")).cast("double"))).alias("accuracy"))
    classes = spark.range(8).select(F.col("id").alias("c"))
    grid = classes.withColumnRenamed("c", "true_label").crossJoin(classes.withColumnRenamed("c", "predicted"))
    counts = test.groupBy(F.col("label").alias("true_label"), "predicted").agg(F.count(F.lit(1)).cast("long").alias("count"))
    cm = grid.join(counts, ["true_label", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return cm.crossJoin(acc)


def speech_emotion_subset(spark: SparkSession, base: str, emotions: tuple[str, ...] = SUBSET) -> DataFrame:
    """The usable clips of the chosen ``emotions``, labelled by their place in that list, for a classifier of
    fewer classes. Names are compared exactly."""
    clips = label_subset(clip_index(spark, base), "emotion", list(emotions))
    return clips.select("path", "emotion", label_encode("emotion", list(emotions)).alias("label"))
