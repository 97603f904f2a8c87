"""Jobs over the job-training earnings survey: preparation for models, profiles, real-versus-synthetic
comparisons, encoders for the conditional table generator, and resampling.

Every public job takes (spark, base) where ``base`` is the folder holding the input tables, and
returns a DataFrame. Side outputs (rejected rows, fitted state, reports) go to a fresh run folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.numbers import round2_half_even
from kiln.functions.random import seeded_bits
from kiln.operators import features as feat
from kiln.operators import profile, rows
from kiln.operators.correlation import correlations as pair_correlations
from kiln.operators.generator import fit_generator, generate
from kiln.plans.ranking import rank_by_hash, rank_by_order
from kiln.plans.sampling import balanced_resample as _balanced
from kiln.plans.sampling import bootstrap_sample as _bootstrap
from kiln.plans.splits import assign_batches as _assign
from kiln.plans.splits import stratified_split
from kiln.session import materialize, read_table, run_folder
from kiln.sources.files import read_csv, write_report

MODEL_COLUMNS = ["treat", "age", "educ", "black", "hisp", "married", "nodegr", "re74", "re75", "re78"]
FEATURES = ["treat", "age", "educ", "black", "hisp", "married", "nodegr", "re74", "re75"]
CONTINUOUS = ["age", "educ", "re74", "re75", "re78"]
CATEGORICAL = ["black", "hisp", "married", "nodegr"]
ROLES = feat.ColumnRoles(
    continuous=tuple(CONTINUOUS),
    categorical=tuple(CATEGORICAL),
    context=("treat",),
    lower={"age": 17.0, "educ": 0.0, "re74": 0.0, "re75": 0.0, "re78": 0.0},
    upper={c: 1e8 for c in CONTINUOUS},
)
SPLIT_SEED = 2022


def earnings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "earnings")


# ---------------------------------------------------------------- preparation for models


def _labelled(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every person once, without those who lack a value, with label 1 for positive 1978 earnings."""
    e = earnings(spark, base).drop("u74", "u75").dropDuplicates(["person_id"])
    bad = None
    for c in MODEL_COLUMNS:
        m = profile.missing(e, c)
        bad = m if bad is None else bad | m
    kept = e.filter(~bad)
    if out:
        e.filter(bad).withColumn("reason", F.lit("missing_value")).write.mode("overwrite").parquet(f"{out}/rejected")
        profile.describe(kept, MODEL_COLUMNS).write.mode("overwrite").parquet(f"{out}/profile")
    return kept.withColumn("label", (F.col("re78") > 0).cast("int"))


def _prepared(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaned, labelled, split and scaled rows with re78 kept for the regressor."""
    split = stratified_split(_labelled(spark, base, out), ["person_id"], "treat", 0.3, SPLIT_SEED)
    split = materialize(split, f"{out or run_folder(spark, 'earnings_split')}/split")
    stats = feat.fit_scaler(split.filter(F.col("split") == "train"), FEATURES, ddof=0)
    if out:
        stats.write.mode("overwrite").parquet(f"{out}/scaler")
    scaled = feat.with_stats(split, stats, FEATURES)
    vec = F.array(*[feat.scaled_value(c, i) for i, c in enumerate(FEATURES)])
    return scaled.select("person_id", "split", "label", "treat", vec.alias("features"), "re78")


def earnings_joint_split(spark: SparkSession, base: str) -> DataFrame:
    """The kept persons split 70/30 so that train and test have the same shares of every combination of outcome
    and treatment (seed 2022). Writes how many rows of each label and of each treatment went to either part."""
    out = run_folder(spark, "earnings_joint_split")
    rows = _labelled(spark, base).select("person_id", "label", "treat")
    split = materialize(stratified_split(rows, ["person_id"], ["label", "treat"], 0.3, SPLIT_SEED), f"{out}/split")
    counted = [split.groupBy("split", F.lit(c).alias("column"), F.col(c).alias("value")).count() for c in ("label", "treat")]
    counted[0].unionByName(counted[1]).write.parquet(f"{out}/counts")
    return split


def earnings_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Earnings rows ready for models: deduplicated, rows with a missing value rejected, label = positive
    1978 earnings, stratified 70/30 split by treatment (seed 2022), and nine features standardized with
    statistics fitted on the training part only. Writes rejected rows, fitted scaler and a profile."""
    out = run_folder(spark, "earnings_training_set")
    prepared = _prepared(spark, base, out)
    return materialize(prepared.drop("re78"), f"{out}/dataset")


def earnings_outcome_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression of positive 1978 earnings on the prepared features, fitted on train rows;
    accuracy per split. Saves the model, reloads it for scoring, and writes per-row test predictions."""
    from kiln.operators.models import accuracy_by, fit_classifier, load_model

    out = run_folder(spark, "earnings_outcome_classifier")
    data = materialize(_prepared(spark, base).drop("re78"), f"{out}/dataset")
    model = fit_classifier(data.filter(F.col("split") == "train"), "features", "label", kind="logistic")
    model.write().overwrite().save(f"{out}/model")
    scored = load_model(f"{out}/model").transform(_as_vector(data)).withColumn("predicted", F.col("prediction").cast("long"))
    scored.filter(F.col("split") == "test").select("person_id", "label", "predicted").write.mode("overwrite").parquet(
        f"{out}/test_predictions"
    )
    return accuracy_by(scored, ["split"], "label", "predicted")


def earnings_income_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Linear regression of 1978 earnings (unscaled) on the prepared features, fitted on train rows;
    row-wise mean squared error per split."""
    from kiln.operators.models import fit_regressor

    out = run_folder(spark, "earnings_income_regressor")
    data = materialize(_prepared(spark, base), f"{out}/dataset")
    model = fit_regressor(data.filter(F.col("split") == "train"), "features", "re78")
    scored = model.transform(_as_vector(data))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") - F.col("re78")) ** 2).alias("mse")
    )


def _as_vector(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("features_vec", array_to_vector("features"))


# ---------------------------------------------------------------- profiles


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every numeric earnings column."""
    e = earnings(spark, base)
    cols = [c for c in e.columns if c != "person_id" and profile.is_numeric(e, c)]
    return profile.describe(e, cols)


DESCRIBE_COLUMNS_SQL = """
WITH v AS (
  SELECT c AS "column", CAST(val AS DOUBLE) AS value FROM (
    UNPIVOT earnings ON treat, age, educ, black, hisp, married, nodegr, re74, re75, re78, u74, u75
    INTO NAME c VALUE val)
  WHERE val IS NOT NULL AND NOT isnan(CAST(val AS DOUBLE))
), cols("column") AS (
  VALUES ('treat'),('age'),('educ'),('black'),('hisp'),('married'),('nodegr'),('re74'),('re75'),('re78'),('u74'),('u75')
)
SELECT cols."column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM cols LEFT JOIN v USING ("column") GROUP BY cols."column"
"""


def category_levels(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct levels of the categorical earnings columns, numbered from 0."""
    return profile.category_levels(earnings(spark, base), CATEGORICAL + ["treat"]).select(
        "column", F.col("level").cast("int").alias("level"), "level_index"
    )


CATEGORY_LEVELS_SQL = """
SELECT "column", level, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) - 1 AS INTEGER) AS level_index
FROM (SELECT DISTINCT c AS "column", CAST(v AS INTEGER) AS level
      FROM (UNPIVOT earnings ON black, hisp, married, nodegr, treat INTO NAME c VALUE v) WHERE v IS NOT NULL)
"""


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """10-bin equal-width histograms of the continuous earnings columns for treated and control rows."""
    e = earnings(spark, base).filter(F.col("treat").isNotNull())
    return profile.histogram(e, CONTINUOUS, ["treat"], 10).select("column", "treat", "bin", "lo_edge", "hi_edge", "count")


VALUE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT treat, c AS "column", CAST(val AS DOUBLE) AS value
  FROM (UNPIVOT earnings ON age, educ, re74, re75, re78 INTO NAME c VALUE val)
  WHERE val IS NOT NULL AND NOT isnan(CAST(val AS DOUBLE)) AND treat IS NOT NULL
), r0 AS (SELECT treat, "column", min(value) AS lo, max(value) AS hi FROM v GROUP BY ALL),
r AS (SELECT treat, "column",
        CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
        CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 10 AS w FROM r),
b AS (SELECT v.treat, v."column", CAST(least(greatest(floor((value - lo) / w), 0), 9) AS INTEGER) AS bin
      FROM v JOIN rw USING (treat, "column")),
c AS (SELECT treat, "column", bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT rw.*, CAST(i AS INTEGER) AS bin FROM rw, range(10) t(i))
SELECT g."column", g.treat, g.bin, g.lo + g.bin * g.w AS lo_edge, g.lo + (g.bin + 1) * g.w AS hi_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (treat, "column", bin)
"""


def column_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column of the raw comments and earnings."""
    comments = read_table(spark, base, "comments")
    return profile.null_counts(comments, "comments").unionByName(profile.null_counts(earnings(spark, base), "earnings"))


COLUMN_NULL_COUNTS_SQL = """
SELECT 'comments' AS "table", c AS "column", CAST(missing AS BIGINT) AS missing, CAST(rows AS BIGINT) AS rows FROM (
  SELECT count(*) AS rows,
         count(*) - count(comment_id) AS comment_id, count(*) - count(video_id) AS video_id,
         count(*) - count(comment) AS comment, count(*) - count(likes) AS likes,
         count(*) - count(sentiment) AS sentiment, count(*) - count(published_at) AS published_at,
         count(*) - count(scraped_at) AS scraped_at FROM comments)
UNPIVOT (missing FOR c IN (comment_id, video_id, comment, likes, sentiment, published_at, scraped_at))
UNION ALL
SELECT 'earnings', c, CAST(missing AS BIGINT), CAST(rows AS BIGINT) FROM (
  SELECT count(*) AS rows,
         count(*) - count(person_id) AS person_id, count(*) - count(treat) AS treat,
         count(*) - count(age) + count_if(isnan(age)) AS age, count(*) - count(educ) + count_if(isnan(educ)) AS educ,
         count(*) - count(black) AS black, count(*) - count(hisp) AS hisp, count(*) - count(married) AS married,
         count(*) - count(nodegr) AS nodegr,
         count(*) - count(re74) + count_if(isnan(re74)) AS re74, count(*) - count(re75) + count_if(isnan(re75)) AS re75,
         count(*) - count(re78) + count_if(isnan(re78)) AS re78, count(*) - count(u74) AS u74, count(*) - count(u75) AS u75
  FROM earnings)
UNPIVOT (missing FOR c IN (person_id, treat, age, educ, black, hisp, married, nodegr, re74, re75, re78, u74, u75))
"""


# ---------------------------------------------------------------- real versus synthetic comparisons


def _compare(real: DataFrame, fake: DataFrame, cols: list[str], by: str, stat) -> DataFrame:
    """One aggregate per source over both tables, then one row per (column, group)."""
    both = real.select(F.lit("real").alias("_src"), by, *cols).unionByName(fake.select(F.lit("fake").alias("_src"), by, *cols))
    agg = both.groupBy("_src", by).agg(
        *[stat(F.when(profile.present(both, c), F.col(c).cast("double"))).alias(f"v{i}") for i, c in enumerate(cols)]
    )
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"v{i}").alias("v")) for i, c in enumerate(cols)]
    long = agg.select("_src", by, F.explode(F.array(*pairs)).alias("_p")).select("_src", by, "_p.column", "_p.v")
    wide = long.groupBy("column", by).agg(
        F.max(F.when(F.col("_src") == "real", F.col("v"))).alias("real"),
        F.max(F.when(F.col("_src") == "fake", F.col("v"))).alias("fake"),
    )
    return wide.select("column", by, round2_half_even(F.col("real")).alias("real"), round2_half_even(F.col("fake")).alias("fake"))


def _shared_numeric(real: DataFrame, fake: DataFrame, exclude: set) -> list[str]:
    return [c for c in real.columns if c in fake.columns and c not in exclude and profile.is_numeric(real, c)]


def compare_means(real: DataFrame, fake: DataFrame, by: str = "treat") -> DataFrame:
    cols = _shared_numeric(real, fake, {by, "person_id"})
    return _compare(real, fake, cols, by, F.avg).withColumnRenamed("real", "real_mean").withColumnRenamed("fake", "fake_mean")


def compare_stds(real: DataFrame, fake: DataFrame, by: str = "treat") -> DataFrame:
    cols = _shared_numeric(real, fake, {by, "person_id"})
    return _compare(real, fake, cols, by, F.stddev_samp).withColumnRenamed("real", "real_std").withColumnRenamed("fake", "fake_std")


def means_report(real: DataFrame, fake: DataFrame, out: str, by: str = "treat") -> DataFrame:
    """Means of every shared numeric column per ``by`` group of a real and a synthetic table, rounded
    to 2 decimals half to even; also written as a space-separated report under ``out``."""
    report = compare_means(real, fake, by)
    write_report(report, f"{out}/means")
    return report


def stds_report(real: DataFrame, fake: DataFrame, out: str, by: str = "treat") -> DataFrame:
    """Sample standard deviations per ``by`` group of a real and a synthetic table, rounded to 2
    decimals half to even; also written as a space-separated report under ``out``."""
    report = compare_stds(real, fake, by)
    write_report(report, f"{out}/stds")
    return report


def correlations(real: DataFrame, fake: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, per source (real or fake), over rows
    where both values are present; NULL when a column is constant."""
    both = real.select(F.lit("real").alias("source"), *cols).unionByName(fake.select(F.lit("fake").alias("source"), *cols))
    return pair_correlations(both, cols, "source")


def union_tagged_frames(real: DataFrame, fake: DataFrame, tag: str = "source") -> DataFrame:
    """Stack two tables on their shared columns (in the first table's order) after a ``tag`` column;
    any existing column of that name is dropped first; duplicates stay."""
    real = real.drop(tag)
    fake = fake.drop(tag)
    shared = [c for c in real.columns if c in fake.columns]
    return real.select(F.lit("real").alias(tag), *shared).unionByName(fake.select(F.lit("fake").alias(tag), *shared))


# ---------------------------------------------------------------- encoders for the table generator


def _levels_of(df: DataFrame, cols: list[str]) -> dict:
    """Sorted distinct levels per column; categorical levels are few, so they come to the driver."""
    row = df.select(*[F.sort_array(F.collect_set(F.col(c))).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Indicator vectors of black, hisp, married and nodegr over levels fitted on the even rows; a NULL
    or unseen value is all zeros."""
    e = earnings(spark, base)
    levels = _levels_of(e.filter(F.col("person_id") % 2 == 0), CATEGORICAL)
    return e.select("person_id", *[feat.one_hot(c, levels[c]).alias(f"{c}_oh") for c in CATEGORICAL])


def clamp_to_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Continuous earnings columns scaled by mean and sample deviation (+1e-5) and clipped to their
    bounds scaled the same way; NULL and NaN pass through."""
    e = earnings(spark, base)
    stats = feat.fit_scaler(e, CONTINUOUS, ddof=1)
    data = feat.with_stats(e, stats, CONTINUOUS)
    out = [F.col("person_id")]
    for i, c in enumerate(CONTINUOUS):
        s = feat.scaled_value(c, i, 1e-5, zero_to_one=False)
        lo = (F.lit(ROLES.lower.get(c, -1e8)) - F.col(f"_mean_{i}")) / (F.col(f"_std_{i}") + 1e-5)
        hi = (F.lit(ROLES.upper.get(c, 1e8)) - F.col(f"_mean_{i}")) / (F.col(f"_std_{i}") + 1e-5)
        out.append(feat.clamp(s, lo, hi).alias(c))
    return data.select(*out)


def complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Earnings rows with every generator column present (no NULL, no NaN)."""
    e = earnings(spark, base)
    used = CONTINUOUS + CATEGORICAL + ["treat"]
    ok = None
    for c in used:
        p = profile.present(e, c)
        ok = p if ok is None else ok & p
    return e.filter(ok)


def tabular_encode(spark: SparkSession, base: str) -> DataFrame:
    """Generator input per earnings row: x = scaled continuous values then one-hot blocks of the
    categorical columns; context = scaled treatment. Fitted means, deviations and levels are written."""
    return _encode(complete_rows(spark, base), ["person_id"], run_folder(spark, "tabular_encode"))


def _encode(rows: DataFrame, keep: list[str], out: str) -> DataFrame:
    """Generator input of ``rows`` by means, deviations and levels fitted on them and written under ``out``."""
    stats, levels = feat.fit_tabular(rows, ROLES)
    stats = materialize(stats, f"{out}/scaler")
    listed = [(c, int(v), i) for c in CATEGORICAL for i, v in enumerate(levels[c])]
    rows.sparkSession.createDataFrame(listed, "column string, level int, level_index int").write.mode("overwrite").parquet(f"{out}/levels")
    return feat.tabular_encode(rows, ROLES, stats, levels, keep)


def generator_training_batches(spark: SparkSession, base: str, test_rows: int = 200, batch_rows: int = 32, seed: int = 3) -> DataFrame:
    """Training input of a conditional table generator: twice as many draws as complete earnings rows, treated
    and control rows equally likely, encoded by statistics of the draws. ``test_rows`` random draws are held
    out; each part is cut into random batches. Writes the rows set aside for a missing value and the fitted
    means, deviations and levels."""
    out = run_folder(spark, "generator_training_batches")
    complete = complete_rows(spark, base).drop("u74", "u75")
    earnings(spark, base).join(complete.select("person_id").distinct(), "person_id", "left_anti").write.mode("overwrite").parquet(f"{out}/incomplete")
    draws = materialize(_balanced(complete, ["person_id"], "treat", 2 * complete.count(), seed), f"{out}/draws")
    encoded = _encode(draws, ["draw_no", "person_id"], out)
    placed = rank_by_hash(encoded, seeded_bits(seed, "generator_batches", "draw_no"), ["draw_no"], name="place")
    held_out = F.col("place") < test_rows
    batch = F.floor(F.when(held_out, F.col("place")).otherwise(F.col("place") - test_rows) / batch_rows).cast("long")
    part = F.when(held_out, F.lit("test")).otherwise(F.lit("train"))
    return placed.select("draw_no", "person_id", part.alias("part"), batch.alias("batch_id"), "x", "context")


def decode_generated(encoded: DataFrame, stats: DataFrame, levels: dict, seed: int = 5) -> DataFrame:
    """Generator output (person_id, x) mapped back to named earnings columns: continuous values
    unscaled with the fitted statistics, each categorical level drawn from its block of x read as
    probabilities (seeded by person_id), in the column's integer type."""
    dec = feat.tabular_decode(encoded, ROLES, stats, levels, ["person_id"], seed=seed, key=["person_id"])
    return dec.select("person_id", *CONTINUOUS, *[F.col(c).cast("int").alias(c) for c in CATEGORICAL])


# ---------------------------------------------------------------- resampling and batching


def balanced_resample_rows(spark: SparkSession, base: str, seed: int = 3) -> DataFrame:
    e = earnings(spark, base).filter(F.col("treat").isNotNull())
    n = e.count()
    return _balanced(e, ["person_id"], "treat", 2 * n, seed)


def balanced_resample(spark: SparkSession, base: str) -> DataFrame:
    """2n draws with replacement, weighted so treated and control rows are equally likely overall."""
    return balanced_resample_rows(spark, base).select("draw_no", "person_id", "treat")


def earnings_balance_check(spark: SparkSession, base: str) -> DataFrame:
    """Treated share and mean age before and after balanced resampling."""
    e = earnings(spark, base).filter(F.col("treat").isNotNull())
    drawn = balanced_resample_rows(spark, base)

    def summary(df: DataFrame, name: str) -> DataFrame:
        g = df.groupBy("treat").agg(F.count(F.lit(1)).alias("rows"), F.avg(F.when(profile.present(df, "age"), F.col("age"))).alias("age_mean"))
        total = df.count()
        return g.select(F.lit(name).alias("sample"), "treat", "rows", (F.col("rows") / F.lit(total)).alias("share"), "age_mean")

    return summary(e, "original").unionByName(summary(drawn, "balanced"))


def bootstrap_sample(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 1000 uniform draws with replacement from the earnings rows, seed 7."""
    e = earnings(spark, base)
    return _bootstrap(e, ["person_id"], 1000, 7).select("draw_no", "person_id")


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    """Distinct person ids in ascending order cut into consecutive batches of 4, short last batch kept."""
    ids = earnings(spark, base).select("person_id").distinct()
    ranked = rank_by_order(ids, ["person_id"], name="_r")
    return _assign(ranked, "_r", 4, drop_last=False).select("person_id", "batch_id", "slot")


ASSIGN_BATCHES_SQL = """
SELECT person_id, CAST((r - 1) // 4 AS BIGINT) AS batch_id, CAST((r - 1) % 4 AS INTEGER) AS slot
FROM (SELECT person_id, row_number() OVER (ORDER BY person_id) AS r FROM (SELECT DISTINCT person_id FROM earnings))
"""

ONE_HOT_ENCODE_SQL = """
WITH lv AS (
  SELECT c, list(DISTINCT v ORDER BY v) AS levels
  FROM (UNPIVOT (SELECT * FROM earnings WHERE person_id % 2 = 0) ON black, hisp, married, nodegr INTO NAME c VALUE v)
  WHERE v IS NOT NULL GROUP BY c)
SELECT person_id,
  list_transform((SELECT levels FROM lv WHERE c = 'black'), lambda l: CASE WHEN black IS NOT DISTINCT FROM l THEN 1.0 ELSE 0.0 END) AS black_oh,
  list_transform((SELECT levels FROM lv WHERE c = 'hisp'), lambda l: CASE WHEN hisp IS NOT DISTINCT FROM l THEN 1.0 ELSE 0.0 END) AS hisp_oh,
  list_transform((SELECT levels FROM lv WHERE c = 'married'), lambda l: CASE WHEN married IS NOT DISTINCT FROM l THEN 1.0 ELSE 0.0 END) AS married_oh,
  list_transform((SELECT levels FROM lv WHERE c = 'nodegr'), lambda l: CASE WHEN nodegr IS NOT DISTINCT FROM l THEN 1.0 ELSE 0.0 END) AS nodegr_oh
FROM earnings
"""


def _clamp_sql() -> str:
    lows = {"age": 17, "educ": 0, "re74": 0, "re75": 0, "re78": 0}
    stats = ", ".join(
        f"avg({c}) FILTER (WHERE NOT isnan({c})) AS m_{c}, stddev_samp({c}) FILTER (WHERE NOT isnan({c})) AS s_{c}" for c in CONTINUOUS
    )
    cols = []
    for c in CONTINUOUS:
        s = f"(({c} - m_{c}) / (s_{c} + 0.00001))"
        lo = f"(({lows[c]} - m_{c}) / (s_{c} + 0.00001))"
        hi = f"((100000000.0 - m_{c}) / (s_{c} + 0.00001))"
        cols.append(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {c} ELSE least(greatest({s}, {lo}), {hi}) END AS {c}")
    return f"SELECT person_id, {', '.join(cols)} FROM earnings, (SELECT {stats} FROM earnings) st"


CLAMP_TO_BOUNDS_SQL = _clamp_sql()


# ---------------------------------------------------------------- reports and fitted state on storage

REPORT_SCHEMA = "column string, treat int, real double, fake double"


def report_round_trip(real: DataFrame, fake: DataFrame, out: str) -> DataFrame:
    """The mean and deviation comparison reports written as space-separated text files with a header
    under ``out`` and read back; the rows read back, tagged with their report."""
    from kiln.sources.files import read_report

    means = compare_means(real, fake).withColumnRenamed("real_mean", "real").withColumnRenamed("fake_mean", "fake")
    stds = compare_stds(real, fake).withColumnRenamed("real_std", "real").withColumnRenamed("fake_std", "fake")
    write_report(means.select("column", "treat", "real", "fake"), f"{out}/means")
    write_report(stds.select("column", "treat", "real", "fake"), f"{out}/stds")
    back_m = read_report(real.sparkSession, f"{out}/means", REPORT_SCHEMA).withColumn("report", F.lit("mean"))
    back_s = read_report(real.sparkSession, f"{out}/stds", REPORT_SCHEMA).withColumn("report", F.lit("std"))
    return back_m.unionByName(back_s).select("report", "column", "treat", "real", "fake")


def fitted_state_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Scaler statistics of the training set and the comment vocabulary saved as Parquet and read back.
    Fails unless the loaded state equals the saved one and scaling with it reproduces the features."""
    from kiln.jobs.comments import vocab_by_frequency

    out = run_folder(spark, "fitted_state_roundtrip")
    split = _prepared_split(spark, base, out)
    stats = materialize(feat.fit_scaler(split.filter(F.col("split") == "train"), FEATURES, ddof=0), f"{out}/scaler_fitted")
    vocab = vocab_by_frequency(spark, base)
    state = stats.select(F.lit("scaler").alias("kind"), "name", F.col("mean").alias("value_a"), F.col("std").alias("value_b")).unionByName(
        vocab.select(F.lit("vocab").alias("kind"), F.col("token").alias("name"), F.col("token_id").cast("double").alias("value_a"), F.col("freq").cast("double").alias("value_b"))
    )
    state.write.mode("overwrite").parquet(f"{out}/state")
    loaded = spark.read.parquet(f"{out}/state")
    diff = state.exceptAll(loaded).count() + loaded.exceptAll(state).count()
    loaded_stats = loaded.filter(F.col("kind") == "scaler").select("name", F.col("value_a").alias("mean"), F.col("value_b").alias("std"))
    vec = F.array(*[feat.scaled_value(c, i) for i, c in enumerate(FEATURES)])
    before = feat.with_stats(split, stats, FEATURES).select("person_id", vec.alias("f"))
    after = feat.with_stats(split, loaded_stats, FEATURES).select("person_id", vec.alias("f"))
    changed = before.exceptAll(after).count()
    if diff or changed:
        raise RuntimeError(f"fitted state changed on the round trip: {diff} state rows, {changed} transformed rows")
    return loaded


def _prepared_split(spark: SparkSession, base: str, out: str) -> DataFrame:
    return materialize(stratified_split(_labelled(spark, base), ["person_id"], "treat", 0.3, SPLIT_SEED), f"{out}/split")


# ---------------------------------------------------------------- synthetic tables: generator, critic, audit


def linear_critic():
    """A fixed critic: score = sum of x_j * cos(j) / size(x) plus 0.1 * context."""
    import numpy as np

    def factory():
        def score(x):
            w = np.cos(np.arange(x.shape[1] - 1)) / (x.shape[1] - 1)
            return (x[:, :-1] @ w + 0.1 * x[:, -1])[:, None]

        return score

    return factory


def critic_score(spark: SparkSession, base: str) -> DataFrame:
    """Each complete earnings row scored by a supplied critic on its encoded values; the score is the
    first column, named critic, replacing any column of that name."""
    from kiln.operators.models import batch_predict

    rows = complete_rows(spark, base).drop("critic")
    stats, levels = feat.fit_tabular(rows, ROLES)
    # the row's own columns ride through the encoder and the predictor, so no join back is needed
    enc = feat.tabular_encode(rows, ROLES, stats, levels, rows.columns).withColumn("_input", F.concat("x", "context"))
    width = len(CONTINUOUS) + sum(len(levels[c]) for c in CATEGORICAL) + 1
    scored = batch_predict(enc, "_input", linear_critic(), rows.columns, width, out_col="_score")
    return scored.select(F.col("_score")[0].alias("critic"), *rows.columns)


def _fitted_generator(complete: DataFrame, out: str) -> DataFrame:
    """The generator of covariates and outcomes given treatment, stored under ``out`` and loaded from there."""
    return materialize(fit_generator(complete, "treat", CONTINUOUS, CATEGORICAL), f"{out}/generator")


def earnings_synthetic_table(spark: SparkSession, base: str, seed: int = 17) -> DataFrame:
    """Every person once with generated age, education, background and earnings in place of their own, for sharing a
    table that resembles the survey without its answers. Means, shares of zeros, deviations and correlations within
    each treatment group follow the complete rows. Writes the fitted generator."""
    out = run_folder(spark, "earnings_synthetic_table")
    people = earnings(spark, base).drop("u74", "u75").dropDuplicates(["person_id"])
    generator = _fitted_generator(complete_rows(spark, base).dropDuplicates(["person_id"]), out)
    generated = generate(people, ["person_id"], "treat", generator, CONTINUOUS, CATEGORICAL, seed)
    table = rows.replace_columns(people, generated, ["person_id"])
    return table.select("person_id", "treat", "age", "educ", *CATEGORICAL, "re74", "re75", "re78")


def earnings_synthetic_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rebalance earnings by treatment, fit a generator on the draws, replace every draw's covariates and outcomes with
    generated values, and compare real and synthetic means and deviations per treatment group."""
    out = run_folder(spark, "earnings_synthetic_audit")
    complete = complete_rows(spark, base)
    drawn = materialize(_balanced(complete, ["person_id"], "treat", 2 * complete.count(), 3), f"{out}/rebalanced")
    cols = CONTINUOUS + CATEGORICAL
    generated = generate(drawn, ["draw_no"], "treat", _fitted_generator(drawn, out), CONTINUOUS, CATEGORICAL, seed=17)
    synthetic = rows.replace_columns(drawn.select("draw_no", "treat", *cols), generated, ["draw_no"])
    both = drawn.select(F.lit("real").alias("source"), "treat", *cols).unionByName(synthetic.select(F.lit("synthetic").alias("source"), "treat", *cols))
    stats = {"mean": F.avg, "std": F.stddev_samp}
    named = [F.struct(F.lit(s).alias("statistic"), F.lit(c).alias("column"), stat(c).alias("value")) for s, stat in stats.items() for c in cols]
    long = both.groupBy("source", "treat").agg(F.array(*named).alias("all")).select("source", "treat", F.explode("all").alias("v"))
    value = lambda source: round2_half_even(F.max(F.when(F.col("source") == source, F.col("v.value")))).alias(source)
    return long.groupBy("v.statistic", "v.column", "treat").agg(value("real"), value("synthetic"))


# ---------------------------------------------------------------- loading and selecting


def feature_target_table(spark: SparkSession, base: str) -> DataFrame:
    """One vector of the nine model inputs and the 1978 earnings per stored row, as a model's loader takes
    them; u74 and u75 are dropped. A missing value is NaN, so a vector always has nine numbers."""
    table = rows.feature_target_select(earnings(spark, base), "re78", drop=["u74", "u75"], keep=["person_id"])
    nan = F.lit(float("nan"))
    return table.select(
        "person_id",
        F.transform("features", lambda x: F.coalesce(x, nan)).alias("features"),
        F.coalesce(F.col("re78").cast("double"), nan).alias("target"),
    )


FEATURE_TARGET_TABLE_SQL = """
SELECT person_id,
       list_transform([treat, age, educ, black, hisp, married, nodegr, re74, re75]::DOUBLE[], lambda x: coalesce(x, 'NaN'::DOUBLE)) AS features,
       coalesce(re78::DOUBLE, 'NaN'::DOUBLE) AS target
FROM earnings
"""


def earnings_row_lookup(spark: SparkSession, base: str, positions: list[int] | None = None) -> DataFrame:
    """The rows at the given 0-based ``positions`` in person_id order, one per request, as a loader's indexed
    access returns them. Without positions: the middle, first, last, middle and second row. A position
    outside the table fails the job."""
    table = earnings(spark, base)
    n = table.count()
    positions = [n // 2, 0, n - 1, n // 2, 1] if positions is None else positions
    outside = [p for p in positions if not 0 <= p < n]
    if outside:
        raise IndexError(f"earnings_row_lookup: position {outside[0]} is outside the table of {n} rows")
    requests = spark.createDataFrame(list(enumerate(positions)), "request int, position long")
    found = rows.row_lookup(table, ["person_id"], requests)
    return found.join(F.broadcast(requests), "position").select("request", "position", *table.columns)


EARNINGS_ROW_LOOKUP_SQL = """
WITH ranked AS (SELECT row_number() OVER (ORDER BY person_id) - 1 AS position, * FROM earnings),
size AS (SELECT count(*) AS n FROM earnings),
wanted AS (SELECT unnest([0, 1, 2, 3, 4]) AS request, unnest([n // 2, 0, n - 1, n // 2, 1]) AS position FROM size)
SELECT request, ranked.* FROM wanted JOIN ranked USING (position)
"""


def earnings_csv_load(spark: SparkSession, base: str) -> DataFrame:
    """The survey loaded from headed CSV files with column types inferred from the cells: whole numbers are
    long, all other columns double, those without any value included. Drops u74 and u75 and shows the
    first five rows."""
    path = f"{run_folder(spark, 'earnings_csv_load')}/csv"
    earnings(spark, base).write.option("header", True).csv(path)
    loaded = read_csv(spark, path, line_breaks=False).drop("u74", "u75")
    wide = {"int": "long", "bigint": "long"}
    loaded = loaded.select(*[F.col(c).cast(wide.get(kind, "double")).alias(c) for c, kind in loaded.dtypes])
    rows.preview(loaded, ["person_id"], 5).show()
    return loaded


EARNINGS_CSV_LOAD_SQL = """
SELECT person_id, treat::BIGINT AS treat, age, educ, black::BIGINT AS black, hisp::BIGINT AS hisp,
       married::BIGINT AS married, nodegr::BIGINT AS nodegr, re74, re75, re78
FROM earnings
"""
