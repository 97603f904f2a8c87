"""Jobs over training-metric logs: deduplicating restarted epochs, per-epoch learning curves,
running means within an epoch, checkpoint selection by validation loss, and scaled frame sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import read_table, run_folder

STEP_KEY = ["run_id", "epoch", "step", "metric"]


def train_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "train_log")


def latest_logging(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, step, metric): the latest logged_at wins, ties to the larger entry_id.

    ``max_by`` over a struct is an ordinary aggregate, so it combines map-side; repeated copies of one
    entry collapse into the same winner.
    """
    latest = log.groupBy(*STEP_KEY).agg(
        F.max_by(F.struct("value", "logged_at", "entry_id"), F.struct("logged_at", "entry_id")).alias("_w"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return latest.select(*STEP_KEY, "_w.value", "_w.logged_at", "_w.entry_id", "_rows")


def kept_steps(log: DataFrame) -> DataFrame:
    """The latest logging of each step with a usable value (NULL and NaN dropped)."""
    latest = latest_logging(log)
    return latest.filter(F.col("value").isNotNull() & ~F.isnan("value")).drop("_rows")


def curves(steps: DataFrame) -> DataFrame:
    return steps.groupBy("run_id", "epoch", "metric").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).cast("long").alias("steps"), F.max("logged_at").alias("last_logged")
    )


def training_curve_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch mean of every metric over the latest logging of each step after restarts. Writes the
    deduplicated log and the counts of replaced and dropped rows."""
    log = train_log(spark, base).dropDuplicates(["entry_id"])
    out = run_folder(spark, "training_curve_rollup")
    latest = latest_logging(log)
    latest.filter(F.col("value").isNotNull() & ~F.isnan("value")).drop("_rows").write.mode("overwrite").parquet(f"{out}/dedup_log")
    latest.agg(
        F.sum(F.col("_rows") - 1).cast("long").alias("replaced"),
        F.count_if(F.col("value").isNull() | F.isnan("value")).cast("long").alias("dropped"),
    ).write.mode("overwrite").parquet(f"{out}/counts")
    steps = spark.read.parquet(f"{out}/dedup_log")
    return curves(steps)


_KEPT_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id) * FROM train_log),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step, metric ORDER BY logged_at DESC, entry_id DESC) AS rn FROM d),
k AS (SELECT * FROM r WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value))
"""

TRAINING_CURVE_ROLLUP_SQL = (
    _KEPT_SQL
    + """SELECT run_id, epoch, metric, avg(value) AS mean_value, CAST(count(*) AS BIGINT) AS steps, max(logged_at) AS last_logged
FROM k GROUP BY ALL"""
)


def running_metric_mean(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative mean of each metric within an epoch, step by step. The window is keyed by run, epoch
    and metric, so one task holds one epoch's steps of one metric."""
    steps = kept_steps(train_log(spark, base).dropDuplicates(["entry_id"]))
    w = Window.partitionBy("run_id", "epoch", "metric").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("run_id", "epoch", "metric", "step", "value", F.avg("value").over(w).alias("running_mean"))


RUNNING_METRIC_MEAN_SQL = (
    _KEPT_SQL
    + """SELECT run_id, epoch, metric, step, value,
  avg(value) OVER (PARTITION BY run_id, epoch, metric ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM k"""
)


def best_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Epochs whose validation loss is strictly below every earlier epoch's of the run, and the run's
    last such epoch (the checkpoint that would be kept)."""
    c = curves(kept_steps(train_log(spark, base).dropDuplicates(["entry_id"]))).filter(F.col("metric") == "val_loss")
    c = c.select("run_id", "epoch", F.col("mean_value").alias("val_loss"))
    # per-epoch rows: a run has one row per epoch, so a window per run is small
    before = F.min("val_loss").over(Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("improved", before.isNull() | (F.col("val_loss") < before))
    last = F.max(F.when(F.col("improved"), F.col("epoch"))).over(Window.partitionBy("run_id"))
    return c.withColumn("best", F.col("epoch") == last).select("run_id", "epoch", "val_loss", "improved", "best")


BEST_EPOCH_SQL = (
    _KEPT_SQL
    + """, c AS (SELECT run_id, epoch, avg(value) AS val_loss FROM k WHERE metric = 'val_loss' GROUP BY ALL),
i AS (SELECT *, coalesce(val_loss < min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved FROM c)
SELECT run_id, epoch, val_loss, improved, epoch = max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id) AS best FROM i"""
)


def training_run_health(spark: SparkSession, base: str) -> DataFrame:
    """Per run: how far it got, how many entries restarts logged again, and how many current values are
    missing or diverged (NaN or infinite), with the first diverged epoch. Entries count once however
    often they arrive; a value that a restart replaced no longer counts as diverged."""
    entries = train_log(spark, base).dropDuplicates(["entry_id"])
    steps = entries.groupBy(*STEP_KEY).agg(
        F.max(F.struct("logged_at", "entry_id", "value")).alias("current"),
        F.min("logged_at").alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    value = F.col("current.value")
    diverged = F.isnan(value) | (F.abs(value) == float("inf"))
    return steps.groupBy("run_id").agg(
        F.max("epoch").cast("int").alias("last_epoch"),
        F.sum("n").alias("entries"),
        F.sum(F.col("n") - 1).alias("replaced"),
        F.count_if(value.isNull()).alias("missing"),
        F.count_if(diverged).alias("diverged"),
        F.min(F.when(diverged, F.col("epoch"))).cast("int").alias("diverged_epoch"),
        F.min("first").alias("first_logged"),
        F.max("current.logged_at").alias("last_logged"),
    )


TRAINING_RUN_HEALTH_SQL = """
WITH entries AS (SELECT DISTINCT ON (entry_id) * FROM train_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step, metric ORDER BY logged_at DESC, entry_id DESC) = 1 AS current,
                  isnan(value) OR isinf(value) AS broken FROM entries)
SELECT run_id, max(epoch) AS last_epoch, count(*) AS entries, count_if(NOT current) AS replaced,
       count_if(current AND value IS NULL) AS missing, count_if(current AND broken) AS diverged,
       min(epoch) FILTER (current AND broken) AS diverged_epoch, min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM ranked GROUP BY run_id
"""
