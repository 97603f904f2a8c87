"""Incremental learning curves from training-log rows that arrive late and out of order.

Each micro-batch appends its rows to a merged-on-read step table (the latest logging of every step
wins, by logged_at, ties to the larger entry id) and rewrites the curve table, which has one small row
per (run, epoch, metric). Only the groups the batch touches are recomputed, from the step versions of
those groups alone; the other curve rows are carried over. After the whole log has arrived the curves
equal the batch roll-up of the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.streaming.snapshots import (
    append_delta,
    latest_per_key,
    latest_version,
    maybe_compact,
    read_latest,
    read_version,
    stored_rows,
    version_path,
)

LOG_SCHEMA = (
    "entry_id long, run_id string, epoch int, step long, metric string, value double, logged_at timestamp, received_at timestamp"
)
STEP_SCHEMA = "run_id string, epoch int, step long, metric string, value double, logged_at timestamp, entry_id long"
CURVE_SCHEMA = "run_id string, epoch int, metric string, mean_value double, steps long, last_logged timestamp"
STEP_KEY = ["run_id", "epoch", "step", "metric"]
GROUP = ["run_id", "epoch", "metric"]
# the latest logging wins, the larger entry id on equal times
RANK = ["logged_at", "entry_id"]


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, steps_root: str, curves_root: str, compact_every: int) -> None:
    """Merge one micro-batch of log rows; idempotent per batch id."""
    new = batch.select(*[c.split()[0] for c in STEP_SCHEMA.split(", ")])
    append_delta(new, steps_root, batch_id)
    touched = new.select(*GROUP).distinct()
    versions = stored_rows(spark, steps_root, STEP_SCHEMA, upto=batch_id).join(touched, GROUP, "left_semi")
    steps = latest_per_key(versions, STEP_KEY, RANK)
    fresh = (
        steps.filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy(*GROUP)
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).cast("long").alias("steps"), F.max("logged_at").alias("last_logged"))
    )
    prev_curves = read_version(spark, curves_root, latest_version(spark, curves_root, before=batch_id), CURVE_SCHEMA)
    curves = prev_curves.join(touched, GROUP, "left_anti").unionByName(fresh)
    curves.write.mode("overwrite").parquet(version_path(curves_root, batch_id))
    maybe_compact(spark, steps_root, STEP_SCHEMA, STEP_KEY, RANK, batch_id, compact_every)


def run_curve_stream(
    spark: SparkSession, landing: str, steps_root: str, curves_root: str, checkpoint: str, files_per_batch: int = 1, compact_every: int = 8
) -> DataFrame:
    """Process everything in ``landing`` (resuming from ``checkpoint``) and return the curve table."""
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, steps_root, curves_root, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(spark, curves_root, CURVE_SCHEMA)
