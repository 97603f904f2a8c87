"""Streaming ingestion of scraped comments into a clean table keyed by comment id.

Files of scraped rows arrive in a landing folder. Each micro-batch is cleaned with the same rules as
the batch cleaning job, its rejected rows are written under the batch id, and its kept rows are
appended as a delta of the merged-on-read table (see ``kiln.streaming.snapshots``). A comment id
seen again is replaced by its latest scrape, never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import parse_label
from kiln.streaming.snapshots import append_delta, current_table, maybe_compact

CLEAN_SCHEMA = "comment_id long, video_id string, comment string, label long, published_at timestamp, scraped_at timestamp"
RAW_SCHEMA = (
    "comment_id long, video_id string, comment string, likes long, sentiment string, published_at timestamp, scraped_at timestamp"
)
KEY = ["comment_id"]
# the latest scrape wins; a missing scrape time loses
RANK = ["scraped_at"]


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_root: str, rejected_root: str, compact_every: int) -> None:
    """Clean one micro-batch, write its rejected rows and append its kept rows (idempotent per batch id)."""
    labelled = batch.withColumn("label", parse_label("sentiment"))
    reason = F.when(F.col("comment").isNull(), F.lit("missing_comment")).when(F.col("label").isNull(), F.lit("bad_label"))
    labelled = labelled.withColumn("reason", reason)
    labelled.filter(F.col("reason").isNotNull()).select("comment_id", "video_id", "comment", "sentiment", "scraped_at", "reason").write.mode(
        "overwrite"
    ).parquet(f"{rejected_root}/batch={batch_id:012d}")
    kept = labelled.filter(F.col("reason").isNull()).select(*[c.split()[0] for c in CLEAN_SCHEMA.split(", ")])
    append_delta(kept, table_root, batch_id)
    maybe_compact(spark, table_root, CLEAN_SCHEMA, KEY, RANK, batch_id, compact_every)


def clean_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The upserted table as of the last finished batch."""
    return current_table(spark, table_root, CLEAN_SCHEMA, KEY, RANK)


def run_upsert_stream(
    spark: SparkSession, landing: str, table_root: str, rejected_root: str, checkpoint: str, files_per_batch: int = 1, compact_every: int = 8
) -> DataFrame:
    """Process everything in ``landing`` (resuming from ``checkpoint``) and return the stored table."""
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, table_root, rejected_root, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return clean_table(spark, table_root)
