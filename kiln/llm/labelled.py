"""Labelled documents for fitting classifiers: which rows may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import materialize, read_table, run_folder

FOLDS = 5


def learnable(doc_id: str) -> Column:
    """False for the fifth of the ids that is held out for measuring a classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS != 0, F.lit(True))


def labelled_sample(spark: SparkSession, tables: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` learnable documents with a 0/1 ``label`` (all, if fewer): ``body`` binary, ``label`` int.

    Rows are chosen by a hash of their id, so every part of the table is equally likely to take part.
    """
    known = read_table(spark, tables, "labels").select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.filter("label IN (0, 1)").filter(learnable("doc_id")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = read_table(spark, tables, "documents").select("doc_id", F.col("text").cast("binary").alias("body"))
    found = docs.join(F.broadcast(chosen), "doc_id").select("body", "label")
    return materialize(found, f"{run_folder(spark, 'labelled-sample')}/{label}")
