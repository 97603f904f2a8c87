"""From raw documents to packed training sequences: drop toxic and poor texts, thin out copies, pack the rest.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. ``run`` stores every stage's result,
so a lost executor costs one stage at most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import near_duplicates, packing, quality_rules, toxicity
from kiln.session import materialize, read_table, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject; texts without words stay."""
    return docs.filter(toxicity.score(toxicity.learn(spark, tables), F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the quality rules; empty and very short texts go."""
    judged = quality_rules.judge(docs.select(F.struct("*").alias("row"), "text"))
    return judged.filter("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id; rows without an id come last.

    Rows are told apart by a number of their own, so ids can be missing or repeated, with the same text or another.
    """
    work = run_folder(spark, "copies")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, f"{work}/rows")
    groups = near_duplicates.near_duplicates(rows, doc_id="row").select("row", "component_id")
    groups = materialize(groups.join(rows.select("row", "doc_id"), "row"), f"{work}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row")
    dropped = materialize(groups.select("row").join(kept, "row", "left_anti"), f"{work}/dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of at most 1,024 tokens with their ids and the document pieces that they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_sequences(packing.cut(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
