"""Exact dense row numbers over a whole table without pulling it into one partition.

A window ``row_number()`` with no ``partitionBy`` sorts every row in a single task. Both functions
here instead cut the rows into ordered buckets, count each bucket (a tiny table), turn the counts
into running offsets, and number rows inside their bucket only. The work spreads over all tasks and
the only data that meets in one place is one row per bucket.

``rank_by_hash`` orders by a seeded hash (random permutations, splits, batches). The hash's top bits
are already order-preserving, uniform buckets, so no sampling or materialization is needed and the
result is deterministic on re-execution.

``rank_by_order`` orders by arbitrary sortable columns. Spark's range partitioner picks the bucket
bounds by sampling; the bucketed rows are checkpointed once so that counts and offsets stay
consistent even when an executor is lost and a stage reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.random import BITS
from kiln.session import checkpoint_dir


def _bucket_count(df: DataFrame, per_partition: int = 4, low: int = 16, high: int = 1 << 16) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(low, min(high, parts * per_partition))


def _offsets(stats: DataFrame, partition_cols: list[str], bucket: str) -> DataFrame:
    w = Window.partitionBy(*partition_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))


def _join_null_safe(data: DataFrame, offsets: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Join the per-bucket offsets back; group values may be NULL, so compare them null-safely."""
    renamed = offsets
    for i, c in enumerate(partition_cols):
        renamed = renamed.withColumnRenamed(c, f"_g{i}")
    renamed = renamed.withColumnRenamed("_bucket", "_gb")
    cond = data["_bucket"] == renamed["_gb"]
    for i, c in enumerate(partition_cols):
        cond = cond & data[c].eqNullSafe(renamed[f"_g{i}"])
    out = data.join(F.broadcast(renamed) if not partition_cols else renamed, cond)  # one row per bucket
    return out.drop("_gb", *[f"_g{i}" for i in range(len(partition_cols))])


def rank_by_hash(
    df: DataFrame,
    bits: Column,
    tiebreak: list[str],
    partition_cols: list[str] | tuple = (),
    name: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 0-based dense ``name`` ordered by ``bits`` (a 53-bit hash) then ``tiebreak``, per partition group."""
    partition_cols = list(partition_cols)
    nb = buckets or _bucket_count(df)
    shift = BITS - max(1, (nb - 1).bit_length())
    data = df.withColumn("_bits", bits).withColumn("_bucket", F.shiftright(F.col("_bits"), shift))
    stats = data.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(stats, partition_cols, "_bucket").select(*partition_cols, "_bucket", "_offset")
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy("_bits", *tiebreak)
    out = _join_null_safe(data, offsets, partition_cols).withColumn(
        name, (F.col("_offset") + F.row_number().over(w) - 1).cast("long")
    )
    return out.drop("_bits", "_bucket", "_offset")


def rank_by_order(
    df: DataFrame,
    order_cols: list,
    partition_cols: list[str] | tuple = (),
    name: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 0-based dense ``name`` in ``order_cols`` order within each ``partition_cols`` group.

    Select only the columns the caller needs before ranking: the bucketed rows are checkpointed.
    """
    partition_cols = list(partition_cols)
    checkpoint_dir(df.sparkSession)
    nb = buckets or _bucket_count(df, per_partition=1, low=8)
    keys = [*partition_cols, *order_cols]
    ranged = (
        df.repartitionByRange(nb, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy(*partition_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    offsets = _offsets(stats, partition_cols, "_bucket").select(*partition_cols, "_bucket", "_first", "_offset")
    out = _join_null_safe(ranged, offsets, partition_cols).withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long")
    )
    return out.drop("_bucket", "_local", "_first", "_offset")


def running_sum(df: DataFrame, order_cols: list[str], amount: str, partition_cols: list[str] | tuple = (), name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that stand before this one in ``order_cols`` order
    within its ``partition_cols`` group. Rows must differ in these columns."""
    partition_cols = list(partition_cols)
    checkpoint_dir(df.sparkSession)
    nb = _bucket_count(df, per_partition=1, low=8)
    ranged = df.repartitionByRange(nb, *partition_cols, *order_cols).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    stats = ranged.groupBy(*partition_cols, "_bucket").agg(F.sum(amount).alias("_n"))
    offsets = _offsets(stats, partition_cols, "_bucket").select(*partition_cols, "_bucket", "_offset")
    earlier = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = _join_null_safe(ranged, offsets, partition_cols).withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    return out.drop("_bucket", "_offset")
