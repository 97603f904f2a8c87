"""Keyed tables maintained by Structured Streaming queries, merged on read.

A micro-batch appends its rows as one immutable delta, ``deltas/v=<batch id>``, so its cost grows with
the batch and not with the table. Every ``compact_every`` batches the latest base and the newer deltas
are merged into a new base, ``base/v=<batch id>``. The current table is the latest complete base
plus every later complete delta, reduced to one row per key by the caller's order. Readers skip a
version without its ``_SUCCESS`` marker, so a half-written delta or base is never seen.

A restarted query replays its last unfinished batch with the same id. That rewrites the same delta,
and the same base from the same inputs, so a stop at any point neither loses nor doubles rows. Small
derived tables that are cheap to rewrite use whole versions (``version_path``). Folders are listed
through Hadoop's FileSystem, so tables can live on any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath.suffix("/_SUCCESS")))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose writes finished, ascending."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and is_complete(spark, version_path(root, int(name[2:]))):
            versions.append(int(name[2:]))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest completed version (below ``before`` when given), or None."""
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_version(spark, root, latest_version(spark, root), schema)


def latest_per_key(df: DataFrame, key: list[str], rank: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``rank`` columns, compared in order (NULL loses).

    ``max_by`` is an ordinary aggregate, so it combines map-side: a key with a huge number of row
    versions is reduced in every task before the shuffle, never gathered into one task.
    """
    values = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*rank)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def append_delta(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows as delta ``batch_id`` (rewritten whole when the batch is replayed)."""
    df.write.mode("overwrite").parquet(version_path(f"{root}/deltas", batch_id))


def stored_rows(spark: SparkSession, root: str, schema: str, upto: int | None = None, below: int | None = None) -> DataFrame:
    """Every stored row version: the latest complete base at or below ``upto`` (and under ``below``) and the complete deltas
    after it, each tagged with ``_version`` (later batches have larger versions)."""
    bases = [v for v in complete_versions(spark, f"{root}/base") if (upto is None or v <= upto) and (below is None or v < below)]
    base = bases[-1] if bases else None
    deltas = [v for v in complete_versions(spark, f"{root}/deltas") if (base is None or v > base) and (upto is None or v <= upto)]
    parts = [] if base is None else [(base, version_path(f"{root}/base", base))]
    parts += [(v, version_path(f"{root}/deltas", v)) for v in deltas]
    out = spark.createDataFrame([], schema).withColumn("_version", F.lit(None).cast("long"))
    for v, path in parts:
        out = out.unionByName(spark.read.schema(schema).parquet(path).withColumn("_version", F.lit(v).cast("long")))
    return out


def current_table(spark: SparkSession, root: str, schema: str, key: list[str], rank: list[str], upto: int | None = None) -> DataFrame:
    """The table as of batch ``upto``: one row per key, the largest by ``rank``, then the latest batch."""
    rows = stored_rows(spark, root, schema, upto)
    return latest_per_key(rows, key, [*rank, "_version"]).drop("_version")


def maybe_compact(spark: SparkSession, root: str, schema: str, key: list[str], rank: list[str], batch_id: int, compact_every: int) -> None:
    """Every ``compact_every`` batches, fold the base and newer deltas into base ``batch_id``."""
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        # A replayed batch finds the base it wrote before; it reads older ones only, as it overwrites that one.
        rows = stored_rows(spark, root, schema, upto=batch_id, below=batch_id)
        merged = latest_per_key(rows, key, [*rank, "_version"]).drop("_version")
        merged.write.mode("overwrite").parquet(version_path(f"{root}/base", batch_id))
