"""Session helpers: building a session, reading input tables and finding the shared work folder.

Jobs write their side outputs (rejected rows, fitted state, reports) and cut long lineages under the
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so it is
read from the session and never invented there; only a local session gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kiln") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, Arrow, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table, stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` wins; a local session without one gets a fresh private folder. A cluster
    session without one is a configuration error, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: a durable cut of the lineage that survives lost executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
