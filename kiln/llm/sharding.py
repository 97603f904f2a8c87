"""Shards of bounded size by extendible hashing.

A row's place is the bit string of its key's hash. A directory, indexed by a prefix of these bits, names the
shard of every entry. A bucket that holds more bytes than allowed is split on the next bit, and only such a
bucket, so dense regions get longer prefixes than sparse ones. A shard's name is its prefix.

Everything is built-in DataFrame work: sizes are summed per directory entry, then per prefix, and rows look
their entry up. Whole rows are then written by shard. Rows that share a key are told apart by further bits
drawn per row, so a key that holds a third of the table spreads over many shards. Only a single row above the
limit has a larger shard, alone. NULL texts count no bytes; NULL keys are a key like any other. An empty table
has no shards.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import materialize, read_table, run_folder

SHARD_BYTES = 64 << 20
#: Directory entries per shard at first, as a power of two, and bits added where they don't suffice.
SPARE_BITS = 4
MORE_BITS = 8
ALL_BITS = 128
#: Files that a shard is written to at most, so that several tasks share the work.
SHARD_FILES = 8
#: The columns that rows get, and the one that names their folder.
ADDED = ("n_bytes", "shard", "shard_bytes", "shard_rows")
FOLDER = "shard_folder"


def _directory(rows: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """``entry`` (``depth`` bits) with the shortest prefix over ``known`` bits that fits, or NULL if none does."""
    entries = rows.groupBy(F.substring("bits", 1, depth).alias("entry")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
    )
    prefixes = entries.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(depth))))
    prefixes = prefixes.withColumn("shard", F.substring("entry", F.lit(1), F.col("depth")))
    buckets = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
    fits = buckets.filter((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.length("shard") == ALL_BITS))
    found = prefixes.select("entry", "depth", "shard").join(fits, "shard", "left")
    best = F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), F.when(F.col("shard_rows").isNotNull(), F.col("depth")))
    return found.groupBy("entry").agg(best.alias("best")).select("entry", "best.*")


def _renamed(columns: list[str]) -> list[str]:
    """The names of the rows' own columns, with underscores behind those that the added columns take."""
    taken = {c.lower() for c in (*columns, *ADDED, FOLDER)}
    out = []
    for name in columns:
        if name.lower() in (*ADDED, FOLDER):
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
        out.append(name)
    return out


def shard(rows: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` as they were written, one folder per shard, with all their columns and those in ``ADDED``.

    These are the bytes of the row's text, its shard (bits), and the bytes and rows of that shard. A column of ``rows``
    with such a name gets an underscore.
    """
    work = run_folder(rows.sparkSession, "sharding")
    names = _renamed(rows.columns)
    own = rows.toDF(*names)
    key, text = (names[[c.lower() for c in rows.columns].index(c.lower())] for c in (key, text))
    stored = own.select(
        F.struct("*").alias("own"),
        F.xxhash64(key).alias("key_hash"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    stored.write.option("compression", "zstd").parquet(f"{work}/rows")
    stored = rows.sparkSession.read.parquet(f"{work}/rows")
    bits = [F.lpad(F.bin(h), 64, "0") for h in ("key_hash", F.xxhash64("row"))]
    stored = stored.withColumn("bits", F.concat(*bits))
    left = stored.select("bits", "n_bytes")
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, max(1, ceil(log2(max(1, total) / limit)) + SPARE_BITS)
    homes = []
    while True:
        entry = F.substring("bits", 1, min(depth, ALL_BITS))
        directory = materialize(_directory(left, known, min(depth, ALL_BITS), limit), f"{work}/directory-{depth}")
        homes.append(f"home_{depth}")
        found = directory.filter("shard_rows IS NOT NULL").select("entry", F.struct("shard", "shard_bytes", "shard_rows").alias(homes[-1]))
        stored = stored.withColumn("entry", entry).join(found, "entry", "left").drop("entry")
        too_large = directory.filter("shard_rows IS NULL").select("entry")
        if too_large.isEmpty():
            break
        left = left.withColumn("entry", entry).join(too_large, "entry", "left_semi").drop("entry")
        left = materialize(left, f"{work}/left-{depth}")
        known, depth = depth + 1, depth + MORE_BITS

    placed = stored.select("own", "n_bytes", F.coalesce(*homes).alias("home"), F.pmod("row", F.lit(SHARD_FILES)).alias("file"))
    placed = placed.repartition("home.shard", "file")
    placed = placed.select("own.*", "n_bytes", "home.*", F.concat(F.lit("b"), "home.shard").alias(FOLDER))
    placed.write.partitionBy(FOLDER).option("compression", "zstd").parquet(f"{work}/shards")
    return rows.sparkSession.read.schema(placed.drop(FOLDER).schema).parquet(f"{work}/shards").select(*placed.drop(FOLDER).columns)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in its shard, with at most 64 MB of text in each."""
    return shard(read_table(spark, tables, "documents"))
