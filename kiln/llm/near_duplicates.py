"""Near-duplicate documents: b-bit MinHash signatures, banded candidates, links confirmed on full shingle sets.

A document's set holds its distinct shingles of ``words`` consecutive words (ASCII letters lower-cased; a
word is a run of characters other than ASCII white space). Texts with fewer words have their whole word
sequence as one shingle; texts without words have an empty set and are linked with nothing.

1. Every text is sketched in its own task: minima of many hash functions, cut to their low bits and
   packed (the b-bit signature), plus one key per band of whole minima.
2. Documents with equal sets form one class; only its smallest id goes on.
3. Documents that share a band key are candidates. Chains of candidates form clusters, found by linking
   the members of each bucket to its smallest id.
4. Within a cluster, bit counts of the packed signatures estimate the similarity (corrected for low bits
   that agree by chance). Likely pairs that are not connected yet are confirmed on the full sets. A large
   cluster is cut into blocks, and every pair of blocks is compared in a task of its own.
5. Documents connected by confirmed links share a component.

So a large group never lists its pairs, yet no likely pair that could join two components is skipped.
A pair at the threshold misses all bands with a probability under ``MISS``.

Ids identify documents: rows that repeat an id with the same text get equal results. A row without an id
is linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import connect
from kiln.session import materialize, read_table, run_folder

MINIMA = 128
LOW_BITS = 4
MISS = 1e-4
#: Standard errors by which an estimate may fall below the threshold before a pair is ruled out.
ESTIMATE_MARGIN = 4.5
#: Documents, and shingles in their sets, that one block of a cluster holds at most, about.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 4_000_000
#: Ids of candidates (8 bytes each) that are sent to all executors.
BROADCAST_IDS = 4_000_000


def banding(similarity: float) -> tuple[int, int]:
    """Rows per band and number of bands: the longest bands that miss a pair at ``similarity`` less than MISS."""
    for rows in range(16, 1, -1):
        bands = MINIMA // rows
        if (1 - similarity**rows) ** bands <= MISS:
            return rows, bands
    return 1, MINIMA


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    factors = np.random.default_rng(width).integers(1, 1 << 63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    size = len(found) - width + 1
    total = np.full(size, width, np.uint64)
    for k in range(width):
        total += hashed[k : k + size] * factors[k]
    return np.unique(total)


def _lists(rows: list[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """An Arrow list column built from one flat buffer; None becomes NULL."""
    sizes = np.array([0 if r is None else len(r) for r in rows], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    held = [r for r in rows if r is not None]
    flat = np.concatenate(held).view(np.int64) if held else np.empty(0, np.int64)
    missing = pa.array([r is None for r in rows])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind), mask=missing)


def sketch(docs: DataFrame, doc_id: str, text: str, words: int, similarity: float) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``content`` (digest of the set), ``packed`` low bits, ``bands`` keys."""
    rows, bands = banding(similarity)
    used = rows * bands
    rng = np.random.default_rng(7)
    multiply = rng.integers(0, 1 << 63, used, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, used, dtype=np.uint64)[:, None]
    mix = rng.integers(0, 1 << 63, used, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band_start = np.arange(bands) * rows

    def one(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        minima = np.full(used, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 512):
            part = shingles[at : at + 512] * multiply
            part += shift
            np.minimum(minima, part.min(axis=1), out=minima)
        low = np.zeros(MINIMA, np.uint8)
        low[:used] = minima & np.uint64((1 << LOW_BITS) - 1)
        packed = (low[0::2] | (low[1::2] << np.uint8(4))).view(np.uint64)
        keys = np.add.reduceat(minima * mix, band_start)
        return packed, keys ^ (keys >> np.uint64(29))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, packs, keys = [], [], [], []
            for body in batch.column(1):
                found = shingle_hashes(body.as_py(), words)
                sizes.append(len(found))
                if len(found):
                    packed, band_keys = one(found)
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                else:
                    packed = band_keys = None
                    digests.append(None)
                packs.append(packed)
                keys.append(band_keys)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    _lists(packs, pa.int64()),
                    _lists(keys, pa.int64()),
                ],
                names=["id", "n_shingles", "content", "packed", "bands"],
            )

    rows_in = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))
    return rows_in.mapInArrow(
        task, "id long, n_shingles long, content binary, packed array<long>, bands array<long>"
    )


def _sets(docs: DataFrame, doc_id: str, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the ids in ``wanted``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(body.as_py(), words) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found, pa.int64())], names=["id", "shingles"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))
    if wanted.count() <= BROADCAST_IDS:  # else the texts move to the ids
        wanted = F.broadcast(wanted)
    return rows.join(wanted, "id", "left_semi").mapInArrow(task, "id long, shingles array<long>")


def _most_unequal(similarity: float, used: int) -> int:
    """Unequal low-bit minima up to which a pair can still reach ``similarity``.

    The share of equal ones estimates the similarity once chance agreement (one in 2^LOW_BITS) is taken out.
    """
    chance = 2.0**-LOW_BITS
    error = np.sqrt(similarity * (1 - similarity) / used) / (1 - chance)
    lowest = similarity - ESTIMATE_MARGIN * error
    return int(used * (1 - lowest) * (1 - chance))


def _confirmed_links(members: DataFrame, similarity: float, used: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each cell, without listing all similar pairs.

    ``members`` is partitioned and sorted by cell. Each document is compared with those it is not yet
    connected to: first by the bit counts of the packed signatures, then on the full sets.
    """
    most = _most_unequal(similarity, used)
    percent = round(100 * similarity)
    ones = np.uint64(0x1111111111111111)

    def cell(part: pa.Table) -> Iterator[tuple[int, int]]:
        ids, block = part["id"].to_numpy(), part["block"].to_numpy()
        across = part["cell"][0].as_py() != part["other"][0].as_py()
        packed = part["packed"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        sets = part["shingles"].combine_chunks()
        flat, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        group = np.arange(len(ids))
        for i in range(len(ids) - 1):
            open_to = group[i + 1 :] != group[i]
            if across:
                open_to &= block[i + 1 :] != block[i]
            others = np.flatnonzero(open_to) + i + 1
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * small >= percent * large]
            x = packed[others] ^ packed[i]
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            others = others[np.bitwise_count(x & ones).sum(axis=1) <= most]
            if not len(others):
                continue
            own = np.sort(flat[starts[i] : starts[i] + sizes[i]])
            theirs = np.concatenate([flat[starts[j] : starts[j] + sizes[j]] for j in others])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = np.add.reduceat((own[at] == theirs).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            similar = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            joined, first = np.unique(group[similar], return_index=True)
            for j in similar[first]:
                yield int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))
            group[np.isin(group, joined)] = group[i]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cells(batches):
            links = list(cell(part))
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return members.mapInArrow(task, "a long, b long")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from batches sorted by cell."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        keys = np.stack([rows[c].to_numpy() for c in ("cluster", "cell", "other")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), rows.num_rows]
        for start, end in pairwise(cuts):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(rows.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``."""
    spark = docs.sparkSession
    work = run_folder(spark, "near-duplicates")
    rows, bands = banding(similarity)
    used = rows * bands

    sketches = materialize(sketch(docs, doc_id, text, words, similarity), f"{work}/sketches")
    classes = (
        sketches.filter("content IS NOT NULL AND id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    classes = materialize(classes.select("content", "first_id"), f"{work}/classes")
    classed = sketches.join(classes, "content", "left").withColumn(
        "representative", F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id"))
    )
    single = classed.filter("id = representative AND bands IS NOT NULL")

    banded = single.select("id", F.posexplode("bands").alias("band", "key"))
    crowded = banded.groupBy("band", "key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    crowded = crowded.filter("first < last").drop("last")
    star = banded.join(crowded, ["band", "key"]).filter("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    clusters = connect(materialize(star.distinct(), f"{work}/collisions"), f"{work}/clusters")
    clusters = clusters.withColumnRenamed("component", "cluster")

    packed = single.select("id", "packed", "n_shingles").dropDuplicates(["id"]).join(clusters, "id")
    packed = materialize(packed, f"{work}/packed")
    load = packed.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    sets = _sets(docs, doc_id, text, words, packed.select("id")).dropDuplicates(["id"])
    members = packed.join(load, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda x: F.struct(F.least(x, "block").alias("cell"), F.greatest(x, "block").alias("other")),
    )
    members = members.join(sets, "id").withColumn("pair", F.explode(cells))
    members = members.select("cluster", "pair.cell", "pair.other", "block", "id", "packed", "shingles")
    members = members.repartition("cluster", "cell", "other").sortWithinPartitions("cluster", "cell", "other", "id")
    links = materialize(_confirmed_links(members, similarity, used), f"{work}/links")
    components = connect(links, f"{work}/components")

    placed = classed.select("id", "n_shingles", "representative").join(
        components.withColumnRenamed("id", "representative"), "representative", "left"
    )
    component = F.coalesce("component", "representative")
    return placed.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, directly or through others."""
    docs = read_table(spark, tables, "documents")
    return near_duplicates(docs, words=3, similarity=0.85)
