"""Best-fit packing of tokenized documents into fixed-length sequences, as bulk-synchronous rounds.

Only documents longer than a sequence are cut: into full pieces and one shorter first piece. Full pieces
are sequences by themselves. The others are packed in rounds, each a few Spark stages over slim rows:

1. The longest open pieces start new sequences, as many as the open tokens need at least.
2. Pieces and gaps are sorted together by size, gaps first. One sweep over this order matches each piece
   with the smallest gap that is still free and large enough: a gap raises a running level, a piece
   lowers it, and a piece belongs to the last gap on its level. The sweep needs only counts per size and
   ranks within a size, so it runs in all tasks at once.
3. Every gap takes one piece at most; larger pieces have their choice first. Gaps shrink, and the next
   round begins. When nothing fits any more, step 1 opens further sequences.

Very short pieces are joined into bundles first, so a gap fills in few rounds. A NULL text is empty: its
only token is the end token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import ceil, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.tokens import ByteBpe
from kiln.operators.slices import slices
from kiln.session import materialize, read_table, run_folder

LENGTH = 1024
END_TOKEN = 2
#: Texts whose ids a task holds at a time.
TEXTS_AT_ONCE = 256
#: Pieces up to this share of a sequence are bundled.
BUNDLED = 1 / 32
#: New sequences up to this number are drawn exactly.
EXACT_STARTS = 1000
#: Rows of one size that one task ranks, about.
RANKED_ROWS = 1_000_000


def cut(docs: DataFrame, tokenizer: str, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON). It is read here and travels with the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_TOKEN], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * ids

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(definition.value)
        for batch in slices(batches, TEXTS_AT_ONCE):
            rows = []
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = encoder.encode(body.as_py() or "") + end
                total = len(found) // 4
                starts = [0, *range(total % length or length, total, length)]
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    part = found[4 * a : 4 * b]
                    rows.append((name, i, a, b - a, crc32(part), np.frombuffer(part, "<i4"))[: len(names)])
            columns = list(zip(*rows, strict=True)) or [[] for _ in names]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(task, schema)


def _bundles(open_pieces: DataFrame, small: int, rows: int) -> DataFrame:
    """``piece_id, size, item, inner``: the item a piece belongs to and its place inside.

    Pieces up to ``small`` tokens are strung together until a bundle holds ``small`` tokens or more.
    """
    short = open_pieces.filter(F.col("size") <= small)
    group = F.pmod(F.xxhash64("piece_id"), F.lit(ceil(rows / 10_000)))
    before = Window.partitionBy("group").orderBy("piece_id").rowsBetween(Window.unboundedPreceding, -1)
    short = short.withColumn("group", group).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    short = short.withColumn("bundle", F.floor(F.col("before") / small))
    inside = Window.partitionBy("group", "bundle")
    short = short.select(
        "piece_id",
        "size",
        F.min("piece_id").over(inside).alias("item"),
        (F.col("before") - F.min("before").over(inside)).alias("inner"),
    )
    long = open_pieces.filter(F.col("size") > small)
    return short.unionByName(long.select("piece_id", "size", F.col("piece_id").alias("item"), F.lit(0).cast("long").alias("inner")))


def _sweep(state: DataFrame, rows: int) -> DataFrame:
    """``state`` (gap: boolean, size, id) with ``partner`` and ``partner_size``: what each gap takes, and
    for pieces the gap that takes them."""
    parts = max(1, rows // RANKED_ROWS)
    state = state.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    block = ["size", "gap", "part"]
    counts = state.groupBy(*block).agg(F.count("*").alias("n"))
    order = [F.desc("size"), F.desc("gap"), "part"]
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    signed = F.when(F.col("gap"), F.col("n")).otherwise(-F.col("n"))
    counts = counts.withColumn("level_before", F.coalesce(F.sum(signed).over(earlier), F.lit(0))).drop("n")
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("id"))
    ranked = state.withColumn("rank", rank).join(counts, block)
    level = F.when(F.col("gap"), F.col("level_before") + F.col("rank")).otherwise(F.col("level_before") - F.col("rank") + 1)
    side = Window.partitionBy("level").orderBy(*order)
    ranked = ranked.withColumn("level", level)
    near = F.struct("gap", "id", "size")
    next_to = F.when(F.col("gap"), F.lead(near).over(side)).otherwise(F.lag(near).over(side))
    ranked = ranked.withColumn("near", next_to)
    fits = F.col("near.gap") != F.col("gap")
    return ranked.select(
        "gap", "size", "id", F.when(fits, F.col("near.id")).alias("partner"), F.when(fits, F.col("near.size")).alias("partner_size")
    )


def _first_of_sequences(items: DataFrame, length: int, turn: int) -> Column:
    """A condition for the longest ``items``, as many as their tokens need sequences, or a few less.

    Among pieces of the size at the border a seeded hash decides. The counts are per size, so they are few.
    """
    sizes = sorted(((r["size"], r["n"]) for r in items.groupBy("size").agg(F.count("*").alias("n")).collect()), reverse=True)
    wanted = ceil(sum(size * n for size, n in sizes) / length)
    wanted = max(wanted, sum(n for size, n in sizes if size > length // 2))
    draw = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 62))
    for size, n in sizes:
        if wanted <= n:
            break
        wanted -= n
    if wanted <= EXACT_STARTS:
        last = items.filter(F.col("size") == size).select(draw.alias("draw")).orderBy("draw").limit(wanted)
        border = last.agg(F.max("draw")).first()[0]
    else:
        border = int((wanted - 3 * sqrt(wanted)) / n * (1 << 62))
    return (F.col("size") > size) | ((F.col("size") == size) & (draw <= border))


def place(pieces: DataFrame, length: int, work: str) -> DataFrame:
    """``piece_id, sequence_id, offset`` for every piece (piece_id, length) shorter than a sequence."""
    spark = pieces.sparkSession
    open_pieces = pieces.filter(F.col("length") < length).select("piece_id", F.col("length").alias("size"))
    rows = open_pieces.count()
    members = materialize(_bundles(open_pieces, max(1, int(length * BUNDLED)), max(1, rows)), f"{work}/members")
    items = members.groupBy("item").agg(F.sum("size").alias("size")).select("size", F.col("item").alias("id"))
    items = materialize(items, f"{work}/items")
    gaps = items.limit(0)
    turn, placed = 0, []
    left, opening = rows, True
    while left:
        if opening:
            starts = _first_of_sequences(items, length, turn)
            first = materialize(
                items.filter(starts).select("id", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "size"),
                f"{work}/placed-{turn}-first",
            )
            placed.append(f"{work}/placed-{turn}-first")
            items = items.filter(~starts)
            gaps = gaps.unionByName(first.select((length - F.col("size")).alias("size"), "id"))
        state = gaps.withColumn("gap", F.lit(True)).unionByName(items.withColumn("gap", F.lit(False)))
        step = materialize(_sweep(state, rows), f"{work}/step-{turn}")
        taken = step.filter("gap AND partner IS NOT NULL")
        taken = taken.select(F.col("partner").alias("id"), F.col("id").alias("sequence_id"), (length - F.col("size")).alias("offset"), F.col("partner_size").alias("size"))
        taken.write.parquet(f"{work}/placed-{turn}")
        placed.append(f"{work}/placed-{turn}")
        items = step.filter("NOT gap AND partner IS NULL").select("size", "id")
        found = step.agg(
            F.count_if(~F.col("gap") & F.col("partner").isNull()).alias("left"),
            F.count_if(~F.col("gap") & F.col("partner").isNotNull()).alias("moved"),
            F.min(F.when(~F.col("gap") & F.col("partner").isNull(), F.col("size"))).alias("least"),
        ).first()
        left, opening = found["left"], not found["moved"]
        room = F.col("size") - F.coalesce("partner_size", F.lit(0))
        gaps = step.filter("gap").select(room.alias("size"), "id").filter(F.col("size") >= (found["least"] or 0))
        turn += 1
    if not placed:
        return spark.createDataFrame([], "piece_id long, sequence_id long, offset long")
    homes = spark.read.parquet(*placed).select(F.col("id").alias("item"), "sequence_id", F.col("offset"))
    return members.join(homes, "item").select("piece_id", "sequence_id", (F.col("offset") + F.col("inner")).alias("offset"))


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``length`` tokens."""
    work = run_folder(pieces.sparkSession, "packing")
    stored = materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()), f"{work}/pieces")
    homes = place(stored, length, work)
    out = stored.join(homes, "piece_id", "left")
    return out.withColumn("sequence_id", F.coalesce("sequence_id", "piece_id")).withColumn(
        "offset", F.coalesce("offset", F.lit(0)).cast("long")
    ).drop("piece_id")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids and the pieces they come from, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return rows.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"),
    )


def pack_sequences(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (with ids) packed as by ``pack``, with the columns of ``sequences``.

    A piece as long as a sequence is one by itself, so only the ids of shorter ones are moved between tasks."""
    work = run_folder(pieces.sparkSession, "packing")
    stored = materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()), f"{work}/pieces")
    homes = place(stored, length, work)
    alone = F.struct(F.lit(0).cast("long").alias("offset"), "doc_id", "piece", "length")
    full = stored.filter(F.col("length") >= length).select(F.col("piece_id").alias("sequence_id"), "ids", F.array(alone).alias("pieces"))
    return full.unionByName(sequences(stored.filter(F.col("length") < length).join(homes, "piece_id")))


def pack_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut(read_table(spark, tables, "documents"), tokenizer, ids=False))
