"""Headed CSV files with quoted fields, parsed by many tasks however large a file is.

A quoted field may hold line feeds, so a task that starts in the middle of a file cannot tell whether its first line
begins a record. Two passes solve this. In the first, every block of a file reports for both cases whether it ends
inside quotes and how many records start in it. Chained over the blocks of a file, these reports tell how each block
really starts and the number of its first record. In the second pass all blocks are parsed at once. Records that
reach over the end of a block are put together from their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A field of a CSV record: quoted, with any text that follows the closing quote, or bare.
CSV_FIELD = re.compile(r'"([^"]*(?:""[^"]*)*)"([^,\n]*)|([^,\n]*)')
TO_CLOSING_QUOTE = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')
RECORDS_PER_BATCH = 4096
FIELDS = pa.list_(pa.string())


def split_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text as lists of fields; an empty line is a record without fields.

    A quoted field may hold commas, line feeds and doubled quotes. Every other character, a backslash or a
    carriage return included, stands for itself. A quote that is never closed is plain text."""
    at = 0
    while at < len(text):
        if text[at] == "\n":
            yield []
            at += 1
            continue
        fields, more = [], True
        while more:
            found = CSV_FIELD.match(text, at)
            quoted, rest, bare = found.groups()
            fields.append(bare if quoted is None else quoted.replace('""', '"') + rest)
            more = text[found.end() : found.end() + 1] == ","
            at = found.end() + 1
        yield fields


def inside_quotes(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``, which starts inside one or begins a record."""
    if b'"' not in line:
        return inside
    at = 0 if inside else line.startswith(b'"')
    inside = inside or at == 1
    while True:
        if inside:
            closing = TO_CLOSING_QUOTE.match(line, at)
            if not closing:
                return True
            at = closing.end()
        comma = line.find(b",", at)
        if comma < 0:
            return False
        inside = line[comma + 1 : comma + 2] == b'"'
        at = comma + 1 + inside


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The lines of each block, the last column, under the values of all other columns."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    for block, lines in groupby(rows, key=lambda row: row[:-1]):
        yield block, (line[-1] for line in lines)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, if it starts outside and if it starts inside quotes: does it end inside, how many records start."""
    for (file, block), lines in _blocks(batches):
        inside, started = [False, True], [0, 0]
        for line in lines:
            for case in (0, 1):
                started[case] += not inside[case]
                inside[case] = inside_quotes(line, inside[case])
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "inside": inside, "started": started}], REPORT)


REPORT = pa.schema([("file", pa.string()), ("block", pa.int64()), ("inside", pa.list_(pa.bool_())), ("started", pa.list_(pa.int64()))])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ordered reports of each file to how its blocks start: inside quotes or not, and the number of the next record."""
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("inside", pa.bool_()), ("first", pa.int64())])
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            inside, first = False, 0
            for report in row["reports"]:
                found.append({"file": row["file"], "block": report["block"], "inside": inside, "first": first})
                first += report["started"][inside]
                inside = report["inside"][inside]
        yield pa.RecordBatch.from_pylist(found, schema)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records of each block. One that is cut by the block's start or end comes as a part, with its bytes."""
    schema = pa.schema([("file", pa.string()), ("number", pa.int64()), ("fields", FIELDS), ("part", pa.binary()), ("block", pa.int64()), ("continued", pa.bool_())])

    def records() -> Iterator[tuple]:
        for (file, block, inside, number), lines in _blocks(batches):
            held, continued = [], inside
            for line in lines:
                held.append(line)
                inside = inside_quotes(line, inside)
                if not inside:
                    text = b"\n".join(held)
                    if continued:
                        yield file, number, None, text, block, True
                    else:
                        yield file, number, next(split_records(text.decode("utf-8", "replace") + "\n")), None, block, False
                        number += 1
                    held, continued = [], False
            if held:
                yield file, number, None, b"\n".join(held), block, continued

    for some in batched(records(), RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from their parts. A quote that is never closed leaves several records in one text."""
    for batch in batches:
        for file, number, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = b"\n".join(part["part"] for part in parts).decode("utf-8", "replace")
            for some in batched(enumerate(split_records(text + "\n"), number), RECORDS_PER_BATCH):
                numbers, fields = zip(*some, strict=True)
                arrays = [pa.array([file] * len(some)), pa.array(numbers, pa.int64()), pa.array(fields, FIELDS)]
                yield pa.RecordBatch.from_arrays(arrays, names=["file", "number", "fields"])


def all_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``, headers included: file, number (from 0 in each file) and fields.

    How each block starts is broadcast: one short row for each block that Spark reads at a time (128 MB by default).
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file")
    lines = lines.select(file, F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    reports = lines.mapInArrow(_report, "file string, block long, inside array<boolean>, started array<long>")
    reports = reports.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("block", "inside", "started"))).alias("reports"))
    starts = reports.mapInArrow(_chain, "file string, block long, inside boolean, first long")
    placed = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "inside", "first", "line")
    parsed = placed.mapInArrow(_parse, "file string, number long, fields array<string>, part binary, block long, continued boolean")

    parts = parsed.filter("part IS NOT NULL")
    before = Window.partitionBy("file").orderBy("block", F.col("continued").desc())  # two parts for each block at most
    record = F.sum((~F.col("continued")).cast("int")).over(before)
    parts = parts.withColumn("record", record).groupBy("file", "record")
    parts = parts.agg(F.min("number").alias("number"), F.sort_array(F.collect_list(F.struct("block", "part"))).alias("parts"))
    joined = parts.select("file", "number", "parts").mapInArrow(_join_parts, "file string, number long, fields array<string>")
    return parsed.filter("part IS NULL").select("file", "number", "fields").unionAll(joined)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the headed CSV files under ``path`` with all its fields, however many: path, row_index
    (from 0 in each file, the header not counted) and fields."""
    return all_records(spark, path).filter("number > 0").select(F.col("file").alias("path"), (F.col("number") - 1).alias("row_index"), "fields")
