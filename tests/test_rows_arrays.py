"""Row operators, array functions and file scans on small built rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kiln.functions.arrays import add_boundaries, assemble, binarize, label_encode, pad_or_truncate, sequence_lengths

NAN = float("nan")


def test_binarize_and_label_encode(spark):
    df = spark.createDataFrame([(0.0, "b"), (5.5, "a"), (None, None), (NAN, "c")], "x double, s string")
    got = df.select(binarize("x", 0.0).alias("b"), label_encode(F.col("s"), ["a", "b", "c"]).alias("e")).collect()
    assert [(r["b"], r["e"]) for r in got] == [(0, 1), (1, 0), (None, None), (None, 2)]
    with pytest.raises(Exception):
        spark.createDataFrame([("z",)], "s string").select(label_encode("s", ["a"])).collect()


def test_sequence_functions(spark):
    df = spark.createDataFrame([([5, 1, 1],), ([],)], "ids array<long>")
    got = df.select(add_boundaries("ids", 2, 3).alias("w"), sequence_lengths("ids", 1).alias("n")).collect()
    assert [(r["w"], r["n"]) for r in got] == [([2, 5, 1, 1, 3], 1), ([2, 3], 0)]


def test_pad_or_truncate(spark):
    df = spark.createDataFrame([([[1.0, 2.0]] * 3,), ([[7.0, 8.0]],)], "f array<array<double>>")
    got = [r[0] for r in df.select(pad_or_truncate("f", 2, 2)).collect()]
    assert got == [[[1.0, 2.0], [1.0, 2.0]], [[7.0, 8.0], [0.0, 0.0]]]
    assert [r[0] for r in df.select(pad_or_truncate("f", None, 2)).collect()] == [r[0] for r in df.collect()]


def _png(width, height, rgb_rows):
    """A minimal truecolour PNG written with zlib, for the image reader."""
    import struct
    import zlib

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + bytes(row) for row in rgb_rows)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
