"""Packing: exact token pieces, gapless sequences, and nearly as few of them as the tokens allow."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import packing
from kiln.llm.tokens import ByteBpe


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_layout(rows, length):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    return len(by_sequence)


def test_given_documents(spark, definition):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = packing.pack_documents(spark, folder, definition).collect()
    used = check_layout(rows, 1024)
    assert used <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    encoder = Tokenizer.from_file(definition)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for d in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = [*encoder.encode(d.text or "", add_special_tokens=False).ids, 2]
        parts = sorted(pieces[d.doc_id], key=lambda r: r.piece)
        assert [p.piece for p in parts] == list(range(-(-len(ids) // 1024)))
        for p in parts:
            assert p.ids_crc32 == crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
        assert sum(p.length for p in parts) == len(ids) and all(p.length == 1024 for p in parts[1:])


@pytest.mark.parametrize("sizes", [[3] * 5000, [200] * 700, [1023, 1, 1, 512, 512, 513], [1024] * 3, []])
def test_ties_and_short_pieces(spark, sizes):
    rows = [(i, 0, 0, s) for i, s in enumerate(sizes)]
    df = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long")
    packed = packing.pack(df).collect()
    assert len(packed) == len(sizes)
    used = check_layout(packed, 1024)
    fit = 5 if sizes[:1] == [200] else 1
    assert used <= (len(sizes) / fit if fit > 1 else sum(sizes) / 1024) * 1.02 + 1


def test_sequences_hold_the_ids(spark, definition):
    # Texts made up for this test, with special strings and runs of white space.
    texts = ["a  b   c", "end<|endoftext|>of", " \n x\n\n y", "é  ü", "", None, "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = packing.sequences(packing.pack(packing.cut(docs, definition))).collect()
    encoder = Tokenizer.from_file(definition)
    want = sorted(t for x in texts for t in [*encoder.encode(x or "", add_special_tokens=False).ids, 2])
    assert sorted(t for r in out for t in r.ids) == want
    assert all(len(r.ids) == sum(p.length for p in r.pieces) <= 1024 for r in out)


def test_chunked_encoding_equals_the_tokenizer(spark, definition, tables):
    encoder = Tokenizer.from_file(definition)
    with open(definition, encoding="utf-8") as file:
        own = ByteBpe(file.read())
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select(F.col("text")).collect()]
    for text in [*texts, "a \n b\t c", "tab\t\t x", "　 wide"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == encoder.encode(text, add_special_tokens=False).ids
