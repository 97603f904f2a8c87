"""The corpus pipeline's own stages: which copies stay, and packed tokens."""

import os

from tokenizers import Tokenizer

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    # Texts made up for this test.
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(5, one), (5, one), (None, one), (7, one), (7, two), (None, three), (None, three), (8, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, one), (7, two), (None, three), (8, ""), (8, "")], key=str)


def test_packed_sequences_hold_the_tokens(spark):
    docs = {i: f"text {i} " * (50 * i) for i in range(1, 20)}
    rows = corpus_pipeline.pack(spark, spark.createDataFrame(list(docs.items()), "doc_id long, text string"), "").collect()
    found = {}
    for r in rows:
        assert len(r.ids) == sum(p.length for p in r.pieces) <= 1024
        for p in r.pieces:
            found[p.doc_id, p.piece] = r.ids[p.offset : p.offset + p.length]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in docs.items():
        ids = [x for (doc, _), part in sorted(found.items()) if doc == i for x in part]
        assert ids == [*encoder.encode(text, add_special_tokens=False).ids, 2]
