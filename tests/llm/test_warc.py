"""Archives: exact round trip of pages, revisits, and assembly of records linked from either side."""

import hashlib
import os

from kiln.llm import warc


def expected(rows):
    payload = {i: (h or "").encode() for i, h in rows}
    first = {}
    for i in sorted(payload):
        if len(payload[i]) >= 100:
            first.setdefault(payload[i], i)
    out = set()
    for i, p in payload.items():
        again = first.get(p, i) != i
        out.add((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if again else "response", first[p] if again else None))
    return out


def test_given_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert {tuple(r) for r in warc.archive_pages(spark, folder).collect()} == expected(rows)


def test_awkward_payloads(spark, tmp_path):
    # Pages made up for this test: one quotes an archive, some are equal, some end in line breaks.
    quote = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3 + "\r\n\r\n"
    rows = [(5, quote), (3, quote), (9, quote), (1, "x" * 99), (2, "x" * 99), (4, None), (6, ""), (7, "é\r\n" * 40000)]
    df = spark.createDataFrame([(i, None if i % 2 else "http://a.example/WARC/1.1", h, "own") for i, h in rows], "page_id long, url string, html string, digest string")
    df.write.parquet(str(tmp_path / "pages.parquet"))
    assert {tuple(r) for r in warc.archive_pages(spark, str(tmp_path)).collect()} == expected(rows)
    df.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path / "none")).count() == 0


def test_links_from_either_side(spark):
    rows = [("r1", "response", ["q1"]), ("q1", "request", []), ("m1", "metadata", ["r1"]), ("q2", "request", ["r1"]), ("r2", "revisit", []), ("m9", "metadata", ["gone"])]
    records = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    records = records.selectExpr("*", "'u' AS address", "NULL AS refers_to", "NULL AS stated_digest", "CAST('h\r\n\r\nbody' AS binary) AS block", "true AS complete")
    got = {r.record_id: r for r in warc.assemble(records).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].request.record_id == "q1" and got["r1"].metadata.record_id == "m1" and got["r1"].n_records == 4
    assert got["r2"].request is None and bytes(got["r2"].response.payload) == b"body"
