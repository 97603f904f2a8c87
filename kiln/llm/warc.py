"""Web archives (WARC): writing page captures, reading records back, and assembling them into transactions.

A capture is stored as three records: the response (or a revisit that points to an equal payload seen before),
the request and a metadata record, tied together by WARC-Concurrent-To. ``assemble`` joins such records, whichever
side states the link, into one nested row per capture.

Spark's text source reads and writes the archives, so they can be in any store and no file is held whole.
Records are separated by the version mark; a payload that contains the mark is written in chunks that cut
through it. A foreign archive may hold the mark inside a payload: such a record has ``complete`` false.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from kiln.session import materialize, read_table, run_folder

END = "\r\n"
MARK = "WARC/1."
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100


def _record_id(*parts: Column | str) -> Column:
    digest = F.md5(F.concat_ws("|", *[F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """One record as text, without the blank lines that end it. Headers that are NULL are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = {"WARC-Type": kind, **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.lit(f"{MARK}1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write a capture of every row of ``pages`` to gzipped archives in ``folder``.

    Of equal payloads, the one with the smallest id is the response and the others revisit it. A NULL
    payload is empty; a NULL address is left out; repeated rows are repeated captures.
    """
    rows = pages.select(
        F.col(page_id).cast("string").alias("page"),
        F.col(page_id).alias("number"),
        F.regexp_replace(F.regexp_replace(url, r"[\r\n]", "%0A"), "WARC/1", "WARC%2F1").alias("address"),
        F.coalesce(body, F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    copies = rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
    copies = copies.agg(F.min("number").alias("first"), F.max("number").alias("last")).filter("first < last")
    copies = materialize(copies.select("digest", "first"), f"{run_folder(pages.sparkSession, 'warc')}/copies")
    rows = rows.join(copies, "digest", "left")
    again = F.coalesce(F.col("first") < F.col("number"), F.lit(False))

    own = _record_id("page", F.lit("response"), "digest")
    pieces = F.split("payload", "(?<=WARC)(?=/1[.])")
    chunks = F.transform(pieces, lambda p: F.concat(F.lower(F.hex(F.octet_length(p).cast("long"))), F.lit(END), p, F.lit(END)))
    cut = F.contains("payload", F.lit(MARK)) & ~again
    status = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}")
    answer = (
        F.when(again, F.concat(status, F.lit(END)))
        .when(cut, F.concat(status, F.lit(f"Transfer-Encoding: chunked{END}{END}"), F.array_join(chunks, ""), F.lit(f"0{END}{END}")))
        .otherwise(F.concat(status, F.lit(END), "payload"))
    )
    shared = {"WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("address")}
    response = {
        "WARC-Record-ID": own,
        **shared,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(again, _record_id(F.col("first").cast("string"), F.lit("response"), "digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    path = F.coalesce(F.regexp_extract("address", r"^\w+://[^/]*(/[^#\s]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("address", r"^\w+://([^/\s]*)", 1), F.lit(""))
    ask = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))
    request = {"WARC-Record-ID": _record_id("page", F.lit("request"), "digest"), **shared, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/http;msgtype=request")}
    about = {"WARC-Record-ID": _record_id("page", F.lit("metadata"), "digest"), **shared, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields")}
    note = F.concat(F.lit("page-id: "), F.coalesce("page", F.lit("")), F.lit(END))
    records = F.array(
        _record(F.when(again, "revisit").otherwise("response"), response, answer), _record("request", request, ask), _record("metadata", about, note)
    )
    rows.select(F.explode(records)).write.option("lineSep", END + END).option("compression", "gzip").text(folder)


@F.pandas_udf(BinaryType())
def _unchunk(parts: pd.Series) -> pd.Series:
    """Bodies in chunked transfer coding, put together; NULL stays NULL."""

    def joined(body: bytes | None) -> bytes | None:
        if body is None:
            return None
        out, at = [], 0
        while size := int(body[at : (line := body.index(b"\r\n", at))].split(b";")[0], 16):
            out.append(body[line + 2 : line + 2 + size])
            at = line + 2 + size + 2
        return b"".join(out)

    return parts.map(joined)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its main headers, ``block`` and whether the block is ``complete``."""
    text = spark.read.option("lineSep", MARK).text(folder).filter(F.col("value").rlike(r"^\d\r\n"))
    head = F.substring_index("value", END + END, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))

    size = field("Content-Length").cast("int")
    block = F.col("value").cast("binary").substr(F.octet_length("head") + 5, size)
    rows = text.withColumn("head", head).select(
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("address"),
        F.regexp_extract_all("head", F.lit(r"(?im)^WARC-Concurrent-To:[ \t]*(.*?)[ \t]*$"), F.lit(1)).alias("concurrent_to"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("stated_digest"),
        block.alias("block"),
        size.alias("size"),
    )
    return rows.withColumn("complete", F.octet_length("block") == F.col("size")).drop("size")


def assemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``record_id``, ``response``, ``request`` and ``metadata`` structs.

    Where several requests (or metadata records) name one capture, the one with the smallest id is taken,
    and ``n_records`` tells how many records the capture has. A capture without them has NULL there.
    """
    main = F.col("record_type").isin("response", "revisit")
    text = F.col("block").cast("string")
    top = F.substring_index(text, END + END, 1)
    captures = records.filter(main).withColumn("body", F.col("block").substr(F.octet_length(top) + 5, F.octet_length("block")))
    chunked = top.rlike(r"(?im)^Transfer-Encoding:[ \t]*chunked")
    captures = captures.withColumn("payload", F.coalesce(_unchunk(F.when(chunked, F.col("body"))), F.col("body")))
    captures = captures.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_sha256", F.sha2("payload", 256))
    sides = records.filter(~main).select("record_id", "record_type", F.struct("record_id", "address", text.alias("text")).alias("side"), "concurrent_to")
    stated = sides.select("record_id", F.explode("concurrent_to").alias("capture"))
    answered = records.filter(main).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    tied = sides.drop("concurrent_to").join(stated.union(answered).distinct(), "record_id")

    def first(kind: str) -> Column:
        return F.min_by("side", F.when(F.col("record_type") == kind, F.col("record_id"))).alias(kind)

    around = tied.groupBy("capture").agg(first("request"), first("metadata"), F.count("*").alias("n_sides"))
    joined = captures.join(around, captures["record_id"] == around["capture"], "left")
    response = F.struct("record_type", "address", "refers_to", "stated_digest", "complete", "payload", "payload_bytes", "payload_sha256")
    return joined.select("record_id", response.alias("response"), "request", "metadata", (1 + F.coalesce("n_sides", F.lit(0))).alias("n_records"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures with the full payload's size and digest."""
    work = run_folder(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), f"{work}/warc")
    captures = assemble(read_archives(spark, f"{work}/warc"))
    page = F.regexp_extract("metadata.text", r"page-id: (-?\d+)", 1)
    slim = captures.select(
        F.nullif(page, F.lit("")).cast("long").alias("page_id"),
        "record_id",
        F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("original"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_sha256").alias("payload_digest"),
    )
    slim = materialize(slim, f"{work}/captures")
    originals = slim.filter("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(
        F.min("page_id").alias("refers_to"), F.first("payload_bytes").alias("full_bytes"), F.first("payload_digest").alias("full_digest")
    )
    wanted = slim.filter("original IS NOT NULL").select("original").distinct()
    full = slim.join(originals.join(wanted, "original"), "original", "left")
    return full.select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
