"""Web pages as WARC archives, written and read by Spark's text source.

An oversized payload is a series of rows, each a numbered segment with the digest so far,
and each segment is a record of its own (``continuation`` records, as the format has
them).  So neither writing nor reading needs a whole large record in memory at once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.storage import stored

SEGMENT_BYTES = 1 << 20
LEAST_SHARED_BYTES = 1000
END_OF_RECORD = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
UUID = r"<urn:uuid:([0-9a-f-]+)>"


def record_start(archive_id: str) -> str:
    """First lines of each record of an archive.  The archive's own random id sets them apart
    from anything that a payload can hold."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload, of at least 1000 bytes, a page
    with a larger id has too.  One row per digest is compared, never pairs of pages."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    facts = stored(pages.select("page_id", F.octet_length(payload).alias("n"), F.unhex(F.sha1(payload)).alias("digest"))
                   .where(F.col("n") >= LEAST_SHARED_BYTES), "page-digests")
    shared = stored(facts.groupBy("digest", "n").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
                    .where("pages > 1").select("digest", "n", "refers_to"), "shared-payloads")
    return stored(facts.join(shared, ["digest", "n"]).where("page_id < refers_to").select("page_id", "refers_to").distinct(),
                  "revisits")


def segments(payload: bytes, size: int) -> Iterator[tuple[int, bytes, bool, str, int]]:
    """Number, bytes, whether it is the last, and digest and length so far, of each segment.
    Segments end between characters, so each is valid UTF-8."""
    digest, at, number = hashlib.sha1(), 0, 0
    while number == 0 or at < len(payload):
        end = min(at + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        part = payload[at:end]
        digest.update(part)
        at, number = end, number + 1
        yield number, part, end == len(payload), digest.hexdigest(), end


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, written: datetime | None = None) -> str:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archives
    in ``path``; returns the archives' id, which readers need.

    Of pages with an equal payload the one with the largest id is the ``response``, the
    others are ``revisit`` records that refer to it and hold no payload.  Null pages have an
    empty payload.  Rows that repeat an id are written each, under record ids of their own.
    ``written`` is the date of all records, by default now.
    """
    archive_id = str(uuid.uuid4())
    start = record_start(archive_id)
    date = f"WARC-Date: {(written or datetime.now(timezone.utc)):%Y-%m-%dT%H:%M:%SZ}"

    def record(kind: str, name: str, url: str | None, fields: list[str], block: bytes) -> str:
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", date, *fields, f"Content-Length: {len(block)}"]
        head += [f"WARC-Target-URI: {' '.join(url.split())}"] if url else []
        return start + "\r\n".join(head) + END_OF_RECORD + block.decode()

    def records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> Iterator[str]:
        name, payload = str(uuid.uuid4()), (html or "").encode()
        page = [] if page_id is None else [f"X-Page-ID: {page_id}"]
        if refers_to is not None:
            yield record("revisit", name, url, [
                *page, f"X-Refers-To-Page: {refers_to}", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
                f"X-Payload-Length: {len(payload)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"], b"")
            return
        for number, part, last, digest, length in segments(payload, segment_bytes):
            fields = [*page, f"WARC-Payload-Digest: sha1:{digest}" if last else f"X-Payload-Digest-So-Far: sha1:{digest}"]
            if number > 1 or not last:
                fields.append(f"WARC-Segment-Number: {number}")
            if number == 1:
                yield record("response", name, url, ["Content-Type: application/http; msgtype=response", *fields],
                             HTTP_HEAD.encode() + part)
            else:
                fields += [f"WARC-Segment-Origin-ID: <urn:uuid:{name}>"] + [f"WARC-Segment-Total-Length: {length + len(HTTP_HEAD)}"] * last
                yield record("continuation", str(uuid.uuid4()), url, fields, part)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                for text in records(*(v.as_py() for v in row)):
                    yield pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["value"])

    rows = pages.select("page_id", "url", "html").join(find_revisits(pages), "page_id", "left")
    # The record that describes the archive and that all others name.
    block = "software: licita\r\nformat: WARC File Format 1.1\r\n"
    about = "\r\n".join(["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{archive_id}>", date,
                         "Content-Type: application/warc-fields", f"Content-Length: {len(block)}"]) + END_OF_RECORD + block
    described = pages.sparkSession.createDataFrame([(about,)], "value string")
    described.unionByName(rows.mapInArrow(write, "value string")).write.option("lineSep", END_OF_RECORD).text(path)
    return archive_id


def read_records(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """Every page's records in the archives: page, first record's id, type, segment number, the header's own statements
    and the payload bytes that the record holds."""
    text = spark.read.option("lineSep", record_start(archive_id)).text(path).where("value <> ''")
    head = F.substring_index("value", END_OF_RECORD, 1)

    def field(name: str, pattern: str = "(.*)") -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: {pattern}\r?$", 1)
        return F.when(found != "", found)

    body = F.col("value").cast("binary").substr(F.octet_length("head") + len(END_OF_RECORD) + 1, F.col("length"))
    rows = text.withColumn("head", head).withColumn("length", field("Content-Length").cast("int"))
    return rows.where(~F.col("head").contains("WARC-Type: warcinfo\r\n")).select(
        field("X-Page-ID").cast("long").alias("page_id"),
        F.coalesce(field("WARC-Segment-Origin-ID", UUID), field("WARC-Record-ID", UUID)).alias("origin"),
        field("WARC-Type").alias("record_type"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"),
        field("X-Refers-To-Page").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*)").alias("stated_digest"),
        field("X-Payload-Length").cast("long").alias("stated_bytes"),
        F.when(field("WARC-Type") == "response", body.substr(F.lit(len(HTTP_HEAD) + 1), F.col("length")))
        .otherwise(body).alias("payload"))


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """One row per archived page: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex,
    computed from the payload that was read; a revisit has what its record states),
    ``record_type`` and ``refers_to``."""
    records = read_records(spark, path, archive_id)
    whole = records.where("NOT segmented").select(
        "page_id", F.coalesce("stated_bytes", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", "refers_to")

    def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, length = hashlib.sha1(), 0
        for batch in batches:
            for page_id, segment, stated, payload in zip(*batch.columns):
                if segment.as_py() == 1:
                    digest, length = hashlib.sha1(), 0
                part = payload.as_py()
                digest.update(part)
                length += len(part)
                if stated.as_py() is not None:  # only the last segment states the payload's digest
                    yield pa.RecordBatch.from_pylist([{
                        "page_id": page_id.as_py(), "payload_bytes": length, "payload_digest": digest.hexdigest()}])

    joined = (records.where("segmented").repartition("origin").sortWithinPartitions("origin", "segment")
              .select("page_id", "segment", "stated_digest", "payload")
              .mapInArrow(join_segments, "page_id long, payload_bytes long, payload_digest string"))
    return whole.unionByName(joined.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}))
