"""Conversion of legacy ARC web archives to WARC.

An ARC archive starts with a record that states its version and the fields of every record's
header line. Version 1 has five fields, version 2 ten; the last is the length of the content
that follows. Each record becomes a WARC record with an identifier, a timestamp, a type and
digests made from it. Repeated payloads become revisit records, which point to the record that
holds the payload and keep only its HTTP header.

Spark's text writer stores the records: WARC ends each with two line breaks, which is the
writer's separator. Files appear complete or not at all, in any store that Spark can write.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.operators.relational import maybe_broadcast
from mobilake.sources.scratch import Scratch

FIELDS = {b"1": 5, b"2": 10}
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 1000
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20  # content that a task parses before it passes it on
ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
WARC_RECORDS = ("record_id string, record_type string, uri string, date string, payload_digest string, refers_to string, "
                "block binary, head_bytes int")
RECORDS = ("archive string, offset bigint, uri string, ip string, date string, media_type string, "
           "block binary, head_bytes int")


def _opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes, one record at a time if it is compressed."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _head_bytes(block: bytes) -> int:
    """Length of the HTTP header in front of the payload; 0 without one."""
    end = block.find(b"\r\n\r\n") if block[:5] == b"HTTP/" else -1
    return end + 4


def arc_records(content: bytes) -> Iterator[tuple]:
    """(offset, uri, ip, date, media type, content) of each record of an ARC archive."""
    archive, fields = _opened(content), None
    while True:
        offset, line = archive.tell(), archive.readline()
        if not line:
            return
        if not line.strip():
            continue
        line = line.rstrip(b"\r\n")
        size = int(line.rsplit(b" ", 1)[-1])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"the record at byte {offset} is cut off")
        if fields is None:  # the first record names the version, which holds for its own line, too
            fields = FIELDS[block.split(b" ", 1)[0]]
        # a URL may hold blanks: the other fields are counted from the end
        parts = line.rsplit(b" ", fields - 1)
        yield offset, *(p.decode("utf-8", "replace") for p in parts[:4]), block


def _in_batches(rows: Iterator[tuple], ddl: str) -> Iterator[pa.RecordBatch]:
    """Rows whose last but one value is a record's content, in batches of bounded size."""
    names, kinds = zip(*(column.split() for column in ddl.split(", ")))
    batch = lambda part: pa.RecordBatch.from_arrays([pa.array(c, ARROW[k]) for c, k in zip(zip(*part), kinds)], names)
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[-2])
        if held >= BATCH_BYTES or len(part) == 256:
            yield batch(part)
            part, held = [], 0
    if part:
        yield batch(part)


def _parse_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = ((path.as_py().rsplit("/", 1)[-1], content.as_py() or b"") for batch in batches for path, content in zip(*batch.columns))
    rows = ((name, *r, h if (h := _head_bytes(r[-1])) > 3 else 0) for name, content in archives for r in arc_records(content))
    yield from _in_batches(rows, RECORDS)


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC archives, given as (path, content) like Spark's binaryFile source reads them.

    Adds the WARC type, a record_id made from the archive's name and the record's offset, the
    payload (the content behind the HTTP header) and its size and SHA-256. Null content has no
    records; a record that is cut off fails the job.
    """
    records = archives.select("path", "content").mapInArrow(_parse_arc, RECORDS)
    digest = F.sha2(F.concat_ws(" ", "archive", "offset"), 256)
    uuid = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("8"), F.substring(digest, 14, 3)),
                       F.concat(F.lit("8"), F.substring(digest, 18, 3)), F.substring(digest, 21, 12))
    kind = F.when(F.col("uri").startswith("filedesc:"), "warcinfo").when(F.col("head_bytes") > 0, "response").otherwise("resource")
    payload = F.substring("block", F.col("head_bytes") + 1, F.octet_length("block"))
    return records.withColumns({
        "record_id": F.concat(F.lit("urn:uuid:"), uuid), "record_type": kind,
        "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256),
    })


def http_header(block: str, head_bytes: str, name: str) -> Column:
    """A field of the HTTP header at the start of a record's content."""
    head = F.substring(F.col(block), F.lit(1), F.col(head_bytes)).cast("string")
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def convert(archives: DataFrame, folder: str, first: Column | None = None) -> None:
    """Writes the records of ARC archives to ``folder`` as compressed WARC files.

    Of the responses with equal payloads of 100 bytes or more, that with the smallest ``first``
    (by default the oldest) keeps the payload and the others revisit it.
    """
    records = read_arc(archives)
    order = F.struct(F.col("date") if first is None else first, "record_id")
    held = Scratch(archives.sparkSession, "archives").keep(
        records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= LEAST_REVISIT_BYTES))
        .groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", F.col("first.record_id").alias("holder")), "holders")
    records = records.join(maybe_broadcast(held, 256), "payload_digest", "left")
    again = (F.col("record_type") == "response") & (F.col("holder") != F.col("record_id"))
    records = records.withColumns({
        "refers_to": F.when(again, F.col("holder")),
        "record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
        "block": F.when(again, F.substring(F.col("block"), F.lit(1), F.col("head_bytes"))).otherwise(F.col("block")),
    })
    made = F.date_format(F.to_timestamp("date", "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.col("record_type").isin("response", "revisit")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")), F.concat(F.lit("WARC-Date: "), made),
        F.when(F.col("record_type") != "warcinfo", F.concat(F.lit("WARC-Target-URI: "), "uri")),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2("block", 256)),
        F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">")),
        F.when(F.col("refers_to").isNotNull(), F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.concat(F.lit("Content-Type: "), F.when(http, F.lit("application/http;msgtype=response")).otherwise(F.col("media_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")), F.lit(""), F.lit(""))
    records.select(F.concat(head.cast("binary"), "block").cast("string").alias("record")).write.option(
        "lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of each record of a WARC file."""
    archive = _opened(content)
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {archive.tell() - len(line)}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = archive.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def _parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda x: x.strip("<>") if x else None
    records = (record for batch in batches for content in batch.column(0) for record in warc_records(content.as_py()))
    rows = ((bare(f.get("warc-record-id")), f["warc-type"], f.get("warc-target-uri"), f.get("warc-date"), f.get("warc-payload-digest"),
             bare(f.get("warc-refers-to")), block, h if (h := _head_bytes(block)) > 3 else 0) for f, block in records)
    yield from _in_batches(rows, WARC_RECORDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``, with their content and the length of its HTTP header."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse_warc, WARC_RECORDS)


def archived_payloads(spark: SparkSession, folder: str, key: Column) -> DataFrame:
    """Size and SHA-256 of every response's payload as read back from the WARC files in ``folder``.

    One row per response and revisit: ``key`` (worked out from the record), payload_bytes, payload_digest,
    record_type and refers_to, the key of the response that a revisit refers to. A revisit has no payload of
    its own and gets the values of that response. The archives are read and parsed once: what the join
    needs of each record is kept as a table of its own.
    """
    payload = F.substring("block", F.col("head_bytes") + 1, F.octet_length("block"))
    found = Scratch(spark, "archives").keep(
        read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit")).select(
            key.alias("key"), "record_id", "record_type", "refers_to",
            F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")), "payloads")
    holders = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("holder"),
        F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest"))
    of_payload = lambda own, held: F.when(F.col("record_type") == "revisit", F.col(held)).otherwise(F.col(own)).alias(own)
    return found.join(holders, "refers_to", "left").select(
        "key", of_payload("payload_bytes", "held_bytes"), of_payload("payload_digest", "held_digest"), "record_type",
        F.col("holder").alias("refers_to"))
