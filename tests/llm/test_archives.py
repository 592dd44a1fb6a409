"""Conversion of made-up ARC archives to WARC, and the payloads read back."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mobilake.llm import archives


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up archive."""
    extra = " 200 - - 0 x.arc" if version == 2 else ""
    head = f"{version} 0 test\nfields\n".encode()
    parts = [("filedesc://x.arc", head), *records]
    return b"".join(f"{u} 0.0.0.0 20200102030405 text/html{extra} {len(b)}\n".encode() + b + b"\n" for u, b in parts)


def test_archives_round_trip(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Page-Id: %d\r\n\r\n"
    same, raw = b"\r\n\r\nWARC/1.1\r\n" * 20, bytes(range(256))
    one = arc(1, [("http://a b/", http % 2 + same), ("dns:a", b"1.2.3.4"), ("http://c/", http % 3)])
    two = arc(2, [("http://d/", http % 1 + same), ("http://e/", http % 4 + raw), ("http://f/", http % 5 + b"short"), ("http://g/", http % 6 + b"short")])
    df = spark.createDataFrame([("x/1.arc", bytearray(one)), ("x/2.arc.gz", bytearray(gzip.compress(two))), ("x/3.arc", None)], "path string, content binary")
    page = archives.http_header("block", "head_bytes", "X-Page-Id").cast("int")
    archives.convert(df, f"{scratch}/warc", first=page)
    found = archives.read_warc(spark, f"{scratch}/warc").collect()
    by_uri = {r["uri"]: r for r in found if r["uri"]}
    assert Counter(r["record_type"] for r in found) == {"warcinfo": 2, "response": 5, "revisit": 1, "resource": 1}
    assert by_uri["http://a b/"]["refers_to"] == by_uri["http://d/"]["record_id"]
    assert by_uri["http://a b/"]["payload_digest"] == "sha256:" + hashlib.sha256(same).hexdigest()
    assert bytes(by_uri["http://d/"]["block"]) == http % 1 + same and bytes(by_uri["http://e/"]["block"]) == http % 4 + raw
    assert by_uri["http://d/"]["date"] == "2020-01-02T03:04:05Z" and bytes(by_uri["dns:a"]["block"]) == b"1.2.3.4"
    with pytest.raises(ValueError):
        list(archives.arc_records(one[:-20]))


def test_size_and_digest_are_those_of_the_payload_read_back(spark, scratch, monkeypatch):
    """Also where payloads were changed after they were stored, some in length."""
    http = "HTTP/1.1 200 OK\r\nX-Page-Id: %s\r\n\r\n%s"
    pages = {1: "<p>tree</p>" * 20, 2: "<p>tree</p>" * 20, 3: "<p>tree</p>", 4: ""}
    stored = arc(1, [(f"http://x.org/{i}", (http % (i, html)).encode()) for i, html in (pages | {"none": "no number"}).items()])
    page = archives.http_header("block", "head_bytes", "X-Page-Id").try_cast("bigint")
    archives.convert(spark.createDataFrame([("x.arc", bytearray(stored))], "path string, content binary"), f"{scratch}/warc", first=page)
    read = archives.read_warc

    def changed(*args):  # deliberately corrupted for this test
        text = F.regexp_replace(F.col("block").cast("string"), "tree", "free")
        return read(*args).withColumn("block", F.regexp_replace(text, "<p>free</p>$", "<p>free</p>!").cast("binary"))

    for reader, edit in ((read, lambda x: x), (changed, lambda x: x and x.replace("tree", "free") + "!")):
        monkeypatch.setattr(archives, "read_warc", reader)
        found = {r["key"]: tuple(r)[1:] for r in archives.archived_payloads(spark, f"{scratch}/warc", page).collect()}
        want = {i: edit(html).encode() for i, html in pages.items()}
        assert found.pop(None)[2] == "response"
        assert found == {i: (len(x), hashlib.sha256(x).hexdigest(), "revisit" if i == 2 else "response", 1 if i == 2 else None)
                         for i, x in want.items()}


def test_archives_are_parsed_once_to_read_the_payloads_back(spark, scratch, monkeypatch):
    http = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n"
    stored = arc(1, [(f"http://x.org/{i}", http % i + b"<p>tree</p>" * (20 + i // 2)) for i in range(6)])
    page = archives.http_header("block", "head_bytes", "X-Page-Id").try_cast("bigint")
    archives.convert(spark.createDataFrame([("x.arc", bytearray(stored))], "path string, content binary"), f"{scratch}/warc", first=page)
    parsed, read = spark.sparkContext.accumulator(0), archives.read_warc

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(archives, "read_warc", lambda *args: (df := read(*args)).mapInArrow(counted, df.schema))
    found = archives.archived_payloads(spark, f"{scratch}/warc", page).collect()
    assert {r["key"]: r["refers_to"] for r in found} == {0: None, 1: 0, 2: None, 3: 2, 4: None, 5: 4}
    assert parsed.value == 7  # six pages and the record that describes the archive
