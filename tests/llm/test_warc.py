"""Archives of other programs, odd pages, and the archiving job, on made-up pages."""

from __future__ import annotations

import base64
import hashlib
import struct

import pytest
import zstandard

from analogcast.llm import jobs, warc


def _record(kind, number, block, *headers, version="1.0", content="application/http; msgtype=response"):
    lines = [f"WARC/{version}", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>",
             "WARC-Date: 2020-01-01T00:00:00Z", *headers, f"Content-Type: {content}", f"content-length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


BODY = b"<p>hello</p>"
FOREIGN = [
    _record("warcinfo", 0, b"software: crawler\r\n", content="application/warc-fields"),
    _record("request", 1, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "WARC-Target-URI: <http://a.example/>"),
    _record("response", 2, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + BODY, "WARC-Target-URI: http://a.example/",
            f"WARC-Payload-Digest: {_sha1(BODY)}"),
    _record("response", 3, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5;x=1\r\n<p>he\r\n7\r\nllo</p>\r\n0\r\n\r\n",
            "WARC-Target-URI: http://b.example/", f"WARC-Payload-Digest: sha256:{hashlib.sha256(BODY).hexdigest()}", version="1.1"),
    _record("revisit", 4, b"", "WARC-Target-URI: http://a.example/\r\n  long", "WARC-Refers-To: <urn:uuid:2>",
            f"WARC-Payload-Digest: {_sha1(BODY)}"),
    _record("metadata", 5, b"", content="text/plain")]


@pytest.mark.parametrize("kind", ["plain", "compressed", "none"])
def test_archives_of_other_programs_are_read(spark, tmp_path, kind):
    words = b"".join(FOREIGN) * 3
    dictionary = None if kind == "none" else zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    stored = zstandard.compress(words) if kind == "compressed" else words
    coder = zstandard.ZstdCompressor(dict_data=dictionary)
    start = b"" if kind == "none" else struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored
    path = tmp_path / "foreign.warc.zst"
    path.write_bytes(start + b"".join(coder.compress(r) for r in FOREIGN))
    rows = warc.read_archives(spark.createDataFrame([(str(path),)], "archive string")).collect()
    sha = hashlib.sha1(BODY).hexdigest()
    assert [(r.page_id, r.record_type, r.refers_to, r.url, r.payload_bytes) for r in rows] == [
        ("urn:uuid:0", "warcinfo", None, None, 19), ("urn:uuid:1", "request", None, "http://a.example/", 0),
        ("urn:uuid:2", "response", None, "http://a.example/", 12), ("urn:uuid:3", "response", None, "http://b.example/", 12),
        ("urn:uuid:4", "revisit", "urn:uuid:2", "http://a.example/  long", None), ("urn:uuid:5", "metadata", None, None, 0)]
    assert [r.payload_digest for r in rows[2:5]] == [sha] * 3
    assert [r.payload and bytes(r.payload) for r in rows[2:5]] == [BODY, BODY, None]


@pytest.mark.parametrize("damage", [(b"Content-Type", b"X"), (b"hello", b"hallo"), (b"content-length", b"size"),
                                    (b"WARC-Type", b"Type"), (b"WARC/1.0", b"WARC/9")])
def test_wrong_headers_lengths_and_digests_are_refused(damage):
    assert warc.parse_record(FOREIGN[2])["payload"] == BODY
    with pytest.raises(ValueError):
        warc.parse_record(FOREIGN[2].replace(*damage))


def test_archiving_job_defines_odd_pages(spark, tmp_path):
    # Equal large payloads, one of them without an id; repeated rows; empty texts; a long one; clashing names.
    big, long = "é" * 500, "x y " * 700_000
    pages = [(1, "u", big), (9, "u", big), (None, None, big), (None, None, None), (3, "", ""), (3, "", ""), (4, "v", long),
             (5, "v", "é" * 499)]
    frame = spark.createDataFrame([(*p, "clash", "clash") for p in pages],
                                  "page_id long, url string, html string, first string, digest string")
    frame.write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in jobs.archived_pages(spark, str(tmp_path)).collect()), key=str)
    kinds = {0: ("revisit", 9), 2: ("revisit", 9)}
    data = [(html or "").encode() for _, _, html in pages]
    assert got == sorted(((p[0], len(d), hashlib.sha1(d).hexdigest(), *kinds.get(i, ("response", None)))
                          for i, (p, d) in enumerate(zip(pages, data))), key=str)
    one = warc.write_archives(frame, str(tmp_path / "written")).first()["archive"]
    with open(one.removeprefix("file:"), "rb") as file:  # as it lies on disk, for readers of other makers
        assert file.read(4) == struct.pack("<I", warc.DICTIONARY_MAGIC)
    frame.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert jobs.archived_pages(spark, str(tmp_path / "none")).count() == 0
