"""WARC archives compressed with Zstandard: a dictionary first, then a frame per record.

The reader takes archives of any crawler: WARC 1.0 and 1.1, all types of records,
plain or compressed dictionaries, and archives without one.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import as_bytes, chunks, new_folder, saved, tidy

# Payloads from this size on are stored once; equal ones refer to the first.
MIN_REVISIT = 1000
# Size at which a task begins a new archive, and the text that a dictionary is trained on.
ARCHIVE_BYTES = 64_000_000
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 32_000
# The skippable frame in which the first four bytes announce a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_START = struct.pack("<I", 0xFD2FB528)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest_header(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(kind: str, key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One record with its headers. A revisit keeps the HTTP headers and drops the payload.

    The record's id holds the page's id, ``key``; for a page without one it is random.
    """
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    if kind == "response":
        block += payload
    name = f"urn:page:{quote(key, safe='')}" if key is not None else f"urn:page-without-id:{uuid.uuid4()}"
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
               f"WARC-Payload-Digest: {_digest_header(digest)}"]
    if kind == "revisit":
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines that begin with white space continue the one before."""
    text = lines.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(uri: str | None) -> str | None:
    """The page's id within a record's id, or the whole id where another program gave it."""
    name = (uri or "").removeprefix("<").removesuffix(">")
    if not name or name.startswith("urn:page-without-id:"):
        return None
    return unquote(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else name


def _digest(label: str) -> tuple[str, str]:
    """Algorithm and hexadecimal value of a digest header, whose value may be in base 32 or 16."""
    kind, _, value = label.partition(":")
    kind = kind.lower().replace("-", "")
    size = hashlib.new(kind).digest_size if kind in hashlib.algorithms_guaranteed else 0
    if len(value) == 2 * size:
        return kind, value.lower()
    return kind, base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex() if size else value


def _unchunked(body: bytes) -> bytes:
    """The body that an HTTP server sent in chunks; as it is where it has no whole chunks."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return body


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one record; ValueError if its version, length or digest is wrong.

    The payload is the body of an HTTP message, or else the whole block. A revisit
    has none: its length is the one in its HTTP headers, and null without them.
    Digests are returned as SHA-1; a revisit that gives another kind has none.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    first, _, lines = head.partition(b"\r\n")
    headers = _fields(lines)
    if not found or first not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("not a WARC 1.0 or 1.1 record")
    name, kind, length = (headers.get(x) for x in ("warc-record-id", "warc-type", "content-length"))
    if not name or not kind or not (length or "").isdecimal():
        raise ValueError(f"{name}: the record lacks its id, type or length")
    size = int(length)
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block isn't {size} bytes long")
    payload, http = rest[:size], {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(start.partition(b"\r\n")[2])
    given = _digest(headers["warc-payload-digest"]) if "warc-payload-digest" in headers else None
    if kind == "revisit":
        payload, length = None, http.get("content-length", "")
        length, digest = int(length) if length.isdecimal() else None, given[1] if given and given[0] == "sha1" else None
    else:
        stored = payload
        if http.get("transfer-encoding", "").lower() == "chunked":
            payload = _unchunked(stored)
        # Crawlers differ in whether they take the digest before or after joining the chunks.
        if (given and given[0] in hashlib.algorithms_guaranteed
                and given[1] not in (hashlib.new(given[0], x).hexdigest() for x in (payload, stored))):
            raise ValueError(f"{name}: the payload doesn't fit its digest")
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    url = headers.get("warc-target-uri")
    return {"page_id": _page(name), "record_type": kind, "refers_to": _page(headers.get("warc-refers-to")),
            "url": url and url.removeprefix("<").removesuffix(">"), "payload_bytes": length,
            "payload_digest": digest, "payload": payload}


def dictionary_from(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on sample records, or their plain text where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" "),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/")
                                  and not uri.startswith("file://") else uri)


class ArchiveWriter:
    """Writes records to one archive, after the dictionary made from the first of them."""

    def __init__(self, uri: str):
        self.uri, self.count, self.size, self.waiting = uri, 0, 0, []
        self.coder = self.out = None

    def _begin(self) -> None:
        dictionary = dictionary_from(self.waiting)
        content = dictionary.as_bytes()
        files, path = open_folder(self.uri)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.coder = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for data in self.waiting:
            self.out.write(self.coder.compress(data))
        self.waiting = []

    def add(self, data: bytes) -> None:
        self.count += 1
        self.size += len(data)
        if self.out is None:
            self.waiting.append(data)
            if self.size > SAMPLE_BYTES:
                self._begin()
        else:
            self.out.write(self.coder.compress(data))

    def close(self) -> tuple[str, int]:
        if self.out is None:
            self._begin()
        self.out.close()
        return self.uri, self.count


def read_archive(uri: str) -> Iterator[dict[str, object]]:
    """Records of an archive, one frame in memory at a time."""
    files, path = open_folder(uri)
    with files.open_input_stream(path, compression=None) as stream:
        data, dictionary = stream.read(8), None
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
            size = struct.unpack("<I", data[4:])[0]
            content = stream.read(size)
            if len(content) != size:
                raise ValueError(f"{uri} ends in its dictionary")
            if content.startswith(FRAME_START):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            dictionary, data = zstandard.ZstdCompressionDict(content), b""
        elif data and not data.startswith(FRAME_START):
            raise ValueError(f"{uri} begins with neither a dictionary nor a record")
        coder = zstandard.ZstdDecompressor(dict_data=dictionary)
        data = data or stream.read(1 << 20)
        while data:
            frame, parts = coder.decompressobj(), []
            while not frame.eof:
                if not data and not (data := stream.read(1 << 20)):
                    raise ValueError(f"{uri} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
            yield parse_record(b"".join(parts))
            data = data or stream.read(1 << 20)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Write a record per page into archives below ``folder``; returns ``(archive, records)``.

    Of equal payloads of ``min_revisit`` bytes or more, the page with the largest
    id stores the payload and the others refer to it. The list of archives names
    only files of tasks that succeeded, so a task that is run again after the
    loss of an executor leaves no record twice. Null payloads are empty. Pages
    without an id are archived under random record ids, and come back without one.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest")
             .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (rows.join(first, "digest", "left")
            .select(F.col("id").cast("string"), "url", "payload", "digest",
                    F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, done = TaskContext.get(), None, []
        for batch in chunks(batches, "payload"):
            columns = [batch.column(c).to_pylist() for c in ("id", "url", "digest", "refers_to")]
            for key, url, digest, refers_to, data in zip(*columns, as_bytes(batch.column("payload"))):
                if writer is None:
                    writer = ArchiveWriter(f"{folder}/{task.partitionId():05}-{task.taskAttemptId()}-"
                                           f"{len(done)}.warc.zst")
                writer.add(record("revisit" if refers_to is not None else "response", key, url, data,
                                  digest, refers_to, date))
                if writer.size > ARCHIVE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()),
                                          pa.array([x[1] for x in done], pa.int64())],
                                         names=["archive", "records"])
    return saved(rows.mapInArrow(tidy(write), "archive string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read and validate the records of all archives in the column ``archive``, whoever wrote them.

    ``page_id`` is the id given to :func:`write_archives`, or the record id of another
    program. Records of every type are returned; see :func:`parse_record` for their fields.
    """
    kinds = {"page_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "url": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    schema = ("page_id string, record_type string, refers_to string, url string, payload_bytes long, "
              "payload_digest string")
    if with_payload:
        kinds["payload"] = pa.binary()
        schema += ", payload binary"

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in kinds.items()],
                                          names=list(kinds))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                rows, size = [], 0
                for row in read_archive(uri):
                    rows.append(row)
                    size += 1000 + (len(row["payload"] or b"") if with_payload else 0)
                    if not with_payload:
                        del row["payload"]
                    if size > 4_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    files = max(1, min(archives.count(), 10_000))
    return archives.select("archive").repartition(files, "archive").mapInArrow(tidy(read), schema)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                       folder: str | None = None, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Write all pages to archives and return what reading them back gives, without payloads.

    Null and empty payloads make records with an empty payload; repeated rows
    make repeated records. An empty table writes no archive and gives an empty
    result. Other columns of ``pages`` are not archived.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    archives = write_archives(pages, folder, id_col, url_col, payload_col, min_revisit)
    kind = pages.schema[id_col].dataType
    return (read_archives(archives, with_payload=False)
            .withColumn("page_id", F.col("page_id").cast(kind))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))
