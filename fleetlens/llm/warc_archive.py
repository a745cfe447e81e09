"""Web archives (``.warc.zst``) whose records are compressed one by one with a shared dictionary."""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

# Skippable frame that holds the dictionary, as the WARC convention for Zstandard has it.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
# An archive's dictionary is built from its first records: so many bytes in all and of each.
SAMPLE_BYTES = 1 << 22
RECORD_SAMPLE_BYTES = 1 << 14
LEVEL = 6
# A task starts another archive beyond this size.
ARCHIVE_BYTES = 1 << 30
# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100

RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long"
RECORDS = "record string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _uri(record: object) -> str:
    return f"<{RECORD_URI}{'' if record is None else quote(str(record), safe='')}>"


def _record_of(uri: str | None) -> str | None:
    return unquote(uri[len(RECORD_URI) + 1 : -1]) or None if uri else None


def warc_record(record: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _uri(record)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("WARC-Profile", REVISIT_PROFILE if refers_to is not None else None),
        ("WARC-Refers-To", _uri(refers_to) if refers_to is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for ``records``; where they are too few to train one, their own bytes."""
    samples = [r[:RECORD_SAMPLE_BYTES] for r in records]
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 10))
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(raw: BinaryIO) -> Iterator[tuple]:
    """Rows of RECORDS, one by one, from an archive opened for reading."""
    magic, size = struct.unpack("<II", raw.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with its dictionary")
    dictionary = zstandard.ZstdCompressionDict(raw.read(size))
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(raw, read_across_frames=True, closefd=False)
    stream = io.BufferedReader(frames, 1 << 17)
    while stream.readline():
        head = _fields(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        length, payload = int(_fields(block)["content-length"]), block.read()
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        is_response = head["warc-type"] == "response"
        if is_response and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"record {head['warc-record-id']} is damaged")
        refers_to = _record_of(head.get("warc-refers-to"))
        yield _record_of(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], refers_to, digest, length, payload if is_response else None


def _file_system(path: str) -> tuple:
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def with_first_copy(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Adds ``refers_to``: the smallest key with an equal payload of LEAST_REVISIT_BYTES
    or more, if that is another row's."""
    html = F.coalesce(payload, F.lit(""))
    digest: Column = F.sha2(html, 256)
    facts = pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES).select(F.col(key).alias("key"), digest.alias("digest"))
    copies = facts.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = pages.withColumn("digest", digest).join(stored(copies, "repeated_payloads"), "digest", "left")
    other = F.when(~F.col(key).eqNullSafe(F.col("first")), F.col("first"))
    return found.withColumn("refers_to", other).drop("digest", "first")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes a WARC record for each row of ``pages`` into archives under ``folder``, and
    returns their ``path``, ``records`` and ``bytes``.

    Of rows with equal payloads of 100 bytes or more, the one with the smallest key is
    a response and the others are revisits that refer to it; smaller payloads are always
    responses.  Null payloads are empty.  Rows without a key get a record without a
    name; repeated rows get a record each.  Other columns are not archived.

    Each task writes its own archives.  It builds a dictionary from the first records,
    embeds it in a leading skippable frame and compresses each record by itself, so any
    record can be read alone.  ``folder`` can be in any store that pyarrow opens.  A task
    that runs again writes new files, and only those of the successful run are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(key.as_py(), url.as_py(), (html.as_py() or "").encode(), first.as_py(), date)
            for batch in batches
            for key, url, html, first in zip(*batch.columns, strict=True)
        )
        for first in records:
            sample, size = [first], len(first)
            while size < SAMPLE_BYTES and (record := next(records, None)) is not None:
                sample.append(record)
                size += min(len(record), RECORD_SAMPLE_BYTES)
            dictionary = build_dictionary(sample)
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
            system, at = _file_system(folder)
            system.create_dir(at)
            name, count = f"{uuid.uuid4().hex}.warc.zst", 0
            with system.open_output_stream(f"{at}/{name}", compression=None) as out:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
                while sample:
                    for record in sample:
                        out.write(compressor.compress(record))
                    count += len(sample)
                    record = next(records, None) if out.tell() < ARCHIVE_BYTES else None
                    sample = [record] if record is not None else []
                size = out.tell()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64()), "bytes": pa.array([size], pa.int64())})

    columns = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    rows = with_first_copy(columns, "key", "payload").select("key", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(write, MANIFEST), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that ``path`` names: ``record`` (the key, as a string),
    ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (SHA-256, lower-case hex),
    ``payload_bytes`` and, for responses, the ``payload``.

    Digest and size of a revisit are those of the payload that it refers to.  A damaged
    payload raises an error.  Each archive is read as a stream by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [*[pa.string()] * 5, pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, at = _file_system(path)
            with system.open_input_stream(at, compression=None, buffer_size=1 << 20) as raw:
                rows, size = [], 0
                for row in read_records(raw):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 1 << 23 or len(rows) == 10_000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
