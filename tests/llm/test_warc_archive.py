"""Archives read back, with this package's reader and frame by frame."""

import hashlib
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from fleetlens.llm import queries, warc_archive
from fleetlens.llm.tables import read_corpus_table

# Made-up pages: copies above and below the size for revisits, odd urls, empty and long payloads.
LONG = "<p>né</p>" * 20
PAGES = [
    (7, "https://a.example/1", LONG, "x"),
    (3, "https://a.example/2", LONG, "x"),
    (9, None, LONG, None),
    (4, "https://a.example/ space\r\nWARC-Type: x", "<p>short</p>", "x"),
    (5, "", "<p>short</p>", "x"),
    (6, "https://a.example/é", None, "x"),
    (8, "https://a.example/8", "", "x"),
    (None, "https://a.example/none", "z" * 99, "x"),
    (10, "u", "y" * 100, "x"),
    (10, "u", "y" * 100, "x"),
    (11, "u", "WARC/1.1\r\n\r\n" * 300_000, "x"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    return warc_archive.write_archives(pages.repartition(3), str(tmp_path_factory.mktemp("warc")))


def test_records_come_back(archives):
    rows = warc_archive.read_archives(archives).collect()
    assert len(rows) == len(PAGES) == archives.agg(F.sum("records")).first()[0]
    payloads = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in rows:
        key = None if r.record is None else int(r.record)
        whole = payloads[key]
        assert (r.payload_bytes, r.payload_digest) == (len(whole), hashlib.sha256(whole).hexdigest())
        expected = ("revisit", "3", None) if key in (7, 9) else ("response", None, whole)
        assert (r.record_type, r.refers_to, r.payload if r.payload is None else bytes(r.payload)) == expected


def test_each_record_is_a_frame_behind_the_dictionary(archives):
    for a in archives.collect():
        with open(a.path, "rb") as file:
            content = file.read()
        assert len(content) == a.bytes
        magic, size = struct.unpack("<II", content[:8])
        assert magic == 0x184D2A5D
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size]))
        rest, records = content[8 + size :], 0
        while rest:
            frame = reader.decompressobj()
            record = frame.decompress(rest)
            assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(b"\r\n\r\n")
            rest, records = frame.unused_data, records + 1
        assert records == a.records


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_archive.read_archives(warc_archive.write_archives(pages, str(tmp_path))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = read_corpus_table(spark, data_dir, "pages").toPandas()
    first: dict = {}
    for key, html in sorted(zip(pages.page_id, pages.html, strict=True)):
        first.setdefault(html or "", key)
    expected = []
    for key, html in zip(pages.page_id, pages.html, strict=True):
        payload = (html or "").encode()
        copy = len(payload) >= 100 and first[html] != key
        expected.append((key, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if copy else "response", first[html] if copy else None))
    assert sorted(map(tuple, queries.archived_pages(spark, data_dir).collect())) == sorted(expected)
