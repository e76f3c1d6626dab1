import hashlib
import struct

import pytest
import zstandard
from fleetlens.llm import warc
from fleetlens.plans.workspace import run_folder


def archived(spark, pages, **options):
    path = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, **options)
    return warc.read_archives(spark, path), path


def test_round_trip_with_revisits(spark):
    big, small = "é" * 600, "x" * 999
    pages = [(1, "http://a/", big), (2, None, big), (9, "http://b/\r\nX: 1", big), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", ""), (7, "u", big + "!")]
    pages += [(i, f"http://p/{i}", f"<p>page {i}</p>" * 50) for i in range(10, 400)]
    rows = {r["record_id"]: r for r in archived(spark, pages, archive_bytes=50_000)[0].collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["refers_to"] == ("<urn:page:9>" if page_id in (1, 2) else None)
        assert row["record_type"] == ("revisit" if page_id in (1, 2) else "response")
        assert row["payload"] == (b"" if page_id in (1, 2) else payload)


def test_archives_begin_with_their_dictionary_and_hold_a_frame_a_record(spark):
    _, path = archived(spark, [(i, "u", f"text {i} " * 30) for i in range(50)])
    archives = [bytes(r[0]) for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").collect()]
    for data in archives:
        magic, size = struct.unpack("<II", data[:8])
        assert magic == warc.DICTIONARY_MAGIC
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        first = data.index(warc.FRAME_MAGIC.to_bytes(4, "little"), 8 + size)
        assert reader.decompressobj().decompress(data[first:]).startswith(b"WARC/1.1\r\n")
    assert sum(len(list(warc.read_records(a))) for a in archives) == 50


def test_no_pages(spark):
    assert archived(spark, [])[0].count() == 0


def test_damaged_archives_are_refused():
    record = warc._record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None)
    frame = zstandard.ZstdCompressor().compress(record)
    assert warc.parse_record(next(warc.read_records(frame)))[-1] == b"payload"
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_records(frame[:-3]))
    with pytest.raises(ValueError):
        list(warc.read_records(b"no frame"))
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload\r\n", b"pay1oad\r\n"))
