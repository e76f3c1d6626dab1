"""Web archives of Zstandard frames: one WARC record a frame, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record
is a frame of its own, so a reader can start at any of them.  Spark's text writer
puts the files down: each row is one frame and the line separator is an empty
skippable frame, which readers pass over.  So archives land whole, by Spark's
commit protocol, in any file system that Spark writes to.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ship_package, stored

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50  # and the 15 numbers after it
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
RECORDS = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages that repeat another page's payload.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest
    ``page_id`` is the original.  Counting by digest first keeps a payload that a
    third of all pages share from meeting in one task.
    """
    large = payloads.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(originals, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """A response with its payload, or a revisit that only names the response that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        header.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        header.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Trained on the first records, or simply made of them where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"\r\n\r\n"


def _frames(sample_bytes: int, dictionary_bytes: int):
    """Turns rows of pages into an archive's frames, dictionary first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, compressor = [], 0, None

        def start() -> bytes:
            nonlocal compressor
            content = _dictionary(held, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_checksum=True)
            return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content

        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(*row)
                if compressor:
                    out.append(compressor.compress(record))
                    continue
                held.append(record)
                size += len(record)
                if size >= sample_bytes:
                    out += [start(), *map(compressor.compress, held)]
                    held = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
        if held:
            out = [start(), *map(compressor.compress, held)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    return run


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, archive_bytes: int = 32 << 20, dictionary_bytes: int = 16_384) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) as archives under ``path``.

    A null ``html`` is an empty payload.  Archives hold about ``archive_bytes`` of
    payload each, unpacked.  Each one's dictionary is trained on its own first records.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    keys = stored(rows.select("page_id", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "payload-keys")
    total = keys.agg(F.sum("payload_bytes")).first()[0] or 0
    n_archives = total // archive_bytes + 1
    # Both sides dealt out alike, so the join moves each payload once.
    dealt = rows.repartition(n_archives, "page_id", "digest")
    repeats = revisits(keys, min_bytes).repartition(n_archives, "page_id", "digest")
    met = dealt.join(repeats.hint("shuffle_hash"), ["page_id", "digest"], "left")
    frames = met.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(_frames(256 << 10, dictionary_bytes), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, from its block headers."""
    flags = zstandard.get_frame_parameters(data[at : at + 18])
    end = at + zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        block = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + 4 * flags.has_checksum


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, unpacked one frame at a time."""
    data, at = memoryview(archive), 0
    unpack = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if SKIPPABLE_MAGIC <= magic < SKIPPABLE_MAGIC + 16:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC:
                content = bytes(data[at + 8 : end])
                if content[:4] == FRAME_MAGIC.to_bytes(4, "little"):
                    content = unpack.decompress(content)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME_MAGIC:
            end = _frame_end(data, at)
            yield unpack.decompress(data[at:end])
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if end > len(data):
            raise ValueError(f"the frame at byte {at} is cut off")
        at = end


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS``; an error where headers, lengths or digest don't hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    header = dict(line.split(": ", 1) for line in lines)
    length = int(header["Content-Length"])
    if not version.startswith("WARC/1.") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{header.get('WARC-Record-ID')}: the record's length or version is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    full = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    kind, digest = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != full or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{header['WARC-Record-ID']}: the payload's length or digest is wrong")
    return header["WARC-Record-ID"], header.get("WARC-Target-URI"), kind, header.get("WARC-Refers-To"), full, digest, payload


def _parsed(with_payload: bool):
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for archive in archives.column(0):
                rows, size = [], 0
                for record in read_records(archive.as_buffer()):
                    row = parse_record(record)
                    rows.append(row if with_payload else (*row[:-1], None))
                    size += len(record) if with_payload else 1000
                    if size > 4 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, with the columns of ``RECORDS``.

    Revisits have no payload of their own; their length and digest are those of
    the response that they refer to.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_parsed(with_payload), RECORDS)
