"""Removal of lines that many documents repeat.

Line keys are dealt out by ranges of (key, document), so that a line held by a
third of all documents spreads over many partitions, and each sorted partition
is streamed once: the first document of a key keeps its lines, later ones lose
them.  Only the first and last key of a partition can continue in another one;
their rows wait for the totals of those few keys.  The result is a compressed
bitmap per document; texts are neither sorted nor grouped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ASCII_SPACE, ascii_lower, ship_package, stored

_EVENTS = "event string, key long, key2 long, doc_id long, text_hash long, pos int, n_docs long"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose stripped, lower-cased form has ``min_chars`` code points or more."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
    )
    stripped = lines.withColumn("line", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))))
    return stripped.where(F.char_length("line") >= min_chars).select(
        F.xxhash64("line").alias("key"),
        F.xxhash64(F.lit(1), "line").alias("key2"),
        "doc_id",
        "text_hash",
        "pos",
    )


def _stream(min_docs: int):
    """Streams sorted keys; see ``repeated_lines`` for the events."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = largest = last = None
        n_docs, opening, out, waiting = 0, True, [], []

        def total(key, largest, n_docs):
            return ("total", *key, largest, None, None, n_docs)

        for batch in batches:
            for k, k2, doc, text, pos in zip(*(c.to_pylist() for c in batch.columns)):
                if (k, k2) != key:
                    if key is not None and opening:
                        out.append(total(key, largest, n_docs))
                    opening = key is None
                    key, largest, last, n_docs, waiting = (k, k2), doc, doc, 1, []
                elif doc != last:
                    last, n_docs = doc, n_docs + 1
                row = (k, k2, doc, text, pos, None)
                if opening:
                    out.append(("waits", *row))
                elif doc != largest:
                    if n_docs < min_docs:
                        waiting.append(row)
                    else:
                        out += [("drop", *r) for r in waiting]
                        out.append(("drop", *row))
                        waiting = []
            if out:
                yield _batch(out)
                out = []
        if key is not None:
            out = [("waits", *r) for r in waiting] + [total(key, largest, n_docs)]
            yield _batch(out)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in _EVENTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, text_hash, pos)`` of every line to remove.

    A key held by ``min_docs`` documents or more keeps its lines only in the
    largest ``doc_id``.  Documents are told apart by ``doc_id``; rows that repeat
    an id count once.  Rows without an id take no part.
    """
    ship_package(docs.sparkSession)
    keys = stored(line_keys(docs, min_chars), "line-keys")
    order = [F.col("key"), F.col("key2"), F.col("doc_id").desc()]
    dealt = keys.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "pos")
    events = stored(dealt.mapInArrow(_stream(min_docs), _EVENTS), "line-events")
    # Two rows a partition at most: the keys that its ends share with its neighbours.
    totals = (
        events.where("event = 'total'")
        .groupBy("key", "key2")
        .agg(F.max("doc_id").alias("largest"), F.sum("n_docs").alias("total"))
        .where(F.col("total") >= min_docs)
    )
    shared = events.where("event = 'waits'").join(F.broadcast(totals), ["key", "key2"]).where("doc_id <> largest")
    place = ["doc_id", "text_hash", "pos"]
    return events.where("event = 'drop'").select(place).unionByName(shared.select(place))


def _bitmap(positions: pd.Series) -> pd.Series:
    def pack(dropped) -> bytes:
        bits = np.ones((int(np.max(dropped)) // 8 + 1) * 8, np.uint8)
        bits[np.asarray(dropped)] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return positions.map(pack)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, text_hash, keep)`` for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap, first line in the highest bit; lines
    past its last dropped one stay.
    """
    dropped = repeated_lines(docs, min_chars, min_docs).groupBy("doc_id", "text_hash")
    return dropped.agg(F.collect_set("pos").alias("dropped")).select("doc_id", "text_hash", F.pandas_udf(_bitmap, "binary")("dropped").alias("keep"))


def _kept(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keep in zip(texts, bitmaps):
        n = text.count("\n") + 1
        if keep is None:
            rows.append((text, n, 0))
            continue
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        dropped = set(np.flatnonzero(bits == 0).tolist())
        rows.append(("\n".join(x for i, x in enumerate(lines) if i not in dropped), n, len(dropped)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` cut down to the kept lines, plus ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line and comes back empty.
    """
    text = F.coalesce("text", F.lit(""))
    maps = keep_bitmaps(docs, min_chars, min_docs).toDF("_map_doc", "_map_text", "_map_keep")
    # Own columns travel in a struct, so none can clash with those made here.
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select("doc_id", text.alias("text"), F.struct(*(c for c in columns if c != "text")).alias("own"))
    met = rows.join(maps, (F.col("doc_id") == F.col("_map_doc")) & (F.xxhash64("text") == F.col("_map_text")), "left")
    kept = F.pandas_udf(_kept, "text string, n_lines long, n_dropped long")("text", "_map_keep")
    values = [F.col("kept.text") if c == "text" else F.col("own")[c].alias(c) for c in columns]
    return met.select("own", kept.alias("kept")).select(*values, "kept.n_lines", "kept.n_dropped")
