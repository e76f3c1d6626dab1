"""Removal of passages that an earlier document already holds, to the byte.

A sample of the suffixes is ranked by hashes.  Every 50-byte string is named after
the smallest hash among its 16-byte strings, and strings in a row with one name
share an anchor, so a text keeps one suffix in about eighteen.  Spark sorts the
anchors by the rank pair of their first 16 bytes and of all bytes that their
strings cover, and drops what is unique by the first.  Anchors equal in both are
copies.  Where only the first ranks agree, the anchors are sent once more with the
bytes that they cover, and their single 50-byte strings are compared where they meet.
Only strings of names that are spread over several tasks are ranked in one more sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import SpanHashes, mix, ship_package, stored

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_SHORT = 16
_HELD_ANCHORS = 50_000  # of one name, whose strings are compared in one task


class Anchors:
    """The anchors of one text: ``names``, and the first and last string of ``width`` bytes that each stands for."""

    def __init__(self, data: bytes, width: int):
        self.data, self.width = np.frombuffer(data, np.uint8), width
        n = len(data) - width + 1
        self.first = self.last = np.zeros(0, np.int64)
        self.names = np.zeros(0, np.uint64)
        if n <= 0:
            return
        self.hashes = SpanHashes(_CODES[self.data])
        least = self.hashes(slice(None, -_SHORT), slice(_SHORT, None))
        # The smallest of the width - 15 short hashes from each place on, by doubling.
        reach = 1
        while reach < width - _SHORT + 1:
            step = min(reach, width - _SHORT + 1 - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        edges = np.flatnonzero(least[1:] != least[:-1])
        self.first = np.concatenate(([0], edges + 1))
        self.last = np.concatenate((edges, [n - 1]))
        self.names = least[self.first]

    def covered(self) -> np.ndarray:
        """A hash of all bytes that each anchor's strings cover."""
        return self.hashes(self.first, self.last + self.width)


def _tag(data: bytes) -> int:
    """A few bits of the text, to tell rows apart that repeat a ``doc_id``; places are added to it."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=3).digest()) << 32


def _places(tagged, tag: int) -> np.ndarray:
    """The places that carry this text's tag."""
    if tagged is None:
        return np.zeros(0, np.int64)
    tagged = np.asarray(tagged, np.int64)
    return np.sort(tagged[(tagged >> 32) == tag >> 32] & 0xFFFFFFFF)


def _ranks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = (text.as_py() or "").encode()
                anchors = Anchors(data, width)
                if n := len(anchors.names):
                    columns = [anchors.names.view(np.int64), anchors.covered().view(np.int64), np.full(n, doc_id), _tag(data) + np.arange(n)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "covered", "doc_id", "place"])

    return run


def _starts(*columns: np.ndarray) -> np.ndarray:
    """For each row the first row of its group of equal neighbours."""
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted anchors: which ones an earlier document holds, and which ones differ from others of their name.

    The last, for a group cut by a batch's end, may name a few too many; their strings decide.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        name, covered, doc_id, place = (np.asarray(c) for c in batch.columns)
        if held is not None:
            name, covered, doc_id, place = (np.concatenate(([h], c)) for h, c in zip(held, (name, covered, doc_id, place)))
        group, same = _starts(name), _starts(name, covered)
        copied = doc_id > doc_id[same]
        size = np.bincount(group, minlength=len(name))
        kinds = np.bincount(group, same == np.arange(len(name)), minlength=len(name))
        mixed = (kinds[group] > 1) | (group == 0) & (held is not None) | (group == group[-1]) & (size[group] > 0)
        state = np.where(copied, 1, np.where(mixed, 0, -1))
        out = state >= 0
        out[0] &= held is None
        held = name[-1], covered[-1], doc_id[same[-1]], -1
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[out]), pa.array(place[out]), pa.array(state[out] == 1)], ["doc_id", "place", "copied"])


def _covers(width: int):
    """The unsure anchors of each text with the bytes that their strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, unsure in zip(*(batch[c] for c in ("doc_id", "text", "unsure"))):
                data = (text.as_py() or "").encode()
                tag, anchors = _tag(data), Anchors(data, width)
                places = _places(unsure.values, tag)
                starts, ends = anchors.first[places], anchors.last[places] + width
                columns = [anchors.names[places].view(np.int64), np.full(len(places), doc_id.as_py()), tag + starts]
                covered = pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), covered], ["name", "doc_id", "place", "covered"])

    return run


def _single(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of every string of ``width`` bytes in ``covered``."""
    covered = rows["covered"].to_pylist()
    sizes = np.array([len(c) for c in covered])
    counts = sizes - width + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[row] + offset
    hashes = SpanHashes(_CODES[np.frombuffer(b"".join(covered), np.uint8)])(starts, starts + width)
    return hashes.view(np.int64), np.asarray(rows["doc_id"])[row], np.asarray(rows["place"])[row] + offset


_STRING_COLUMNS = ["string", "doc_id", "place", "n"]


def _runs(late: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Document, first place and number of each run of late strings that start side by side."""
    doc_id, place = doc_id[late], place[late]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (doc_id[1:] != doc_id[:-1])
    first = np.flatnonzero(new)
    return [doc_id[first], place[first], np.diff(np.append(first, len(place)))]


def _met(width: int):
    """Anchors sorted by name: runs of strings that an earlier document holds, with a null ``string``.

    The first and last name of a partition may go on in another one, and a name may have
    very many anchors.  Of these, strings that no earlier document holds here are
    returned with their hashes as well, to be ranked with those of other tasks.
    """

    def part(rows: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
        for start in range(0, rows.num_rows, _HELD_ANCHORS if not whole else rows.num_rows):
            string, doc_id, place = _single(rows if whole else rows.slice(start, _HELD_ANCHORS), width)
            order = np.lexsort((doc_id, string))
            late = np.zeros(len(string), bool)
            late[order] = doc_id[order] > doc_id[order][_starts(string[order])]
            runs = _runs(late, doc_id, place)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(runs[0]), pa.int64()), *map(pa.array, runs)], _STRING_COLUMNS)
            if not whole:
                columns = [string[~late], doc_id[~late], place[~late], np.ones(int((~late).sum()), np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _STRING_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opening = None, True
        for batch in chain(batches, [None]):
            rows = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
            held = pa.concat_tables(rows) if rows else None
            if held is None or not held.num_rows:
                continue
            name = np.asarray(held["name"])
            starts = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
            if opening and (len(starts) > 1 or held.num_rows > _HELD_ANCHORS):
                head = starts[1] if len(starts) > 1 else held.num_rows
                yield from part(held.slice(0, head), whole=False)
                opening = len(starts) == 1
                held, starts = held.slice(head), starts[1:] - head
            if len(starts) > 1:
                yield from part(held.slice(0, starts[-1]), whole=True)
                held = held.slice(starts[-1])
            if held.num_rows > _HELD_ANCHORS or batch is None:
                yield from part(held, whole=False)
                held, opening = None, True

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted strings: those that an earlier document holds."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        string, doc_id, place = (np.asarray(c) for c in batch.columns)
        if held is not None:
            string, doc_id, place = (np.concatenate(([h], c)) for h, c in zip(held, (string, doc_id, place)))
        first = doc_id[_starts(string)]
        out = doc_id > first
        out[0] = False
        held = string[-1], first[-1], -1
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[out]), pa.array(place[out])], ["doc_id", "place"])


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, copied, repeated in zip(*(batch[c] for c in ("doc_id", "text", "copied", "repeated"))):
                data = (text.as_py() or "").encode()
                starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if copied.is_valid or repeated.is_valid:
                    tag = _tag(data)
                    strings = _places(repeated.values, tag)
                    whole = _places(copied.values, tag)
                    if len(whole):
                        anchors = Anchors(data, width)
                        starts, ends = anchors.first[whole], anchors.last[whole] + width
                    starts, ends = np.concatenate((starts, strings)), np.concatenate((ends, strings + width))
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes() if spans else data
                rows.append((doc_id.as_py(), len(data), spans, kept))
                held += len(data)
                if held > 8 << 20:
                    yield _removed(rows)
                    rows, held = [], 0
            if rows:
                yield _removed(rows)

    return run


def _removed(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), span, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "removed", "kept"])


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: the byte spans to remove from each document and the bytes that stay.

    A byte goes if a string of ``width`` bytes (32 or more) covers it that also
    starts in a document with a smaller ``doc_id``.  Texts are UTF-8; null counts as
    empty.  Rows that repeat a ``doc_id`` don't shorten each other.  Rows without an
    id take no part and stay whole.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranks = docs.where("doc_id is not null").mapInArrow(_ranks(width), "name long, covered long, doc_id long, place long")
    compared = ranks.repartition("name").sortWithinPartitions("name", "covered", "doc_id").mapInArrow(_compare, "doc_id long, place long, copied boolean")
    by_doc = compared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("copied"), F.col("place"))).alias("copied"),
        F.collect_list(F.when(~F.col("copied"), F.col("place"))).alias("unsure"),
    )
    by_doc = stored(by_doc, "passage-anchors")
    unsure = docs.join(by_doc.select("doc_id", "unsure").where(F.size("unsure") > 0), "doc_id")
    covers = stored(unsure.mapInArrow(_covers(width), "name long, doc_id long, place long, covered binary"), "unsure-anchors")
    dealt = covers.repartitionByRange("name", "doc_id").sortWithinPartitions("name", "doc_id")
    met = stored(dealt.mapInArrow(_met(width), "string long, doc_id long, place long, n long"), "passage-strings")
    ranked = met.where("string is not null").drop("n").repartition("string").sortWithinPartitions("string", "doc_id")
    found = ranked.mapInArrow(_repeats, "doc_id long, place long").withColumn("n", F.lit(1).cast("long"))
    found = found.unionByName(met.where("string is null").drop("string"))
    places = F.flatten(F.collect_list(F.sequence(F.col("place"), F.col("place") + F.col("n") - 1)))
    repeated = found.groupBy("doc_id").agg(places.alias("repeated"))
    removed = by_doc.select("doc_id", "copied").join(repeated, "doc_id", "full")
    marked = docs.join(removed, "doc_id", "left")
    return marked.mapInArrow(_cut(width), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
