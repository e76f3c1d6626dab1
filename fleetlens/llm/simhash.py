"""Near duplicates by SimHash fingerprints, with candidates from pigeonring chains.

Fingerprints of 64 bits lie on a ring of eight segments.  If two differ in at most
three bits, then from some segment on, every chain of consecutive segments stays
within its share of those bits: none in the first two, one in the first five, two
in the first seven.  So linked fingerprints agree on two segments and on half of the
next three, and meet there; the rest of the chain is held against its budget before
whole fingerprints are compared.

Equal fingerprints are one throughout.  Where very many different ones agree on a
key, they are dealt again by finer keys, each of which leaves only the bits of three
blocks open.  The finest leave 12 bits, so no group is above 4,096 fingerprints, and
no pair is lost.  Groups return a tree of links for each of their components, in
which no fingerprint has many, and not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import attached, ship_package, stored
from fleetlens.llm.jaccard import smallest_reachable

BITS = 64
MAX_BITS = 3  # in which linked fingerprints may differ
_SEGMENTS = 8
_LARGE_GROUP = 4096
_SEED = 42
_PIECE = 1 << 20  # bytes of a text that are split into words at a time
_FORK = 16


def _budget(segments: int) -> int:
    """Bits that may differ in the first ``segments`` of a chain."""
    return segments * MAX_BITS // _SEGMENTS


def _mask(bits: Iterator[int] | range) -> int:
    return sum(1 << (b % BITS) for b in bits)


def _ring_masks() -> list[tuple[int, int]]:
    """``(bits to agree on, start of the chain)`` of every key."""
    width = BITS // _SEGMENTS
    exact = max(n for n in range(_SEGMENTS) if _budget(n) == 0)
    single = max(n for n in range(_SEGMENTS) if _budget(n) <= 1)
    middle = (exact + single) * width // 2
    masks = []
    for start in range(0, BITS, width):
        first = _mask(range(start, start + exact * width))
        # At most one bit differs up to ``single`` segments, so one half of what follows is equal.
        for half in (range(exact * width, middle), range(middle, single * width)):
            masks.append((first | _mask(start + b for b in half), start))
    return masks


def _block_masks(blocks: int) -> list[tuple[int, int]]:
    """All but three of the blocks agree, whichever three."""
    width = BITS // blocks
    return [
        (_mask(chain.from_iterable(range(b * width, (b + 1) * width) for b in same)), -1)
        for same in combinations(range(blocks), blocks - MAX_BITS)
    ]


# Ever finer keys; each stage takes only the fingerprints of groups that were too large in the one before.
_STAGES = (_ring_masks, lambda: _block_masks(8), lambda: _block_masks(16))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, some at a time."""
    start = 0
    while start < len(text):
        end = start + _PIECE
        while end < len(text) and text[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, words: int = 3) -> int:
    """The bits that over half of the text's shingle hashes have, 0 for a text without words.

    Shingles are ``words`` consecutive words joined by spaces, repeated ones included;
    a text of fewer words is one shingle.
    """
    ones, count, held = np.zeros(BITS, np.int64), 0, []
    for found in chain(_words(text), [None]):
        if found is None:
            shingles = [b" ".join(held)] if held and not count else []
        else:
            held += found
            shingles = [b" ".join(s) for s in zip(*(held[i:] for i in range(words)))]
        if shingles:
            hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], "<u8")
            # A piece at a time, so the unpacked bits of a long text stay small.
            for part in np.array_split(hashes, len(hashes) // 65536 + 1):
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            count += len(hashes)
            held = held[len(held) - words + 1 :]
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint((t or "").encode()) for t in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _near(a: np.ndarray, b: np.ndarray, budgets: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Which pairs stay within the chain's budgets and differ in few enough bits."""
    differing = a ^ b
    near = np.ones(differing.shape, bool)
    for mask, most in budgets:
        near &= np.bitwise_count(differing & mask) <= most
    at = np.nonzero(near)
    near[at] = np.bitwise_count(differing[at]) <= MAX_BITS
    return near


def _chain_budgets(start: int) -> list[tuple[np.uint64, int]]:
    """The prefixes of the chain from bit ``start`` that its key doesn't settle; none for other keys."""
    if start < 0:
        return []
    width = BITS // _SEGMENTS
    longest = [max(n for n in range(_SEGMENTS) if _budget(n) == most) for most in range(1, MAX_BITS)]
    return [(np.uint64(_mask(range(start, start + n * width))), _budget(n)) for n in longest]


def _tree(members: np.ndarray) -> np.ndarray:
    """Links ``(smaller, larger)`` that hold all members together, a few for each."""
    members = np.sort(members)
    at = np.arange(1, len(members))
    return np.stack((members[(at - 1) // _FORK], members[at]), 1)


def _components(members: np.ndarray, budgets: list[tuple[np.uint64, int]]) -> list[np.ndarray]:
    """Links of one group: each member is held against those not reached yet, once."""
    links, left = [], members
    while len(left):
        found, reached, left = [left[:1]], left[:1], left[1:]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            for first in range(0, len(reached), 256):
                near |= _near(reached[first : first + 256, None], left[None, :], budgets).any(axis=0)
            reached, left = left[near], left[~near]
            found.append(reached)
        if len(found) > 1:
            links.append(_tree(np.concatenate(found)))
    return links


def _links(starts: list[int]):
    """Links within every run of rows ``(key, same, fingerprint)`` with equal first two columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        budgets = [_chain_budgets(start) for start in starts]
        rows = np.zeros((0, 3), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate((rows, np.stack([np.asarray(c) for c in batch.columns], 1)))
            if not len(rows):
                continue
            bounds = np.flatnonzero(np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1), [batch is None])))
            sizes = np.diff(bounds)
            prints, found = rows[:, 2].view(np.uint64), []
            for first, size in zip(bounds[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                budget = budgets[rows[first, 0]]
                if size == 2:
                    if _near(prints[first : first + 1], prints[first + 1 : first + 2], budget)[0]:
                        found.append(prints[None, first : first + 2])
                else:
                    found += _components(prints[first : first + size], budget)
            rows = rows[bounds[-1] :]
            if found:
                a, b = np.concatenate(found).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all ``fingerprint`` values which differ in three bits or fewer.

    Values must be distinct.  Not every such pair is listed, but those left out are
    connected by others.
    """
    found = None
    for stage in _STAGES:
        masks = stage()
        keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))) for mask, _ in masks])
        dealt = prints.select(F.posexplode(keys).alias("key", "same"), "fingerprint").withColumn("key", F.col("key").cast("long"))
        sizes = dealt.groupBy("key", "same").count()
        large = stored(sizes.where(F.col("count") > _LARGE_GROUP).select("key", "same"), "large-groups")
        crowded = not large.isEmpty()
        if crowded:
            prints = stored(dealt.join(large, ["key", "same"], "left_semi").select("fingerprint").distinct(), "crowded-prints")
            dealt = dealt.join(large, ["key", "same"], "left_anti")
        sorted_keys = dealt.repartition("key", "same").sortWithinPartitions("key", "same")
        part = sorted_keys.mapInArrow(_links([start for _, start in masks]), "a long, b long")
        found = part if found is None else found.unionByName(part)
        if not crowded:
            return stored(found.distinct(), "print-links")
    raise AssertionError("groups that leave 12 bits open are never large")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``(doc_id, text)``.

    Texts whose fingerprints differ in three bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null, empty and
    wordless texts have the fingerprint 0 and are linked like any other.  Rows that
    repeat an id are judged by their own text.  Rows without an id have a fingerprint
    and the component of their text, which is null if no row with an id is in it.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = stored(placed.join(smallest, "root").select("fingerprint", "component_id"), "placed-fingerprints")
    return attached(found, placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
