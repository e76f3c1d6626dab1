"""Benchmark passages in documents, exact or lightly edited.

By the q-gram lemma two passages within few edits share many character q-grams,
all on nearly the same diagonal.  One pass over a text looks its q-grams up in the
benchmark's, keeps the stretches that hold enough of them, counts these by
overlapping bands of diagonals, and aligns only where a band holds as many as the
edit budget demands.  No match within the budget can be missed.  Texts are
compared as lower-cased UTF-8, a byte being one character.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import blocks, ship_package, stored

Q = 8  # q-grams fill a 64-bit number
LEAKS = "array<struct<item_id: long, n_passages: int, edits: int>>"


def qgrams(data: np.ndarray) -> np.ndarray:
    """The number that the ``Q`` bytes from each place make."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] << np.uint64(8 * width) | grams[width:]
    return grams


def edits(passage: bytes, region: bytes, budget: int) -> int:
    """Fewest edits that turn ``passage`` into some stretch of ``region``; over ``budget``: ``budget + 1``."""
    if passage in region:
        return 0
    text = np.frombuffer(region, np.uint8)
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, byte in enumerate(passage, 1):
        step = np.minimum(row + 1, np.concatenate(([i], row[:-1] + (text != byte))))
        row = np.minimum.accumulate(step - places) + places
        if row.min() > budget:
            return budget + 1
    return int(min(row.min(), budget + 1))


class PassageIndex:
    """The q-grams of all passages: stretches of ``length`` bytes of each item, half overlapping.

    Items shorter than that are one passage; those below ``min_bytes`` must be held
    exactly.  A text with none of an item's passages is searched for every other
    stretch of ``length`` bytes of it, and one or more of these count as one passage.
    """

    def __init__(self, items: Iterable[tuple[int, str]], length: int = 100, rate: float = 0.05, min_bytes: int = 24):
        self.items, self.passages, self.short = [], [], []
        self.length, self.rate, self.wholes, whole, offset, fresh = length, rate, [], [], [], []
        for item_id, text in items:
            data = text.lower().encode()
            if len(data) < min_bytes:
                if data.strip():
                    self.short.append((item_id, data))
                continue
            covered = 0
            for start in range(0, max(1, len(data) - length // 2), length // 2):
                start = max(0, min(start, len(data) - length))
                self.items.append(item_id)
                self.passages.append(data[start:][:length])
                whole.append(len(self.wholes))
                offset.append(start)
                fresh.append(covered - start)
                covered = start + len(self.passages[-1]) - Q + 1
            self.wholes.append((item_id, data))
        # Each passage's item, its place there, and its first q-gram that the passage before doesn't have.
        self.whole, self.offset, self.fresh = (np.array(x, np.int64) for x in (whole, offset, fresh))
        self.longest = max((len(data) for _, data in self.wholes), default=0)
        sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budget = (sizes * rate).astype(np.int64)
        self.least = sizes + 1 - Q * (self.budget + 1)
        grams = [qgrams(np.frombuffer(p, np.uint8)) for p in self.passages]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else owner
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(self.grams)] = True
        self.band = int(self.budget.max(initial=0)) + 1
        self.span = int((sizes + self.budget).max(initial=0))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def _shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in stretches dense in the benchmark's q-grams, and the q-grams' numbers."""
        grams = qgrams(data)
        places = np.flatnonzero(self.seen[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[places])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == grams[places]
        places, found = places[same], found[same]
        least = int(self.least.min())
        if len(places) < least:
            return places[:0], found[:0]
        dense = np.flatnonzero(places[least - 1 :] - places[: len(places) - least + 1] < self.span)
        cover = np.zeros(len(places) + 1, np.int64)
        np.add.at(cover, dense, 1)
        np.add.at(cover, dense + least, -1)
        kept = np.cumsum(cover[:-1]) > 0
        return places[kept], found[kept]

    def search(self, texts: list[bytes]) -> list[dict[int, tuple[int, int]]]:
        """For each text its leaked items: passages found and the fewest edits among them."""
        out: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        for first, last in blocks(texts):
            data = b"\0".join(texts[first:last])
            ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
            for item, short in self.short:
                at = data.find(short)
                while at >= 0:
                    text = int(np.searchsorted(ends, at, side="right"))
                    out[first + text].setdefault(item, {})[short] = 0
                    at = data.find(short, int(ends[text]))
            if len(data) < Q or not self.passages:
                continue
            places, found = self._shared(np.frombuffer(data, np.uint8))
            counts = self.count[found]
            hits = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(self.first[found], counts)
            passage, diagonal = self.owner[hits], np.repeat(places, counts) - self.place[hits] + self.span
            # Band b holds the diagonals from b * band to (b + 2) * band, so each one lies in two.
            bands = np.concatenate((diagonal // self.band, diagonal // self.band - 1))
            keys, shared = np.unique(np.tile(passage, 2) << 32 | bands, return_counts=True)
            passage, band = keys >> 32, keys & 0xFFFFFFFF
            for p, b in zip(*(x[shared >= self.least[passage]].tolist() for x in (passage, band))):
                budget, start = int(self.budget[p]), b * self.band - self.span
                middle = min(max(start + self.band + len(self.passages[p]) // 2, 0), len(data) - 1)
                text = int(np.searchsorted(ends, middle, side="right"))
                low, high = (int(ends[text - 1]) if text else 0), int(ends[text]) - 1
                region = data[max(low, start - budget) : min(high, start + 2 * self.band + len(self.passages[p]) + budget)]
                if (n := edits(self.passages[p], region, budget)) <= budget:
                    self._add(out[first + text], p, n)
            self._search_between(data, ends, np.repeat(places, counts), hits, out[first:last])
        return [{item: (len(found), min(found.values())) for item, found in leaks.items()} for leaks in out]

    def _search_between(self, data: bytes, ends: np.ndarray, places: np.ndarray, hits: np.ndarray, out: list[dict]) -> None:
        """Adds items of which a text holds ``length`` bytes that are none of the passages."""
        budget = int(self.length * self.rate)
        least, band = self.length + 1 - Q * (budget + 1), budget + 1
        owner = self.owner[hits]
        kept = self.place[hits] >= self.fresh[owner]
        places, whole, at = places[kept], self.whole[owner[kept]], (self.offset[owner] + self.place[hits])[kept]
        text = np.searchsorted(ends, places, side="right")
        diagonal = places - at + self.longest + band
        keys = np.tile(text * len(self.wholes) + whole, 2) << 32 | np.concatenate((diagonal // band, diagonal // band - 1))
        order = np.argsort(keys, kind="stable")
        found, starts, shared = np.unique(keys[order], return_index=True, return_counts=True)
        enough = shared >= least
        at, before = np.tile(at, 2)[order], {t: set(leaks) for t, leaks in enumerate(out) if leaks}
        for key, start, n_shared in zip(*(x[enough].tolist() for x in (found, starts, shared))):
            t, w = divmod(key >> 32, len(self.wholes))
            item, passages = self.wholes[w]
            if len(passages) <= self.length or item in before.get(t, ()):
                continue
            held = np.zeros(len(passages) + 1, np.int64)
            held[at[start : start + n_shared] + 1] = 1
            held = np.cumsum(held)
            grams = self.length - Q + 1
            dense = held[grams : len(held) - Q + 1] - held[: len(held) - Q + 1 - grams]
            low, high = (int(ends[t - 1]) if t else 0), int(ends[t]) - 1
            shift = (key & 0xFFFFFFFF) * band - self.longest - band
            best = budget + 1
            for s in np.argsort(-dense, kind="stable")[: int((dense >= least).sum())].tolist():
                region = data[max(low, s + shift - budget) : max(low, min(high, s + shift + 2 * band + self.length + budget))]
                best = min(best, edits(passages[s : s + self.length], region, budget))
                if not best:
                    break
            if best <= budget:
                leaks = out[t].setdefault(item, {})
                leaks[None] = min(best, leaks.get(None, best))

    def _add(self, leaks: dict, passage: int, n: int) -> None:
        found = leaks.setdefault(self.items[passage], {})
        found[passage] = min(n, found.get(passage, n))


def leaks(spark: SparkSession, benchmark: DataFrame, text: Column, block_bytes: int = 16 << 20, **options) -> Column:
    """A column of the benchmark items (``item_id, text``) of which a text holds passages; see ``PassageIndex``.

    Items go out in blocks of about ``block_bytes``, each broadcast as an index of
    its own, and a task holds all of them; ``leaked_items`` and ``without_leaks``
    search a large benchmark part by part.  Null or empty texts and items have no
    passages.
    """
    ship_package(spark)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = []
    for i in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).collect()
        index = spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in block], **options))
        found.append(F.pandas_udf(_search(index), LEAKS)(text))
    return F.concat(*found)


def _search(index):
    def search(texts: pd.Series) -> pd.Series:
        results = index.value.search([(t or "").lower().encode() for t in texts])
        return pd.Series([[{"item_id": k, "n_passages": n, "edits": e} for k, (n, e) in sorted(r.items())] for r in results])

    return search


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about ``part_bytes``."""
    n_parts = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    # Seeded, so that a part's items still fall into all blocks.
    part = F.pmod(F.xxhash64(F.lit("part"), "item_id", "text"), F.lit(n_parts))
    return [benchmark.where(part == i) for i in range(n_parts)] if n_parts > 1 else [benchmark]


def leaked_items(docs: DataFrame, benchmark: DataFrame, part_bytes: int = 16 << 20, **options) -> DataFrame:
    """``(doc_id, item_id, n_passages, edits)`` for each item that a document holds passages of.

    Each part's matches are stored before the next part is sent, so a task holds one at a time.
    """
    parts, found = _parts(benchmark, part_bytes), []
    for part in parts:
        leak = F.explode(leaks(docs.sparkSession, part, F.col("text"), **options)).alias("leak")
        rows = docs.select("doc_id", leak).select("doc_id", "leak.*")
        found.append(stored(rows, "leaks") if len(parts) > 1 else rows)
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, part_bytes: int = 16 << 20, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; what one part leaves is stored before the next is sent."""
    parts = _parts(benchmark, part_bytes)
    for part in parts:
        found = leaks(docs.sparkSession, part, F.col("text"), **options)
        docs = docs.where(F.size(found) == 0)
        docs = stored(docs, "unleaked") if len(parts) > 1 else docs
    return docs
