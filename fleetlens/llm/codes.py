"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted to all vectors, by a fixed number of assignment rounds.  Every
round is one pass over the stored vectors that returns, for each part and entry, the
sum and count of the parts assigned to it; only codebooks, whose size is a
parameter, come to Spark's driver.

The nearest entry is found through a GNAT, a tree over a codebook's entries.  Some
entries are split points, the others belong to their nearest one, and each split
point knows how near and how far the entries of every branch are from it.  A part
whose distance to a split point rules out that range can't be near that branch and
skips it whole.  Ranges are compared in rounded square roots with a margin, and a
branch is skipped only if it must be farther away; what is left is decided on exact
integers, ties going to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ship_package, stored
from fleetlens.llm.kdtree import as_matrix

# Scaled components up to here keep squared distances between parts of under 128 components within 64 bits.
MAX_COMPONENT = 1 << 27
_MARGIN = 1e-9


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``a`` to each of ``b``."""
    difference = a[:, None, :] - b[None, :, :]
    return np.einsum("ijk,ijk->ij", difference, difference)


@dataclass
class Gnat:
    """A tree over ``entries``: split points, and the branch of entries nearest to each."""

    entries: np.ndarray
    numbers: np.ndarray
    arity: int = 4
    children: list[Gnat | None] = field(default_factory=list)

    def __post_init__(self) -> None:
        splits = self._spread(min(self.arity, len(self.entries)))
        rest = np.setdiff1d(np.arange(len(self.entries)), splits)
        distances = np.sqrt(squared(self.entries, self.entries[splits]).astype(float))
        nearest = distances[rest].argmin(axis=1)
        self.splits, self.split_numbers = self.entries[splits], self.numbers[splits]
        # For each branch, the least and greatest distance of its entries to every split point.
        self.low, self.high = np.zeros((2, len(splits), len(splits)))
        for i in range(len(splits)):
            branch = rest[nearest == i]
            if not len(branch):
                self.children.append(None)
                continue
            self.low[i], self.high[i] = distances[branch].min(axis=0), distances[branch].max(axis=0)
            self.children.append(Gnat(self.entries[branch], self.numbers[branch], self.arity))

    def _spread(self, count: int) -> list[int]:
        """Entries far from each other, beginning with the first."""
        chosen, gap = [0], squared(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < count:
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared(self.entries, self.entries[chosen[-1:]])[:, 0])
        return chosen

    def nearest(self, points: np.ndarray, rows: np.ndarray, distance: np.ndarray, number: np.ndarray) -> None:
        """Improves ``distance`` and ``number``, the best so far, for the given rows of ``points``."""
        exact = squared(points[rows], self.splits)
        for i, own in enumerate(self.split_numbers):
            better = (exact[:, i] < distance[rows]) | ((exact[:, i] == distance[rows]) & (own < number[rows]))
            distance[rows[better]], number[rows[better]] = exact[better, i], own
        rooted = np.sqrt(exact.astype(float))
        margin = _MARGIN * (1 + rooted + self.high.max())
        for i, child in enumerate(self.children):
            if child is None:
                continue
            best = np.sqrt(distance[rows].astype(float))[:, None]
            beyond = (rooted - best > self.high[i] + margin) | (rooted + best < self.low[i] - margin)
            inside = ~beyond.any(axis=1)
            if inside.any():
                child.nearest(points, rows[inside], distance, number)


def assign(points: np.ndarray, tree: Gnat) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry's number and the exact squared distance."""
    distance = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), np.iinfo(np.int64).max)
    tree.nearest(points, np.arange(len(points)), distance, number)
    return number, distance


def _parts(vectors: pa.ListArray, books: np.ndarray) -> np.ndarray:
    """``(row, part, component)`` of a column of vectors."""
    n_parts, _, width = books.shape
    return as_matrix(vectors, n_parts * width).reshape(-1, n_parts, width)


def _totals(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and counts of the parts nearest to each entry, one row for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = books.shape
        trees = [Gnat(book, np.arange(n_entries)) for book in books]
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            points = _parts(batch.column(0), books)
            for part, tree in enumerate(trees):
                number, _ = assign(points[:, part], tree)
                np.add.at(sums[part, :, :width], number, points[:, part])
                sums[part, :, width] += np.bincount(number, minlength=n_entries)
        columns = [pa.array(np.arange(sums.size)), pa.array(sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["place", "total"])

    return run


def _codes(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book, np.arange(books.shape[1])) for book in books]
        for batch in batches:
            points = _parts(batch["v"], books)
            found = [assign(points[:, part], tree) for part, tree in enumerate(trees)]
            numbers = np.stack([number for number, _ in found], 1)
            error = np.sum([distance for _, distance in found], axis=0)
            digits = 2 if books.shape[1] <= 256 else 4
            codes = ["".join(f"{n:0{digits}x}" for n in row) for row in numbers.tolist()]
            columns = [pa.array(codes, pa.string()), pa.array(error, pa.int64())]
            others = [name for name in batch.schema.names if name != "v"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *columns], [*others, "code", "error"])

    return run


def fit(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks ``(part, entry, component)`` for ``(vec_id, v)``, vectors of one length.

    They start as the vectors with the smallest ids.  Each round moves an entry to the
    mean of its parts, rounded down; an entry without parts stays.
    """
    first = vectors.orderBy("vec_id", "v").limit(n_entries).toArrow()["v"].combine_chunks()
    width = len(first[0]) // n_parts
    books = as_matrix(first, n_parts * width).reshape(-1, n_parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        totals = vectors.select("v").mapInArrow(_totals(books), "place long, total long")
        sums = np.zeros(books.size // width * (width + 1), np.int64)
        for place, total in totals.groupBy("place").agg(F.sum("total")).collect():
            sums[place] = total
        sums = sums.reshape(*books.shape[:2], width + 1)
        used = sums[..., width] > 0
        books[used] = sums[used, :width] // sums[used, width:]
    return books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def usable_vectors(table: DataFrame, n_parts: int = 8, scale: int = 4096) -> DataFrame:
    """``(vec_id, label, v)`` of the rows that take part, with ``v = floor(scale * x)``.

    Left out are rows without an id and vectors that are null, hold null, NaN or
    infinite components or components beyond ``MAX_COMPONENT``, or differ in length
    from the vector with the smallest id.  What is past ``n_parts`` equal parts of a
    vector is left out as well.
    """
    x = F.transform("embedding", lambda e: F.floor(e.cast("double") * scale))
    usable = F.forall("embedding", lambda e: F.coalesce(~F.isnan(e) & (F.abs(e.cast("double") * scale) < MAX_COMPONENT), F.lit(False)))
    kept = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") >= n_parts)).where(usable)
    rows = stored(kept.select(F.col("vec_id").cast("long").alias("vec_id"), "label", x.alias("v")), "code-vectors")
    length = rows.agg(F.min_by(F.size("v"), F.struct("vec_id", "v"))).scalar()
    return rows.where(F.size("v") == length)


def compress(table: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of every usable row of ``(vec_id, embedding, label)``, and the codebooks.

    ``code`` holds two hex digits for each part (four above 256 entries), ``error`` is
    the squared distance between the vector and what its code stands for.  Rows that
    repeat an id have codes of their own.  Without usable rows there are no codes.
    """
    ship_package(table.sparkSession)
    vectors = usable_vectors(table, n_parts)
    if vectors.isEmpty():
        books = np.zeros((n_parts, 0, 0), np.int64)
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    books = fit(vectors, n_parts, n_entries, rounds)
    label = f"label {vectors.schema['label'].dataType.simpleString()}"
    coded = vectors.select("vec_id", "label", "v").mapInArrow(_codes(books), f"vec_id long, {label}, code string, error long")
    return stored(coded, "vector-codes"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all rows with the same label; rows without a label count as one."""
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
