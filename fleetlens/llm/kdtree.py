"""Exact top-k inner-product search with a KD-tree per shard of vectors.

Each task cuts its rows into shards, builds a tree of tight bounding boxes over
each, and walks it best-first for every query: a box whose largest possible score
is below the query's k-th best so far is never opened.  That k-th score starts
from a few of the vectors and is carried from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ship_package

_FOUND = "query_id long, vec_id long, score long"
_FIRST_ROWS = 1024  # vectors that every query is held against before the search


def scaled_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, v)`` with ``v = floor(scale * x)``, for vectors whose components are all finite numbers."""
    x = F.transform("embedding", lambda e: e.cast("double"))
    usable = F.forall(x, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    kept = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda e: F.floor(e * scale)).alias("v"))


def as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Rows of a list column as one matrix; shorter vectors end in zeros, longer ones are cut at ``width``."""
    sizes = np.asarray(vectors.value_lengths())
    values = np.asarray(vectors.flatten())
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


class KdTree:
    """Boxes over integer vectors: median splits on the widest side down to ``leaf`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 64):
        order = np.arange(len(ids))
        self.span, self.child, low, high = [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            first, last, parent = todo.pop()
            node = len(self.span)
            box = vectors[order[first:last]]
            low.append(box.min(axis=0))
            high.append(box.max(axis=0))
            self.span.append((first, last))
            self.child.append([])
            if parent >= 0:
                self.child[parent].append(node)
            if last - first > leaf:
                side = np.argmax(high[-1] - low[-1])
                middle = (last - first) // 2
                order[first:last] = order[first:last][np.argpartition(box[:, side], middle)]
                todo += [(first, first + middle, node), (first + middle, last, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that any point of each box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: KdTree, query_ids: np.ndarray, queries: np.ndarray, k: int, best: list[list[tuple[int, int]]], floor: np.ndarray) -> None:
    """Adds the tree's rows to ``best``: per query a heap of the k best ``(score, -vec_id)``.

    ``floor`` holds scores that k rows are known to reach; boxes below are skipped.
    """
    bounds = tree.bounds(queries)
    for q, (own, query) in enumerate(zip(query_ids.tolist(), queries)):
        found, limit, bound = best[q], int(floor[q]), bounds[q].tolist()
        boxes = [(-bound[0], 0)]
        while boxes:
            most, node = heapq.heappop(boxes)
            if -most < (max(limit, found[0][0]) if len(found) == k else limit):
                break
            if tree.child[node]:
                for child in tree.child[node]:
                    heapq.heappush(boxes, (-bound[child], child))
                continue
            first, last = tree.span[node]
            scores = tree.vectors[first:last] @ query
            least = max(limit, found[0][0]) if len(found) == k else limit
            for i in np.flatnonzero(scores >= least).tolist():
                item = (int(scores[i]), -int(tree.ids[first + i]))
                if -item[1] == own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, item)
                elif item > found[0]:
                    heapq.heapreplace(found, item)


def reached(ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that k of the rows reach, or the least integer with fewer rows of other ids."""
    least = np.iinfo(np.int64).min
    floor = np.full(len(ids), least)
    for first in range(0, len(ids), 512):
        scores = queries[first : first + 512] @ rows.T
        scores[ids[first : first + 512, None] == row_ids[None, :]] = least
        if scores.shape[1] >= k:
            floor[first : first + 512] = np.partition(scores, -k, axis=1)[:, -k]
    return floor


def _search_shards(block, k: int, shard_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, floor = block.value
        best: list[list[tuple[int, int]]] = [[] for _ in ids]

        def visit(held: list[pa.RecordBatch]) -> None:
            shard = pa.Table.from_batches(held).combine_chunks()
            vectors = as_matrix(shard["v"].combine_chunks(), queries.shape[1])
            search(KdTree(np.asarray(shard["vec_id"]), vectors), ids, queries, k, best, floor)

        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, shard_rows):
                part = batch.slice(start, shard_rows)
                if rows + part.num_rows > shard_rows and held:
                    visit(held)
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if rows:
            visit(held)
        out = [(int(q), -v, s) for q, found in zip(ids, best) for s, v in found]
        columns = zip(*out) if out else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096, shard_rows: int = 16_384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both inputs are ``(vec_id, v)``.  A row never finds rows of its own id; equal
    scores go to the smaller id.  Repeated rows are rows of their own among the
    candidates; repeated queries count once.  Queries go out in blocks of about
    ``block_rows``, each broadcast and held against all vectors, so no step
    holds more than a block of queries and a shard of vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries = queries.dropDuplicates(["vec_id"])
    n_blocks = -(-queries.count() // block_rows)
    found = spark.createDataFrame([], _FOUND)
    some = vectors.limit(_FIRST_ROWS).toArrow().combine_chunks()
    for i in range(n_blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, rows = np.asarray(block["vec_id"]), as_matrix(block["v"].combine_chunks())
        floor = np.full(len(ids), np.iinfo(np.int64).min)
        if some.num_rows:
            floor = reached(ids, rows, np.asarray(some["vec_id"]), as_matrix(some["v"].combine_chunks(), rows.shape[1]), k)
        sent = spark.sparkContext.broadcast((ids, rows, floor))
        found = found.unionByName(vectors.mapInArrow(_search_shards(sent, k, shard_rows), _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
