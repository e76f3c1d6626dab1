"""Links between documents whose word shingles overlap, by parity sketches.

A document's shingle hashes are dealt into blocks, as many as shingles can differ
between linked documents of its size, and one more.  The XOR of a block's hashes
is its parity: one differing shingle changes one block, so linked documents agree
on a block at least, and meet there.  The first 64 blocks are used: linked documents
agree on each with a chance of over a third, so they miss all 64 less than once in
10^11 pairs, about as rarely as hashes collide.  What meets is first held against a
1,024-bit parity sketch, whose Hamming distance never exceeds the number of
differing shingles, and then counted shingle by shingle.  Copies with equal
shingles are one node throughout, and in a group that shares a block every node
meets the first one and its neighbour only, so no group turns into all its pairs.

These meetings join most of a group cheaply.  Where a group still falls into several
components, the sketches of all its nodes are compared, and those that may link
across components are counted against each other, so no link is left out.  Such a
group returns only which components join, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import SpanHashes, attached, blocks, mix, ship_package, stored

PERCENT = 75  # of the union that two linked documents share at least
_SKETCH_BITS = 1024
_SMALL = 128  # sets below this are matched by single shingles, as blocks could be empty
_MAX_BLOCKS = 64  # that are used of a set, see above
_PART = 2048  # nodes of a group that are compared with as many others at a time
_PART_SHINGLES = 1 << 20  # the same for their shingles
_NODES = "doc_id long, digest long, n_shingles long, node long, sketch array<long>, marks array<long>"
_SINGLE = np.uint64(1)
_PLACE = ("mark", "low", "high")  # a part of a group, or two, that meets in one task


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte, A-Z like a-z, and which bytes are white space."""
    codes = np.arange(256)
    codes[65:91] += 32
    return mix(codes.astype(np.uint64) + np.uint64(1)), np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


_CODES, _WHITE = _byte_tables()


def shingle_hashes(texts: list[bytes], words: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles; fewer words make one."""
    for first, last in blocks(texts):
        data = np.frombuffer(b"\n".join(texts[first:last]) + b"\n", np.uint8)
        white = _WHITE[data]
        edges = np.flatnonzero(np.diff(white, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = SpanHashes(_CODES[data])(starts, ends)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts[first:last]]))
        for a, b in zip(bounds, bounds[1:]):
            own, joined = hashes[a:b], np.zeros(max(0, b - a - words + 1) or int(b > a), np.uint64)
            for k in range(min(words, b - a)):
                joined = mix(joined + own[k : k + len(joined)] + np.uint64(k + 1))
            yield np.unique(joined)


def marks(shingles: np.ndarray) -> np.ndarray:
    """Numbers of which linked documents have one in common."""
    n, out = len(shingles), []
    if n < _SMALL * 100 // PERCENT + 1:
        # Linked sets of single shingles share one of the smallest hashes.
        out.append(mix(shingles[: n - -(-n * PERCENT // 100) + 1] ^ _SINGLE) if n else shingles)
    if n >= _SMALL:
        band = int(n).bit_length()
        for size in (band, band + 1) if n * 100 >= PERCENT << band else (band,):
            n_blocks = 2 * (100 - PERCENT) * (1 << size) // (100 + PERCENT) + 1
            used = min(n_blocks, _MAX_BLOCKS)
            block = ((shingles >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
            inside = int(np.searchsorted(block, used))
            filled, starts = np.unique(block[:inside], return_index=True)
            if inside:
                parity = np.bitwise_xor.reduceat(mix(shingles[:inside]), starts)
                out.append(mix(parity ^ mix(filled + np.uint64(size << 32))))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit for each of ``_SKETCH_BITS`` classes of shingles."""
    odd = np.bincount((shingles % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows) if rows else [], kind))


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; of equal sets in a task only the first has marks, so copies don't crowd a group."""
    seen = set()
    for batch in batches:
        sets = list(shingle_hashes([(t or "").encode() for t in batch["text"].to_pylist()]))
        nodes = [_node(s) if len(s) else None for s in sets]
        marked = []
        for doc_id, node, shingles in zip(batch["doc_id"], nodes, sets):
            new = doc_id.is_valid and node not in seen
            marked.append(marks(shingles if new else shingles[:0]))
            if new:
                seen.add(node)
        columns = [
            batch["doc_id"],
            batch["digest"],
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(nodes, pa.int64()),
            _lists([sketch(s) for s in sets], pa.int64()),
            _lists([m.view(np.int64) for m in marked], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_shingles", "node", "sketch", "marks"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted by mark, equal nodes side by side: each node but a group's first, with that first one and the one before."""
    held = None  # first and last row of the group that the batch before ended in
    for batch in batches:
        rows = np.stack([np.asarray(c) for c in batch.columns], 1)
        if not len(rows):
            continue
        if held is not None:
            rows = np.concatenate((held, rows))
        new = np.concatenate(([True], rows[1:, 0] != rows[:-1, 0]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        met = np.flatnonzero(~new[1:] & (rows[1:, 1] != rows[:-1, 1])) + 1
        if held is not None:
            met = met[met > 1]
        held = rows[[first[-1], -1]]
        columns = [rows[met, 0], rows[first[met], 1], rows[met - 1, 1], rows[met, 1]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["mark", "first", "before", "node"])


def _promising(node: np.ndarray, root: np.ndarray, n: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which nodes sizes and sketches allow to link with a node of another root."""
    found = np.zeros(len(node), bool)
    for first in range(0, len(node), 256):
        own = slice(first, first + 256)
        total = n[own, None] + n
        most = total * (100 - PERCENT) // (100 + PERCENT)
        near = (root[own, None] != root) & (np.abs(n[own, None] - n) <= most)
        # A quarter of the bits rules out most pairs.
        differing = np.zeros(total.shape, np.uint16)
        for word in sketches.T[:4]:
            differing += np.bitwise_count(word[own, None] ^ word)
        i, j = np.nonzero(near & (differing <= most))
        for start in range(0, len(i), 1 << 16):
            a, b = i[start : start + (1 << 16)], j[start : start + (1 << 16)]
            bits = np.bitwise_count(sketches[first + a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
            near_by = bits <= most[a, b]
            found[first + a[near_by]] = found[b[near_by]] = True
    return found


def _joining(root: np.ndarray, shingles: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of roots whose nodes link: one for each root that others lead to."""
    sizes = np.array([len(s) for s in shingles])
    starts = np.cumsum(sizes) - sizes
    terms = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    own, left, links = np.zeros(terms.max() + 1, np.int64), np.ones(len(root), bool), []
    while left.any():
        # Nodes of one root are joined already, so they are reached together.
        values, counts = np.unique(root[left], return_counts=True)
        reached = np.flatnonzero(left & (root == values[counts.argmax()])).tolist()
        left[reached] = False
        while reached and left.any():
            i = reached.pop()
            own[terms[starts[i] : starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(own[terms], starts)
            own[terms[starts[i] : starts[i] + sizes[i]]] = 0
            linked = np.flatnonzero(left & (common * 100 >= (sizes + sizes[i] - common) * PERCENT))
            for other in np.unique(root[linked]):
                links.append((int(root[i]), int(other)))
                joined = np.flatnonzero(left & (root == other))
                left[joined] = False
                reached += joined.tolist()
    return links


def _groups(batches: Iterator[pa.RecordBatch], place: tuple[str, ...]) -> Iterator[pa.Table]:
    """The runs of rows that are equal in the columns ``place``."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None or batch.num_rows:
            keys = None if batch is None else np.stack([np.asarray(batch[c]) for c in place], 1)
            if held and (batch is None or (keys[0] != last).any()):
                yield pa.Table.from_batches(held)
                held = []
            if batch is not None:
                bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
                for start, end in zip(bounds, bounds[1:]):
                    if start:
                        yield pa.Table.from_batches(held)
                        held = []
                    held.append(batch.slice(start, end - start))
                last = keys[-1]


def _promising_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``_promising`` finds in each group, with a number for the whole: copies that share many marks are found as often."""
    for group in _groups(batches, _PLACE):
        node, root, n = (np.asarray(group[c]) for c in ("node", "root", "n"))
        sketches = np.asarray(group["sketch"].combine_chunks().flatten()).view(np.uint64).reshape(len(node), -1)
        found = _promising(node, root, n, sketches)
        same = mix(node[found].view(np.uint64)).sum(keepdims=True).view(np.int64).repeat(found.sum())
        yield pa.RecordBatch.from_arrays([pa.array(same), pa.array(node[found]), pa.array(root[found])], ["same", "node", "root"])


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ("same",)):
        sets = group["shingles"].combine_chunks()
        values, bounds = np.asarray(sets.flatten()), np.cumsum([0, *np.asarray(sets.value_lengths())])
        shingles = [values[a:b] for a, b in zip(bounds, bounds[1:])]
        links = _joining(np.asarray(group["root"]), shingles)
        a, b = zip(*links) if links else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_hashes([(t or "").encode() for t in batch["text"].to_pylist()]))
        hashes = _lists([s.view(np.int64) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), hashes], ["node", "shingles"])


def _met(marks: DataFrame) -> DataFrame:
    """What ``_meetings`` finds in ``(mark, node)``."""
    dealt = marks.repartition("mark").sortWithinPartitions("mark", "node")
    return stored(dealt.mapInArrow(_meetings, "mark long, first long, before long, node long"), "shingle-meetings")


def _pairs(met: DataFrame) -> DataFrame:
    other = F.explode(F.array_distinct(F.array("first", "before"))).alias("other")
    return met.select("node", other).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))


def _members(met: DataFrame) -> DataFrame:
    """``(mark, node)`` of the groups in ``met``."""
    # A group's first node is named by all its rows; the row of the second one brings it along.
    both = F.when(F.col("before") == F.col("first"), F.array("first", "node")).otherwise(F.array("node"))
    return met.select("mark", F.explode(both).alias("node"))


def _apart(members: DataFrame, about: DataFrame, roots: DataFrame, across: bool) -> DataFrame:
    """``(mark, low, high, node, root)`` of the groups whose nodes have several roots, in parts.

    Without ``across`` the nodes of each part meet among themselves, with it every two
    parts of a group meet, so a large group is spread over many tasks.
    """
    rooted = members.join(roots, "node", "left").join(about.select("node", "n"), "node")
    rooted = stored(rooted.select("mark", "node", F.coalesce("root", "node").alias("root"), "n"), "group-members")
    same = F.bit_xor(F.xxhash64("node")).alias("same")
    parts = F.ceil(F.greatest(F.count("*") / _PART, F.sum("n") / _PART_SHINGLES)).cast("long").alias("n_parts")
    groups = rooted.groupBy("mark").agg(F.count("*").alias("size"), F.min("root").alias("least"), F.max("root").alias("most"), same, parts)
    # In groups of up to three all have met; of groups with the same members one will do.
    groups = groups.where("size > 3 and least < most").groupBy("size", "same").agg(F.min_by(F.struct("mark", "n_parts"), "mark").alias("group"))
    groups = stored(groups.select("group.*").where(F.lit(not across) | (F.col("n_parts") > 1)), "groups-apart")
    dealt = attached(rooted.select("mark", "node", "root"), groups, "mark")
    part = F.pmod(F.xxhash64("mark", "node"), "n_parts")
    if not across:
        return dealt.select("mark", part.alias("low"), part.alias("high"), "node", "root")
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
    return dealt.select("mark", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "root")


def _roots(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, root)`` of every node with a link.

    After the meetings, nodes that share a group but no root are compared: first in
    parts of their group, which settles most groups, then in what is left part by part.
    """
    about = _about(nodes)
    met = _met(nodes.select(F.explode("marks").alias("mark"), "node"))
    near = _near(about, _pairs(met).distinct())
    sets = _shingle_sets(docs, _doc_ids(near).hint("merge"))
    roots = smallest_reachable(stored(_links(near, sets), "links"))

    members = _members(met)
    for across in (False, True):
        apart = stored(_apart(members, about, roots, across), "nodes-apart")
        if apart.isEmpty():
            break
        held = apart.join(about.select("node", F.col("n").cast("long").alias("n"), "sketch"), "node")
        held = held.repartition(*_PLACE).sortWithinPartitions(*_PLACE)
        promising = held.mapInArrow(_promising_nodes, "same long, node long, root long").dropDuplicates(["same", "node"])
        promising = stored(promising, "promising-nodes")
        wanted = promising.select("node").distinct()
        unread = about.join(wanted, "node", "left_semi").join(sets, "node", "left_anti").select("doc_id")
        sets = sets.unionByName(_shingle_sets(docs, stored(unread, "unread")))
        full = promising.join(sets.join(wanted, "node", "left_semi"), "node").repartition("same").sortWithinPartitions("same")
        roots = _joined(roots, stored(full.mapInArrow(_joining_links, "a long, b long"), "links"))
    return roots


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root)`` after further ``links``, which lead from root to root, so settled links aren't followed again."""
    if links.isEmpty():
        return roots
    tops = smallest_reachable(links)
    moved = roots.join(tops.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    # A node that had no link yet is its own root.
    return stored(moved.unionByName(tops.join(roots, "node", "left_anti")), "roots")


def _about(nodes: DataFrame) -> DataFrame:
    """One row per node: its size, one document that has it, and its sketch."""
    about = nodes.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    return stored(about, "shingle-nodes")


def _near(about: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the node pairs ``(a, b)`` that may link by their sizes and sketches."""

    def side(name: str) -> DataFrame:
        return about.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "doc_id", "sketch")))

    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    near = near.where(differing * (100 + PERCENT) <= (F.col("n_a") + F.col("n_b")) * (100 - PERCENT))
    near = near.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
    return stored(near.select("a", "b", "n_a", "n_b", "doc_id_a", "doc_id_b"), "near-pairs")


def _doc_ids(near: DataFrame) -> DataFrame:
    """A document for each node in ``near``."""
    return near.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id")).distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the documents whose ``doc_id`` is in ``wanted``."""
    sets = docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"])
    return stored(sets, "shingle-sets")


def _links(near: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs in ``near`` that link, counted shingle by shingle."""
    both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * PERCENT).select("a", "b")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the smallest node that they connect it with.

    Each round takes the smallest root among a node's neighbours and then that
    root's own root, so distances shrink by half or more.
    """
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = links.join(roots.toDF("b", "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.toDF("root", "top")
        jumped = closer.join(above, "root").select("node", "old", F.least("root", "top").alias("root"))
        jumped = stored(jumped, "roots")
        roots = jumped.select("node", "root")
        if jumped.where("old <> root").isEmpty():
            return roots


def _grouped(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, n_shingles, root, component_id)`` for every row; rows with one ``root`` are near copies."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))
    nodes = stored(docs.mapInArrow(_nodes, _NODES), "shingle-marks")
    roots = _roots(docs, nodes.where("doc_id is not null"))
    placed = nodes.select("doc_id", "digest", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed, "shingle-roots")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    rootless = placed.where("root is null").withColumn("component_id", F.lit(None).cast("long"))
    found = attached(placed.where("root is not null"), stored(smallest, "components"), "root").unionByName(rootless)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "digest", "n_shingles", "root", component.alias("component_id"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when they share 75% or more of their distinct five-word
    shingles.  ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    without words have no shingles and link with nothing.  Rows that repeat a
    ``doc_id`` are judged by their own text; rows without an id take no part and
    have no component.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Of each group of near copies the row with the smallest ``doc_id``; rows without an id stay.

    Rows that share an id but are no near copies of each other stay too.
    """
    groups = _grouped(docs).where("doc_id = component_id").groupBy("doc_id", F.coalesce("root", "digest"))
    first = groups.agg(F.min("digest").alias("digest")).select(F.struct("doc_id", "digest").alias("place")).distinct()
    marked = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")).alias("place"), F.struct("*").alias("own"))
    kept = marked.join(first, "place", "left_semi").dropDuplicates(["place"])
    return kept.select("own.*").unionByName(docs.where("doc_id is null"))
