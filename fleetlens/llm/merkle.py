"""A content-addressed Merkle manifest of a dataset, with a proof for every row.

Rows are leaves, in order within their group; every three neighbours hash to their
parent until one node is left, and the groups' last nodes form a tree of their own.
What is stored are records from a digest to the digests below it, six levels deep,
so that a tree over billions of leaves is a handful of record layers, and no record
holds more than 729 leaves, however large a group is.

Proofs come from a descent: it starts at the root's digest, looks its record up, and
follows the digits of each leaf's rank in base 3.  At every step it keeps the
children that it doesn't follow.  Leaves under one record share the way down to it.
Turned round, the pieces of the path lead from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import stored

FANOUT = 3
_LEVELS = 6  # tree levels in one record
_WIDTH = FANOUT**_LEVELS
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as text that can't run into the next one: its length in UTF-8 bytes, a colon and itself; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their rank ``at`` in their ``tree`` (from 0) and the tree's size ``n``.

    Ranges of (tree, order) are sorted side by side, so a tree with most of the rows
    is spread like any other; only row counts per range and tree are summed up.
    """
    by = ["tree", *order]
    dealt = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    dealt = stored(dealt, "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    runs = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    runs = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    met = dealt.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    return met.select(*nodes.columns, (F.col("at") + F.col("shift")).alias("at"), "n")


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, F.lit(FANOUT)), ""), 256))


def _levels(bottom: Column, n: Column) -> Column:
    """A record's levels from the bottom up: all of them, or up to the tree's last node."""

    def add(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((n <= _WIDTH) & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(_parents(top))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_LEVELS)), F.array(bottom), add)


@dataclass
class Forest:
    """One tree for each value of ``tree``: its record layers, from the leaves up, and its last node.

    A record is ``(digest, tree, at, levels, members)``; ``members`` are the rows
    behind the leaves and only there in the lowest layer.
    """

    layers: list[DataFrame]
    tops: DataFrame


def build(nodes: DataFrame, order: list[str]) -> Forest:
    """The trees over ``nodes``: ``(tree, digest, ...)``, in the given order."""
    ranked = _ranked(nodes, order)
    largest = ranked.agg(F.max("n")).first()[0] or 0
    passengers = F.struct(*[c for c in nodes.columns if c not in ("tree", "digest")])
    level = ranked.select("tree", "n", "at", "digest", passengers.alias("member"))
    layers, tops = [], None
    while True:
        columns = ["at", "digest", "member"] if not layers else ["at", "digest"]
        page = F.floor(F.col("at") / _WIDTH).cast("long").alias("page")
        packed = level.groupBy("tree", "n", page).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows"))
        packed = packed.withColumn("levels", _levels(F.transform("rows", lambda r: r["digest"]), F.col("n")))
        members = F.transform("rows", lambda r: r["member"]) if not layers else F.lit(None).alias("members")
        record = packed.select(
            F.element_at("levels", -1)[0].alias("digest"), "tree", F.col("page").alias("at"), "n", "levels", members.alias("members")
        )
        record = stored(record, "manifest-records")
        layers.append(record)
        done = record.where(F.col("n") <= _WIDTH).select("tree", "digest", F.lit(len(layers) - 1).alias("layer"))
        tops = done if tops is None else tops.unionByName(done)
        if largest <= _WIDTH:
            return Forest(layers, tops)
        largest = -(-largest // _WIDTH)
        level = record.where(F.col("n") > _WIDTH).select("tree", F.ceil(F.col("n") / _WIDTH).cast("long").alias("n"), "at", "digest")


def _steps(levels: Column, at: Column) -> Column:
    """From a record's top down to its leaf ``at``: what lies before and after the followed child at every step."""

    def step(level: Column) -> Column:
        # The leaf's ancestor on this level, and its digit there.
        own = F.floor(at / F.element_at(F.array(*[F.lit(FANOUT**i) for i in range(_LEVELS)]), level)).cast("int")
        digit = own % FANOUT
        nodes = F.element_at(levels, level)
        before = F.array_join(F.slice(nodes, own - digit + 1, digit), "")
        after = F.array_join(F.slice(nodes, own + 2, F.lit(FANOUT - 1) - digit), "")
        return F.struct(before.alias("before"), after.alias("after"))

    height = F.size(levels) - 1
    downwards = F.when(height > 0, F.sequence(height, F.lit(1), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    return F.transform(downwards, step)


def descend(forest: Forest, starts: DataFrame) -> DataFrame:
    """Every leaf's passengers with ``path``, from the top down, and the columns that ``starts`` carries.

    ``starts`` holds ``(tree, digest, layer, path, ...)``, one row for each tree's last node.
    """
    carried = [c for c in starts.columns if c not in ("tree", "digest", "layer", "path")]
    here = None
    for layer in range(len(forest.layers) - 1, -1, -1):
        fresh = starts.where(F.col("layer") == layer).select("tree", "digest", F.lit(0).cast("long").alias("at"), "path", *carried)
        here = fresh if here is None else here.unionByName(fresh)
        asked = here.select(*[F.col(c).alias(f"_{c}") for c in here.columns])
        record = forest.layers[layer]
        same = (record["digest"] == asked["_digest"]) & record["tree"].eqNullSafe(asked["_tree"]) & (record["at"] == asked["_at"])
        opened = record.join(asked, same)
        below = F.element_at("levels", 1)
        children = F.transform(
            below,
            lambda child, i: F.struct(child.alias("digest"), i.alias("i"), F.concat("_path", _steps(F.col("levels"), i)).alias("path")),
        )
        if not layer:
            children = F.arrays_zip(children.alias("child"), F.col("members").alias("member"))
            found = opened.select(F.explode(children).alias("leaf"), *[F.col(f"_{c}").alias(c) for c in carried])
            return found.select("leaf.member.*", F.col("leaf.child.digest").alias("digest"), F.col("leaf.child.path").alias("path"), *carried)
        opened = opened.select("tree", "at", F.explode(children).alias("child"), *[F.col(f"_{c}").alias(c) for c in carried])
        here = opened.select("tree", "child.digest", (F.col("at") * _WIDTH + F.col("child.i")).alias("at"), "child.path", *carried)


def prove(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings of each leaf on its way up to the root.

    ``leaves`` holds ``digest``, the column ``group`` and those in ``order``.  Groups
    follow each other by their value, null first.  Each step of ``path`` holds the
    joined digests before and after the own node; see ``folded`` and ``siblings``.
    Rows that are equal in ``order`` go by their digests.  An empty table has no rows.
    """
    named = {c: f"c{i}" for i, c in enumerate(c for c in leaves.columns if c not in ("digest", group))}
    nodes = leaves.select(F.col(group).alias("tree"), "digest", *[F.col(c).alias(n) for c, n in named.items()])
    groups = build(nodes, [*[named[c] for c in order], "digest"])
    upper = build(groups.tops.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("own"), "layer"), ["own"])
    starts = upper.tops.select("tree", "digest", "layer", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    subroots = descend(upper, starts).withColumnRenamed("own", "tree").withColumn("subroot", F.col("digest"))
    found = descend(groups, subroots.withColumn("group", F.col("tree")))
    columns = [F.col("group").alias(c) if c == group else F.col("digest") if c == "digest" else F.col(named[c]).alias(c) for c in leaves.columns]
    return found.select(*columns, "subroot", "root", F.reverse("path").alias("path"))


def siblings(path: Column) -> Column:
    """All digests of a proof, one after the other, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))
