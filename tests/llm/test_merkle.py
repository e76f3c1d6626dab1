"""Merkle manifests against brute force, on made-up documents."""

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs, merkle
from tests.llm import brute


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 9, 28, 1, 4, 10], [730, 2200, 729, 5]])
def test_proofs_match_brute_force(spark, sizes):
    rows = [(i * 10_000 + k, None if i == 2 else f"é{i}", brute.digest(b"%d %d" % (i, k))) for i, n in enumerate(sizes) for k in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "doc_id long, source string, digest string")
    found = merkle.prove(leaves, "source", ["doc_id"]).withColumn("folded", merkle.folded(F.col("digest"), F.col("path")))
    got = found.select("doc_id", "digest", "subroot", "root", merkle.siblings(F.col("path")), "folded").collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == brute.proofs([(s, d, leaf) for d, s, leaf in rows])
    assert all(r.folded == r.root for r in got)


def test_an_altered_copy_leads_to_another_root(spark):
    rows = [(i, "s" if i % 3 else None, None, None, None if i == 7 else f"text {i}\n", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root int")
    copy = F.when(F.col("doc_id") % 4 == 0, F.rtrim(F.translate("text", "\n", ""))).otherwise(F.col("text"))
    found = jobs.verify_copies(docs.withColumn("copy", copy), "copy").collect()
    assert {r.doc_id: r.verified for r in found} == {i: i % 4 != 0 for i in range(40)}
    leaf = next(r.leaf for r in found if r.doc_id == 7)
    assert leaf == brute.digest(b"1:71:s---")
    assert len({r.root for r in found}) == 1


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, source string, digest string"
    assert merkle.prove(spark.createDataFrame([], schema), "source", ["doc_id"]).count() == 0
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, None, "z")]
    found = merkle.prove(spark.createDataFrame(rows, schema), "source", ["doc_id"])
    found = found.select("doc_id", merkle.folded(F.col("digest"), F.col("path")) == F.col("root")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, True), (1, True), (None, True), (None, True)]
