import random

from tests.llm import brute
from fleetlens.llm import lines
from pyspark.sql import functions as F


def result(spark, docs, schema="doc_id long, text string"):
    kept = lines.without_repeated_lines(spark.createDataFrame(docs, schema))
    rows = kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_matches_brute_force_with_shared_and_odd_lines(spark):
    draw = random.Random(3)
    common = ["This line stands in very many documents", "\tÄ line with an accent, twenty or more ", "short", "x" * 20, "y" * 19]
    docs = {i: "\n".join(draw.choice(common) + draw.choice(["", " ", "!"]) for _ in range(draw.randrange(9))) for i in range(200)}
    docs |= {200: None, 201: "", 202: "\n\n", 203: common[0].upper() + "\r\n" + common[0], 204: "a long text without a line end " * 5000}
    assert result(spark, list(docs.items())) == brute.lines(docs)


def test_a_line_held_by_every_document_stays_in_the_last_one(spark):
    docs = {i: f"one line that every single document has\nown {i}" for i in range(3000)}
    got = result(spark, list(docs.items()))
    assert got == brute.lines(docs)
    assert sum(dropped for _, dropped, _ in got.values()) == 2999


def test_empty_table_and_missing_ids(spark):
    assert result(spark, []) == {}
    line = "a line that three documents hold"
    got = result(spark, [(None, line), (1, line), (2, line)])
    assert {d: r[1] for d, r in got.items()} == {None: 0, 1: 0, 2: 0}


def test_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7, "k")], "doc_id long, text string, n_lines int, key string")
    kept = lines.without_repeated_lines(docs.drop("n_lines"))
    assert kept.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert lines.without_repeated_lines(docs).columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
