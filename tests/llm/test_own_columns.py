"""Columns of the documents' own keep their values, whatever the operators call theirs."""

import pytest

from fleetlens.llm import contamination, lines, toxicity

NAMES = ["_kept", "_map_doc", "own", "kept", "_leaks", "_words", "_vector", "_features", "_probability", "row"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; half of them hold an insult, and all share a line."""
    shared = "a line that all of these documents share"
    rows = [(i, f"{'you awful fool' if i % 2 else 'a kind word'} number {i}\n{shared}", *range(len(NAMES))) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} int" for name in NAMES))


def _own(rows):
    return {tuple(r[name] for name in NAMES) for r in rows.collect()}


def test_own_columns_stay(spark, docs):
    own = {tuple(range(len(NAMES)))}
    kept = lines.without_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"] and _own(kept) == own
    assert kept.agg({"n_dropped": "sum"}).first()[0] == 39

    benchmark = spark.createDataFrame([(1, "you awful fool number 7\na line that all")], "item_id long, text string")
    clean = contamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and _own(clean) == own and clean.where("doc_id = 7").isEmpty()

    labels = docs.selectExpr("doc_id", "doc_id % 2 AS rude", "doc_id % 2 AS toxic")
    chain = toxicity.fit_chain(docs, labels, ("rude", "toxic"))
    judged = toxicity.toxic_documents(docs, chain, threshold=0.5)
    assert judged.columns == [*docs.columns, "p_rude", "p_toxic", "is_toxic"] and _own(judged) == own
    assert judged.where("is_toxic <> (doc_id % 2 = 1)").isEmpty()
