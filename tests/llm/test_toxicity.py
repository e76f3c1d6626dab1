import random

from fleetlens.llm import toxicity

WORDS = ["river", "stone", "window", "table", "garden", "yellow", "number", "letter"]


def rows(draw: random.Random, n: int) -> tuple[list, list]:
    """Made-up documents: 'snarl' words make a text rude, and rude texts with 'growl' words are also threats."""
    docs, labels = [], []
    for i in range(n):
        rude, threat = draw.random() < 0.3, draw.random() < 0.5
        text = [draw.choice(WORDS) for _ in range(20)] + ["snarling"] * rude + ["growl"] * threat
        draw.shuffle(text)
        docs.append((i, " ".join(text)))
        labels.append((i, int(rude), int(rude and threat)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = rows(random.Random(2), 600)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    chain = toxicity.fit_chain(table, spark.createDataFrame(labels[:400], "doc_id long, rude int, threat int"), ["rude", "threat"])
    found = {r["doc_id"]: r for r in toxicity.toxic_documents(table, chain, "threat", 0.5).collect()}
    right = sum(found[i]["is_toxic"] == bool(threat) and (found[i]["p_rude"] > 0.5) == bool(rude) for i, rude, threat in labels[400:])
    assert right >= 190


def test_odd_rows_and_labels(spark):
    odd = [(1, None, 0.5), (2, "", 0.5), (None, "river", 0.5), (3, "stone " * 50_000, 0.5), (3, "twice", 0.5)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, p_toxic double")
    labels = "doc_id long, toxic int"
    for given, expected in (([], 0.0), ([(1, 1), (2, 1), (None, 0)], 1.0), ([(1, None)], 0.0)):
        chain = toxicity.fit_chain(docs, spark.createDataFrame(given, labels), ["toxic"])
        scored = chain.score(docs)
        assert scored.columns == ["doc_id", "text", "p_toxic"]
        assert [r["p_toxic"] for r in scored.collect()] == [expected] * 5
    chain = toxicity.fit_chain(docs, spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None)], labels), ["toxic"])
    assert chain.score(docs.limit(0)).count() == 0
    assert chain.score(docs).count() == 5
