import random

from fleetlens.llm import contamination
from pyspark.sql import functions as F


def prose(draw: random.Random, n: int) -> str:
    """Made-up words."""
    return " ".join("".join(draw.choice(["the", "an", "er", "ti", "on", "re"]) for _ in range(draw.randrange(1, 5))) for _ in range(n))


def edited(draw: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def distance(a: bytes, b: bytes) -> int:
    """Fewest edits from ``a`` to any stretch of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return min(row)


def test_alignment_matches_the_plain_recurrence():
    draw = random.Random(8)
    for _ in range(200):
        a, b = (bytes(draw.choice(b"ab") for _ in range(draw.randrange(1, n))) for n in (9, 20))
        assert contamination.edits(a, b, 3) == min(4, distance(a, b))


def test_no_passage_within_the_budget_is_missed():
    draw = random.Random(9)
    items = [(i, prose(draw, 12 + 6 * i)) for i in range(4)]
    index = contamination.PassageIndex(items)
    texts = [prose(draw, 40) for _ in range(14)]
    for i in range(12):
        item = items[i % 4][1]
        texts[i] = texts[i][:100] + edited(draw, item, i // 2) + texts[i][100:]
    found = index.search([t.encode() for t in texts])
    for text, leaks in zip(texts, found):
        expected = {}
        for item, passage, budget in zip(index.items, index.passages, index.budget.tolist()):
            n = distance(passage, text.encode())
            if n <= budget:
                count, least = expected.get(item, (0, budget))
                expected[item] = count + 1, min(least, n)
        assert leaks == expected


def test_every_stretch_of_a_passage_length_is_found():
    draw = random.Random(11)
    item, other = prose(draw, 120), prose(draw, 60)
    index = contamination.PassageIndex([(1, item), (2, "so it is"), (3, other), (4, " ")])
    starts = range(0, len(item) - 100, 7)
    quotes = [item[s : s + 100] for s in starts]
    texts = [f"{'#' * (i % 9)}{edited(draw, q, i % 5)}## {'#' * 30}" for i, q in enumerate(quotes)]
    found = index.search([t.encode() for t in [*texts, "well, so it is.", item[120:200]]])
    assert [set(leaks) for leaks in found] == [{1}] * len(texts) + [{2}, set()]
    assert all(leaks[1][1] <= 5 for leaks in found[:-2])


def test_documents_and_odd_rows(spark):
    draw = random.Random(10)
    item = prose(draw, 40)
    docs = [(1, f"before {item.upper()} after"), (2, prose(draw, 400)), (3, None), (4, ""), (5, item[: len(item) // 2 + 60]), (6, "x" * 300_000 + item), (6, "twice"), (None, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, ""), (10, "short")], "item_id long, text string")
    kept = contamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == [(2, docs.collect()[1]["text"]), (6, "twice")]
    assert contamination.without_leaks(docs, benchmark.limit(0)).count() == 8
    assert contamination.without_leaks(docs.limit(0), benchmark).count() == 0
    found = docs.select("doc_id", F.explode(contamination.leaks(spark, benchmark, F.col("text"), block_bytes=10)).alias("leak"))
    assert {(r[0], r[1]["item_id"], r[1]["edits"]) for r in found.collect()} == {(d, 7, 0) for d in (1, 5, 6, None)}


def test_a_task_holds_one_part_of_a_large_benchmark(spark, monkeypatch):
    draw = random.Random(12)
    items = [(i, prose(draw, 30)) for i in range(6)]
    docs = spark.createDataFrame([(i, f"{text} and more") for i, text in items] + [(9, prose(draw, 50))], "doc_id long, text string")
    benchmark, sent = spark.createDataFrame(items, "item_id long, text string"), []
    send = contamination.leaks
    monkeypatch.setattr(contamination, "leaks", lambda spark, part, *a, **b: sent.append(part.count()) or send(spark, part, *a, **b))
    found = contamination.leaked_items(docs, benchmark, part_bytes=300)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(6)}
    assert sum(sent) == 6 and max(sent) < 6
    assert [r["doc_id"] for r in contamination.without_leaks(docs, benchmark, part_bytes=300).collect()] == [9]
