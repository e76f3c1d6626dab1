"""Passage removal and near-copy links against brute force, on made-up texts with copies."""

import random

import numpy as np
from fleetlens.llm import jaccard, suffixes
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from tests.llm import brute


def texts() -> dict[int, str | None]:
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 9))) for _ in range(300)]
    docs: dict[int, str | None] = {}
    for i in range(120):
        docs[i] = " ".join(draw.choice(words) for _ in range(draw.choice([3, 12, 60, 250])))
        if i % 3 == 2:
            own = docs[draw.randrange(i)].split(" ")
            for _ in range(draw.randrange(4)):
                own[draw.randrange(len(own))] = draw.choice(words)
            docs[i] = " ".join(own)
    return docs | {120: None, 121: "", 122: " \n\t", 123: "ab" * 400, 124: "x" + "ab" * 300, 125: docs[0].upper()}


def _removed(found: DataFrame) -> list[Row]:
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", size, F.size("removed"), F.sha2("kept", 256)).collect()


def test_both_match_brute_force(spark):
    docs = texts()
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in _removed(suffixes.repeated_passages(table))} == brute.repeats(docs)
    assert {r[0]: tuple(r[1:]) for r in jaccard.near_copies(table).collect()} == brute.components(docs)


def test_passages_that_share_beginnings_match_brute_force(spark, monkeypatch):
    """Made-up texts over two letters, whose passages agree for a while and part, with few anchors held at a time."""
    monkeypatch.setattr(suffixes, "_HELD_ANCHORS", 20)
    draw = random.Random(8)
    stems = ["".join(draw.choices("ab", k=70)) for _ in range(6)]
    docs = {i: "".join(draw.choice(stems)[: draw.randrange(30, 71)] for _ in range(draw.randrange(6))) for i in range(150)}
    assert {r[0]: tuple(r[1:]) for r in _removed(suffixes.repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string")))} == brute.repeats(docs)


def test_passages_of_rows_without_ids_and_of_empty_tables(spark):
    schema, text = "doc_id long, text string", "made-up words " * 10
    rows = [(None, text), (3, text), (3, text), (5, text), (5, None)]
    found = _removed(suffixes.repeated_passages(spark.createDataFrame(rows, schema)))
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == [("3", 140, 0), ("3", 140, 0), ("5", 0, 0), ("5", 140, 140), ("None", 140, 0)]
    assert suffixes.repeated_passages(spark.createDataFrame([], schema)).count() == 0


def test_many_edited_copies_meet_through_their_original(spark):
    """Made-up copies that are each near the original, but not near each other."""
    draw = random.Random(7)
    original = [f"w{draw.randrange(10**6)}" for _ in range(304)]
    docs = {5000: " ".join(original)}
    for i in range(1000):
        own = list(original)
        for at in draw.sample(range(304), 8):
            own[at] = f"w{draw.randrange(10**6)}"
        docs[i] = " ".join(own)
    sets = {d: brute.shingles(t) for d, t in docs.items()}
    linked = {d for d, s in sets.items() if 100 * len(s & sets[5000]) >= 75 * len(s | sets[5000])}
    assert len(linked) > 900
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.near_copies(table).collect()}
    assert {found[d] for d in linked} == {min(linked)}


def test_links_are_followed_once(spark, monkeypatch):
    """Made-up copies of one original, of which some meet it only after the first search for components."""
    draw, followed, search = random.Random(7), [], jaccard.smallest_reachable

    def noted(links: DataFrame) -> DataFrame:
        followed.append({(min(pair), max(pair)) for pair in links.collect()})
        return search(links)

    monkeypatch.setattr(jaccard, "smallest_reachable", noted)
    original = [f"w{i}" for i in range(304)]
    docs = [(0, " ".join(original))]
    for i in range(1, 400):
        edits = set(draw.sample(range(304), 8))
        docs.append((i, " ".join(f"x{i}-{at}" if at in edits else w for at, w in enumerate(original))))
    found = jaccard.near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute.components(dict(docs))
    assert len(followed) > 1 and sum(map(len, followed)) == len(set().union(*followed))


def test_rows_with_one_id_stay_unless_they_are_near_copies(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, b), (1, b.upper()), (2, a), (3, c), (3, c), (4, b), (5, ""), (5, None), (None, a)]
    kept = jaccard.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in kept)
    assert found == sorted([(0, a), (1, a), (1, b), (3, c), (5, ""), (5, "")])


def test_sets_at_the_threshold_share_many_marks():
    """Made-up sets that share just three quarters of their union, with the rest dealt between them in any way."""
    draw = np.random.default_rng(9)
    for size in np.geomspace(176, 40_000, 400).astype(int):
        union = draw.integers(0, 1 << 64, size, np.uint64)
        common, own = np.split(union, [-(-size * jaccard.PERCENT // 100)])
        for part in (0, len(own) // 3, len(own) // 2):
            a, b = (np.sort(np.concatenate((common, rest))) for rest in (own[:part], own[part:]))
            assert len(np.intersect1d(jaccard.marks(a), jaccard.marks(b))) >= 8
