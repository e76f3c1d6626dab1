"""SimHash near duplicates against brute force, on made-up texts and fingerprints."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import simhash
from fleetlens.llm.jaccard import smallest_reachable
from tests.llm import brute


def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 9))) for _ in range(400)]
    docs: dict[int, str | None] = {i: " ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40, 300]))) for i in range(150)}
    for i in range(150, 220):
        own = docs[draw.randrange(150)].split(" ")
        own[draw.randrange(len(own))] = draw.choice(words)
        docs[i] = "\n".join(own)
    return docs | {300: None, 301: "", 302: "\t \n", 303: docs[4].upper(), 304: "a b " * 70_000}


def test_near_duplicates_match_brute_force(spark):
    docs = texts()
    table = spark.createDataFrame([(str(i), i, t) for i, t in docs.items()], "fingerprint string, doc_id long, text string")
    found = simhash.near_duplicates(table).select("doc_id", simhash.as_hex(F.col("fingerprint")), "component_id").collect()
    prints = {i: brute.fingerprint(t) for i, t in docs.items()}
    linked = brute.near_prints(prints)
    assert {r[0]: (r[1], r[2]) for r in found} == {i: (f"{p:016x}", linked[i]) for i, p in prints.items()}


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(f"word{i}" for i in range(300))
    monkeypatch.setattr(simhash, "_PIECE", 7)
    assert simhash.fingerprint(text.encode()) == brute.fingerprint(text)


@pytest.mark.parametrize("large", [4096, 60])
def test_crowded_groups_lose_no_link(spark, monkeypatch, large):
    """Fingerprints that differ from one another in a dozen places only, and a chain of single flips."""
    monkeypatch.setattr(simhash, "_LARGE_GROUP", large)
    draw = random.Random(5)
    center, open_bits = draw.getrandbits(64), draw.sample(range(64), 20)
    prints = {center ^ sum(1 << b for b in draw.sample(open_bits, draw.randrange(9))) for _ in range(700)}
    prints |= {draw.getrandbits(64) for _ in range(200)}
    chain = draw.getrandbits(64)
    for bit in range(0, 60, 3):
        chain ^= 7 << bit
        prints.add(chain)
    signed = [p - (p >> 63 << 64) for p in prints]
    roots = {r.node: r.root for r in smallest_reachable(simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))).collect()}
    expected = brute.near_prints({p: p % (1 << 64) for p in signed})
    assert {p: roots.get(p, p) for p in signed} == expected


def test_rows_without_ids_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(1, "one two three four"), (1, "something else altogether"), (None, "one two three four"), (None, "nobody else has this")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
