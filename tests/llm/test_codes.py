"""Vector codes against brute force, on made-up vectors."""

import random

import numpy as np

from fleetlens.llm import codes
from tests.llm import brute

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def vectors(n: int) -> list[tuple]:
    draw = random.Random(n)
    rows = [(i, [draw.choice([0.0, draw.gauss(0, 1), draw.gauss(5, 0.01)]) for _ in range(16)], draw.choice([None, 1, 2])) for i in range(n)]
    nan, endless = float("nan"), float("inf")
    odd = [None, [None] * 16, [nan] * 16, [endless] + [0.0] * 15]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10 + i, rows[0][1], 2) for i in range(5)]


def test_codes_match_brute_force(spark):
    for n in (3, 400):
        rows = vectors(n)
        coded, books = codes.compress(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA))
        found = {r.vec_id: (r.code, r.error, r.label_error) for r in codes.with_label_errors(coded).collect()}
        assert (found, codes.books_digest(books)) == brute.codes(rows)


def test_the_tree_finds_the_first_of_the_nearest_entries():
    draw = np.random.default_rng(2)
    for spread, n in ((3, 16), (1000, 256), (codes.MAX_COMPONENT, 40)):
        entries = draw.integers(-spread, spread, (n, 4))
        entries[-1] = entries[0]
        points = np.concatenate((draw.integers(-spread, spread, (500, 4)), entries))
        number, distance = codes.assign(points, codes.Gnat(entries, np.arange(n)))
        exact = codes.squared(points, entries)
        assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_tables_without_usable_vectors_have_no_codes(spark):
    for rows in ([], [(1, None, 1, ""), (None, [1.0] * 16, 1, ""), (2, [], 1, ""), (3, [1e300] * 16, 1, "")]):
        coded, books = codes.compress(spark.createDataFrame(rows, SCHEMA))
        assert coded.count() == 0 and books.size == 0


def test_other_lengths_and_repeated_ids(spark):
    """The first vector's length counts; rows of one id each have a code."""
    rows = [(1, [1.0] * 16, 1, ""), (1, [2.0] * 16, 1, ""), (2, [1.0] * 24, 1, "")]
    coded, _ = codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "00" * 8, 0), (1, "01" * 8, 0)]
