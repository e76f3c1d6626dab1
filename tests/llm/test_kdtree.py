import random

import numpy as np
from tests.llm import brute
from fleetlens.llm import kdtree

SCHEMA = "vec_id long, embedding array<float>"


def result(spark, rows, **options):
    vectors = kdtree.scaled_vectors(spark.createDataFrame(rows, SCHEMA))
    found = kdtree.top_k(vectors, vectors.where("vec_id % 100 = 0"), **options).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_matches_brute_force_over_several_blocks_and_shards(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 0.3, 8).astype(np.float32).tolist()) for i in range(700)]
    rows += [(i, rows[i - 700][1]) for i in range(700, 760)]  # equal vectors: ties
    random.Random(1).shuffle(rows)
    assert result(spark, rows, block_rows=3, shard_rows=90) == brute.nearest(rows)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (100, None), (1, [1.0, None]), (2, [nan, 1.0]), (3, [inf, 1.0]), (None, [1.0, 1.0]), (4, [0.1, 0.1]), (5, [0.1, 0.1])]
    assert result(spark, rows) == brute.nearest(rows) == {(0, 1, 4, 156672), (0, 2, 5, 156672)}


def test_queries_from_outside_the_vectors(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(50)], "vec_id long, v array<long>")
    queries = spark.createDataFrame([(1000 + i, [100 + i, 100]) for i in range(20)], "vec_id long, v array<long>")
    found = {tuple(r) for r in kdtree.top_k(vectors, queries, k=3).collect()}
    assert found == {(1000 + i, rank, 50 - rank, (100 + i) * (50 - rank) + 100) for i in range(20) for rank in (1, 2, 3)}


def test_empty_table_and_no_query(spark):
    assert result(spark, []) == set()
    assert result(spark, [(1, [1.0])]) == set()


def test_boxes_bound_every_product():
    draw = np.random.default_rng(2)
    points, queries = draw.integers(-50, 50, (500, 5)), draw.integers(-50, 50, (20, 5))
    tree = kdtree.KdTree(np.arange(500), points, leaf=16)
    for node, (first, last) in enumerate(tree.span):
        assert (tree.bounds(queries)[:, node] >= (queries @ tree.vectors[first:last].T).max(axis=1)).all()
