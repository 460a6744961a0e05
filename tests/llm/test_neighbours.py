"""Neighbour search against brute force, on vectors that the tests make up."""

import numpy as np
import pytest

from sessionfold.llm import neighbours


def table(spark, ids, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v]) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")


def brute_force(ids, vectors, query, count):
    """Ranked ids and products of all other rows."""
    own = vectors[ids.index(query)]
    found = sorted((-float(np.dot(own, v)), i) for i, v in zip(ids, vectors) if i != query)
    return [(i, -product) for product, i in found[:count]]


def test_recall_and_vectors_that_take_no_part(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 16))
    rows = table(spark, range(3000), vectors).union(spark.createDataFrame(
        [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] * 16), (9005, [float("nan")] * 16), (None, [1.0] * 16)], "vec_id long, embedding array<double>"))
    found = neighbours.nearest_vectors(rows, rows.where("vec_id < 40"), 10).collect()
    true = np.argsort(-np.where(np.arange(3000) == np.arange(40)[:, None], -99, vectors[:40] @ vectors.T), axis=1)[:, :10]
    assert len(found) == 400 and np.mean([r.vec_id in true[r.query_id] for r in found]) >= 0.9


def test_a_third_of_equal_vectors_hides_no_neighbour(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 16))
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    # One shorter vector, in a bucket that is visited early, but not among the nearest.
    vectors[:1000] = 0.7 * vectors[0]
    nearby = vectors[0] + 0.2 * random.standard_normal((60, 16))
    found = neighbours.nearest_vectors(table(spark, range(3000), vectors), table(spark, range(-60, 0), nearby), 10).collect()
    least = -np.sort(-(nearby @ vectors.T), axis=1)[:, 9]
    assert len(found) == 600 and np.mean([r.score >= least[r.query_id + 60] - 1e-9 for r in found]) >= 0.9


@pytest.mark.parametrize("part_rows", [7, 8192])
def test_full_recall_is_exact_with_ties_repeated_rows_and_other_lengths(spark, monkeypatch, part_rows):
    monkeypatch.setattr(neighbours, "PART_ROWS", part_rows)
    short = np.random.default_rng(2).integers(-2, 3, (60, 4)).tolist()
    short = [v if any(v) else [1, 0, 0, 0] for v in short] + [[2, 2, 2, 2]] * 12
    ids = list(range(60)) + [70] * 3 + list(range(71, 80))
    rows = table(spark, ids + [100, 101], short + [[1, 2], [3, 4]]).selectExpr("*", "'x' AS kind", "1 AS bucket")
    found = {}
    for r in sorted(neighbours.nearest_vectors(rows, rows.where("vec_id % 10 = 0"), 5, recall=1).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.pop(100) == [(101, 11.0)]
    assert found == {i: brute_force(ids, short, i, 5) for i in (0, 10, 20, 30, 40, 50, 70)}


def test_queries_visit_few_buckets_among_separate_groups():
    random = np.random.default_rng(3)
    centres = random.standard_normal((50, 32))
    vectors = np.repeat(centres, 80, axis=0) + 0.05 * random.standard_normal((4000, 32))
    vectors = random.permutation(vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True)))
    tables = neighbours.HashTables(vectors, 1_000_000, 1.0, 20, 0.95)
    sizes = np.bincount(tables.buckets(vectors).ravel(), minlength=neighbours.TABLES * neighbours.INTERVALS**tables.hashes)
    assert np.mean([sizes[visited].sum() for visited in tables.visited(vectors[:200])]) < 0.1 * len(vectors)


def test_empty_table(spark):
    rows = table(spark, [1], [None]).where("vec_id > 1")
    assert neighbours.nearest_vectors(rows, rows).collect() == []
