"""Clustering against plain rounds of exact arithmetic, on vectors made up here."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sessionfold.llm import centroids


def brute(ids, vectors, count, rounds):
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())
    middle = [vectors[k] for k in order[:count]]
    for step in range(rounds + 1):
        away = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in middle] for v in vectors]
        own = [d.index(min(d)) for d in away]
        if step < rounds:
            groups = [[v for v, k in zip(vectors, own) if k == j] for j in range(len(middle))]
            middle = [[sum(x) // len(group) for x in zip(*group)] if group else c for group, c in zip(groups, middle)]
    return {i: (k, d[k]) for i, k, d in zip(ids, own, away)}, middle


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("vector", F.lit("x")).withColumn("cluster", F.lit(-1))


def test_clusters_equal_plain_rounds(spark):
    random = np.random.default_rng(2)
    # Many ties: few different vectors, a third of them equal.
    vectors = random.integers(-3, 3, (300, 4)) / 4
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(901, None), (902, []), (903, [1.0] * 5), (904, [None] * 4), (905, [float("nan")] * 4), (906, [float("inf")] * 4), (None, [1.0] * 4)]
    found = centroids.cluster_vectors(table(spark, rows + odd), count=7, components=4)
    wanted, middle = brute(range(300), np.floor(64 * vectors).astype(int).tolist(), 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == wanted
    assert found.centroids.tolist() == middle


def test_few_and_no_vectors(spark):
    few = centroids.cluster_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0])]), components=2)
    assert sorted(tuple(r) for r in few.assigned.collect()) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]
    assert centroids.cluster_vectors(table(spark, [(1, None)]), components=2).assigned.count() == 0


def test_pivots_spare_most_distances_between_separate_groups():
    random = np.random.default_rng(3)
    middle = random.integers(-9000, 9000, (16, 64))
    vectors = np.repeat(middle, 50, axis=0) + random.integers(-40, 40, (800, 64))
    pivots = centroids.spread_out(vectors[::7], 12)
    to_pivots = np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2))
    cluster, _, compared = centroids.nearest(vectors, to_pivots, middle, pivots)
    assert cluster.tolist() == np.repeat(np.arange(16), 50).tolist() and compared < 1.5 * len(vectors)
