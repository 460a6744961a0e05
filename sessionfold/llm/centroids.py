"""Clusters of integer vectors around centroids, with a pivot table.

A few pivots are fixed at the start, and every vector's distances to them are
stored once beside it. By the triangle inequality a vector is at least as far
from a centroid as their distances to any pivot differ. So each round rules out
most centroids from the table alone; the rest are compared exactly, in integers.
Results do not depend on pivots, order or partitioning.

Tasks add up their own vectors for each centroid, so what is shuffled does not
grow with clusters that hold many vectors, and the driver sees nothing but the
sums for each centroid.

Vectors that are null, of another length, or hold nulls, NaN or infinities take
no part, nor do rows without an id. With fewer vectors than centroids, each is a
centroid; without vectors the result is empty. Equal vectors and repeated rows
count one by one. Components beyond 2^27 after scaling would overflow the 64-bit
distances: they end the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.llm.tables import bound_batches, read_table, settle

CENTROIDS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
PIVOTS = 12
# Pivots are chosen among this many vectors.
PIVOT_SAMPLE = 256
LARGEST = 1 << 27


@dataclass(frozen=True)
class Clusters:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of each vector, and all centroids."""

    assigned: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, scaled and rounded down, of the rows that take part."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
    rows = rows.where((F.size("vector") == components) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows, or of all rows to one."""
    return ((left - right) ** 2).sum(axis=-1)


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one has the greatest sum of distances to those before."""
    chosen, total = [0] if len(sample) else [], np.zeros(len(sample))
    while 0 < len(chosen) < min(count, len(sample)):
        total += np.sqrt(squared(sample, sample[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return sample[chosen]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equal ones), its squared distance, and how many distances that took."""
    bounds = np.zeros((len(vectors), len(centroids)))
    for k, pivot in enumerate(pivots):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - np.sqrt(squared(centroids, pivot))), out=bounds)
    bounds = bounds * (1 - 1e-9) - 1e-6  # what rounding may have added
    first = bounds.argmin(axis=1)
    cluster, best, compared = first.copy(), squared(vectors, centroids[first]), len(vectors)
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, k] <= np.sqrt(best)) & (first != k))
        distance = squared(vectors[left], centroid)
        closer = (distance < best[left]) | ((distance == best[left]) & (k < cluster[left]))
        cluster[left[closer]], best[left[closer]] = k, distance[closer]
        compared += len(left)
    return cluster, best, compared


def cluster_vectors(
    vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: str = "1",
) -> Clusters:
    """Cluster ``embedding`` by ``vec_id`` after ``rounds`` moves of ``count`` centroids.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first.
    """
    whole = whole_vectors(bound_batches(vectors), components, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = [row["vector"] for row in whole.orderBy(order, "vector").limit(max(count, PIVOT_SAMPLE)).collect()]
    drawn = np.array(drawn, np.int64).reshape(-1, components)
    centroids, pivots = drawn[:count], spread_out(drawn, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], components)
            if np.abs(rows).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} after scaling")
            distances = np.column_stack([np.sqrt(squared(rows, pivot)) for pivot in pivots])
            bounds = np.arange(0, distances.size + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(distances.ravel()))], ["vec_id", "vector", "to_pivots"])

    table = settle(whole.mapInArrow(measure, "vec_id long, vector array<long>, to_pivots array<double>"), "pivot-table")

    def places(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch["vector"], components)
        return rows, *nearest(rows, matrix(batch["to_pivots"], len(pivots)), centroids, pivots)[:2]

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            # Sums for each component, then the number of vectors.
            sums = np.zeros((len(centroids), components + 1), np.int64)
            for batch in batches:
                rows, cluster, _ = places(batch, centroids)
                for k in np.unique(cluster):
                    own = rows[cluster == k]
                    sums[k] += np.append(own.sum(axis=0), len(own))
            k, part = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(part), pa.array(sums[k, part])], ["cluster", "part", "n"])

        sums = np.zeros((len(centroids), components + 1), object)
        for row in table.mapInArrow(add_up, "cluster long, part long, n long").groupBy("cluster", "part").agg(F.sum("n").alias("n")).collect():
            sums[row["cluster"], row["part"]] = row["n"]
        centroids = np.array([[x // total[-1] for x in total[:-1]] if total[-1] else own for total, own in zip(sums, centroids.tolist())], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = places(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return Clusters(settle(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for k, row in enumerate(found.centroids.tolist())]
    # A row for each centroid: small enough for one task, and to be sent to all.
    totals = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
