"""Nearest neighbours by largest inner product, with multiprobe hashing.

Vectors get one more coordinate that evens out their lengths, so that the
largest inner product becomes the smallest distance. Tables of p-stable hashes
(random projections, shifted and cut into intervals) sort them into buckets.
A query visits buckets beyond its own in the order of estimated success: by
how far its projections would have to move to land there. The candidates of
all tables are merged and ranked by their exact inner product.

How far a query goes is learned from a bounded sample, so that its neighbours
there are found with the recall asked for. Among all vectors neighbours are
nearer than in the sample, so they are found at least as often. Vectors that
form groups need few buckets; those that point evenly in all directions need
most of them. A recall of 1 compares each query with every vector.

Vectors and queries meet in a join by bucket, whose large buckets are split into
parts, so a task holds a bounded number of rows. Of equal vectors only those with
the smallest ids can be among the nearest; the others are dropped first, so equal
vectors may fill any share of the table.

Vectors that are null, empty, all zero, or hold nulls, NaN or infinities take
no part, nor do rows without an id. A query meets vectors of its own length, and
no row of its own id. Repeated rows are neighbours each; of queries with the same
id the smallest vector is asked for. Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.llm.tables import read_table, settle

NEIGHBOURS = 20
QUERY_STEP = 20
RECALL = 0.95
TABLES = 2
# Intervals of a hash, each as wide as so many standard deviations of the projections; the outer ones are open.
INTERVALS = 4
WIDTH = 0.8
# A table has 2 to 6 hashes: enough for buckets of about so many vectors.
BUCKET_VECTORS = 2048
HASHES = range(2, 7)
# What a task holds of a bucket's vectors, and of the queries that visit it.
PART_ROWS = 8192
SAMPLE_VECTORS = 4096
SAMPLE_QUERIES = 512


class HashTables:
    """The buckets of vectors of one length, and those that queries visit.

    Buckets are numbered through all tables.
    """

    def __init__(self, sample: np.ndarray, vectors: int, longest: float, count: int, recall: float):
        random = np.random.default_rng(7)
        self.longest = longest
        self.hashes = next((n for n in HASHES if BUCKET_VECTORS * INTERVALS**n >= vectors), HASHES[-1])
        self.lines = random.standard_normal((sample.shape[1] + 1, TABLES * self.hashes))
        projected = self.even_lengths(sample) @ self.lines
        self.width = WIDTH * np.maximum(projected.std(axis=0), 1e-12)
        self.low = projected.mean(axis=0) - self.width * (INTERVALS / 2 + random.uniform(-0.5, 0.5, len(self.width)))

        asked = sample[:SAMPLE_QUERIES]
        products = asked @ sample.T
        np.fill_diagonal(products, -np.inf)
        nearest = np.argsort(-products, axis=1)[:, : min(count, len(sample) - 1)]
        moves = self.moves(asked)
        least = np.min([np.take_along_axis(moves, of[nearest], axis=1) for of in self.buckets(sample).T], axis=0)
        self.reach = np.quantile(least, recall, method="higher")

    def even_lengths(self, vectors: np.ndarray) -> np.ndarray:
        """With a coordinate that brings all vectors to the greatest length, 1."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in every table."""
        codes = np.clip((self.even_lengths(vectors) @ self.lines - self.low) // self.width, 0, INTERVALS - 1)
        own = codes.reshape(-1, TABLES, self.hashes) @ INTERVALS ** np.arange(self.hashes)[::-1]
        return own.astype(np.int64) + np.arange(TABLES) * INTERVALS**self.hashes

    def moves(self, queries: np.ndarray) -> np.ndarray:
        """The squared distance from each query's projections to every bucket, in intervals."""
        pointing = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        at = ((pointing @ self.lines[:-1] - self.low) / self.width).reshape(-1, TABLES, self.hashes, 1)
        starts = np.arange(INTERVALS)
        below = np.where(starts > 0, starts - at, 0)
        above = np.where(starts < INTERVALS - 1, at - starts - 1, 0)
        each = np.maximum(np.maximum(below, above), 0) ** 2
        total = each[:, :, 0]
        for k in range(1, self.hashes):
            total = (total[..., None] + each[:, :, k, None]).reshape(len(queries), TABLES, -1)
        return total.reshape(len(queries), -1)

    def visited(self, queries: np.ndarray) -> list[np.ndarray]:
        """The buckets that each query visits."""
        return [np.flatnonzero(row <= self.reach) for start in range(0, len(queries), 256) for row in self.moves(queries[start : start + 256])]


def buckets_column(vector: Column, tables: dict[int, HashTables], visited: bool) -> Column:
    """The buckets that hold a vector, or that it visits as a query; one for all where its length has no tables."""

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        out = np.full(len(vectors), None, object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own, hashed = np.stack(vectors.to_numpy()[rows]), tables.get(int(length))
            found = [np.zeros(1, np.int64)] * len(rows) if hashed is None else hashed.visited(own) if visited else hashed.buckets(own)
            for row, numbers in zip(rows, found):
                out[row] = numbers
        return pd.Series(out)

    return buckets(vector)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int):
    """For each query: places and inner products of the nearest vectors with other ids."""
    scaled = vectors / np.abs(vectors).max()
    single, margin = scaled.astype(np.float32), 1e-5 * np.abs(scaled).sum(axis=1).max()
    for start in range(0, len(queries), 256):
        own = queries[start : start + 256]
        rough = (own / np.abs(own).max(axis=1, keepdims=True)).astype(np.float32) @ single.T
        rough[query_ids[start : start + 256, None] == ids] = -np.inf
        # Keep all that rounding might still rank among the nearest.
        least = np.partition(rough, -count, axis=1)[:, -count] - margin if len(ids) > count else np.full(len(own), -np.inf)
        for query, products, bound in zip(own, rough, least):
            found = np.flatnonzero((products >= bound) & (products > -np.inf))
            exact = (vectors[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -exact))[:count]
            yield found[best], exact[best]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).dropna()
    return rows.where(F.forall("vector", finite)).where(F.exists("vector", lambda x: x != 0))


def fit(vectors: DataFrame, count: int, recall: float) -> dict[int, HashTables]:
    """Hash tables for each length of which the sample has enough vectors."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = {r.length: r for r in vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()}
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_VECTORS).collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    random, tables = np.random.default_rng(1), {}
    for length, rows in sample.items():
        distinct = random.permutation(np.unique(np.array(rows), axis=0))
        if len(distinct) > 2 * count:
            tables[length] = HashTables(distinct, sizes[length].n, sizes[length].longest, count, recall)
    return tables


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest.

    Both tables have ``vec_id`` and ``embedding``. Equal products rank by
    ``vec_id``. A ``recall`` of 1 gives exact results.
    """
    vectors = usable(vectors)
    tables = fit(vectors, count, recall) if recall < 1 else {}
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    rows = vectors.groupBy("vector", "vec_id").agg(F.least(F.count("*"), F.lit(count)).alias("copies"))
    rows = rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1)
    rows = settle(rows.select("vec_id", "vector", "copies", F.xxhash64("vector").alias("kind"), buckets_column(F.col("vector"), tables, False).alias("buckets")), "vectors")
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = settle(asked.withColumn("buckets", buckets_column(F.col("vector"), tables, True)), "queries")

    bucket = [F.size("vector").alias("length"), F.explode("buckets").alias("bucket")]
    parts = [df.select(*bucket).groupBy("length", "bucket").agg((1 + F.floor(F.count("*") / PART_ROWS)).alias(name)) for df, name in ((rows, "parts"), (asked, "query_parts"))]
    met = settle(parts[0].join(parts[1], ["length", "bucket"]), "buckets")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its buckets, for every part of the other side."""
        placed = df.select(*bucket, *[c for c in df.columns if c != "buckets"]).join(met, ["length", "bucket"])
        placed = placed.withColumn(f"{own}_at", F.pmod(F.xxhash64("vec_id", "vector"), F.col(own)))
        return placed.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("parts", "query_parts")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        def stacked(rows: pa.Table) -> np.ndarray:
            return rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

        places, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(block) and len(asked):
            for at, products in nearest(block["vec_id"].to_numpy(), stacked(block), asked["vec_id"].to_numpy(), stacked(asked), count):
                places.append(at)
                scores.append(products)
        found = block.select(["vec_id", "kind", "copies"]).take(pa.array(np.concatenate(places)))
        of = np.repeat(np.arange(len(places) - 1), [len(at) for at in places[1:]])
        return found.add_column(0, "query_id", asked["vec_id"].take(pa.array(of, pa.int64()))).append_column("score", pa.array(np.concatenate(scores)))

    cell = ["length", "bucket", "parts_at", "query_parts_at"]
    found = dealt(rows, "parts", "query_parts").groupBy(*cell).cogroup(dealt(asked, "query_parts", "parts").groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, kind long, copies long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Every table may find a vector once.
    merged = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count * TABLES).dropDuplicates(["query_id", "vec_id", "kind"])
    each = merged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every 20th embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
