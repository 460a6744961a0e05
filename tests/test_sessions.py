import datetime as dt
import random

from pyspark.sql import functions as F

from sessionfold.operators.sessions import assign_sessions

T0 = dt.datetime(2024, 3, 1)


def _sessions(spark, rows, gap=300, bucket=None, drop_copies=False):
    df = spark.createDataFrame(rows, "k string, ts timestamp, id bigint")
    a = assign_sessions(df, "k", "ts", "id", gap, bucket_seconds=bucket, drop_copies=drop_copies)
    g = a.groupBy("k", "session_start").agg(F.count(F.lit(1)).alias("n"))
    return sorted((r.k, r.session_start, r.n) for r in g.collect())


def _brute(rows, gap):
    """Sequential definition: a new session at a pause of at least gap."""
    out = {}
    by_key = {}
    for k, ts, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((ts, i))
    for k, evs in by_key.items():
        start, prev = None, None
        for ts, _ in evs:
            if prev is None or (ts - prev).total_seconds() >= gap:
                start = ts
            out[(k, start)] = out.get((k, start), 0) + 1
            prev = ts
    return sorted((k, s, n) for (k, s), n in out.items())


def test_exact_gap_splits_and_just_inside_merges(spark):
    rows = [("a", T0, 1), ("a", T0 + dt.timedelta(seconds=300), 2),
            ("b", T0, 3), ("b", T0 + dt.timedelta(seconds=299.999999), 4)]
    assert _sessions(spark, rows) == [("a", T0, 1), ("a", T0 + dt.timedelta(seconds=300), 1), ("b", T0, 2)]


def test_matches_sequential_definition_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    i = 0
    for k in ["hot", "k1", "k2", "k3"]:
        t = T0
        for _ in range(400 if k == "hot" else 60):
            t = t + dt.timedelta(seconds=rng.choice([1, 30, 299, 300, 301, 900, 4000, 0]))
            rows.append((k, t, i))
            i += 1
    # Small buckets so sessions cross many bucket boundaries.
    for bucket in [60, 300, 3600]:
        assert _sessions(spark, rows, bucket=bucket) == _brute(rows, 300)


def test_order_and_partitioning_do_not_matter(spark):
    rows = [("a", T0 + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 100, 500, 900, 1000, 5000])]
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k string, ts timestamp, id bigint").repartition(5)
    a = assign_sessions(df, "k", "ts", "id", 300)
    got = sorted((r.session_start, r.n) for r in a.groupBy("session_start").agg(F.count(F.lit(1)).alias("n")).collect())
    assert got == [(s, n) for _, s, n in _brute(rows, 300)]


def test_copies_count_once(spark):
    rows = [("a", T0, 1), ("a", T0, 1), ("a", T0 + dt.timedelta(seconds=10), 2)]
    assert _sessions(spark, rows, drop_copies=True) == [("a", T0, 2)]


def test_events_are_read_once(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.range(100).selectExpr("id % 7 AS k", "timestamp_seconds(id * 100) AS ts", "id").write.parquet(path)
    a = assign_sessions(spark.read.parquet(path), "k", "ts", "id", 300).groupBy("k", "session_start").count()
    a.collect()
    final = a._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1
    assert "ReusedExchange" in final
