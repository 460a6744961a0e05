"""Inactivity-gap sessions per key, in batch, safe for hot keys.

A new session starts at an event whose time is at least ``gap`` after the
previous event of the same key (ordered by time, then a tie-breaker id), so
events exactly one gap apart split and events a microsecond closer do not.
Sessions have no maximum length.

The textbook plan (a window partitioned by key) sends every event of a key
to one task, and one monitoring key may hold a third of all rows. Here the
events are windowed by ``(key, time bucket)`` instead, and only a small
per-bucket summary is windowed by key:

1. Per ``(key, bucket)``, ordered by time: the previous event inside the
   bucket decides whether each event (but the bucket's first) starts a
   session, and a running max gives the latest start so far in the bucket.
   Copies of one message are adjacent here and are dropped.
2. Per bucket: first and last event time and the latest start inside it.
   Windowed by key over buckets (at most ``time span / bucket`` rows per key,
   whatever the data volume), this decides whether the bucket's first event
   starts a session and which start is carried into the bucket.
3. The bucket summary joins back on ``(key, bucket)``; the events side keeps
   the partitioning of step 1, so only the small summary moves. Both sides
   read that one shuffle, so events are read and decoded once.

The result is exactly the sequential definition, and the largest task holds
one key's events for one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
DEFAULT_BUCKET_SECONDS = 3600


def assign_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    order_id: str,
    gap_seconds: float,
    bucket_seconds: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``session_start`` (timestamp) and ``prev_gap_us`` to each event.

    ``prev_gap_us`` is the pause since the key's previous event in
    microseconds, null for the first event of a session chain (a key's very
    first event) and for events after a gap. With ``drop_copies``, events
    equal in ``order_id`` and time count once. All columns of ``events`` are
    shuffled, so select the needed ones first.
    """
    gap = int(round(gap_seconds * MICROS))
    bucket = int((bucket_seconds or max(DEFAULT_BUCKET_SECONDS, gap_seconds)) * MICROS)

    t = F.unix_micros(F.col(ts))
    df = events.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    # Both uses of the events below start from this one exchange: the generator
    # keeps Catalyst from pruning them apart, and the filter, which the join below
    # implies, stands on both sides. So events are read once.
    carried_along = [F.col(f"`{c}`") for c in df.columns if c not in (key, "_b")]
    df = df.where(F.col(key).isNotNull() & F.col("_b").isNotNull()).repartition(key, "_b").select(key, "_b", F.inline(F.array(F.struct(*carried_along))))
    w = Window.partitionBy(key, "_b").orderBy("_t", order_id)
    df = df.withColumn("_pt", F.lag("_t").over(w)).withColumn("_pid", F.lag(order_id).over(w))
    if drop_copies:
        df = df.where(
            F.col("_pid").isNull() | (F.col("_pid") != F.col(order_id)) | (F.col("_pt") != F.col("_t"))
        )
    df = df.withColumn("_flag", F.col("_pt").isNotNull() & (F.col("_t") - F.col("_pt") >= gap))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_inner", F.max(F.when(F.col("_flag"), F.col("_t"))).over(run))

    buckets = df.groupBy(key, "_b").agg(
        F.min("_t").alias("_bmin"),
        F.max("_t").alias("_bmax"),
        F.max(F.when(F.col("_flag"), F.col("_t"))).alias("_blast"),
    )
    wk = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev", F.lag("_bmax").over(wk))
    first_starts = F.col("_prev").isNull() | (F.col("_bmin") - F.col("_prev") >= gap)
    buckets = buckets.withColumn("_first_starts", first_starts)
    buckets = buckets.withColumn(
        "_latest", F.coalesce(F.col("_blast"), F.when(F.col("_first_starts"), F.col("_bmin")))
    )
    carried = F.last("_latest", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(
        key,
        "_b",
        F.when(F.col("_first_starts"), F.col("_bmin")).otherwise(carried).alias("_entry"),
        F.col("_prev").alias("_bprev"),
    )

    df = df.join(buckets, [key, "_b"])
    prev = F.coalesce(F.col("_pt"), F.col("_bprev"))
    start = F.coalesce(F.col("_inner"), F.col("_entry"))
    return df.withColumn("session_start", F.timestamp_micros(start)).withColumn(
        "prev_gap_us", F.when(prev.isNotNull() & (F.col("_t") - prev < gap), F.col("_t") - prev)
    ).drop("_b", "_pt", "_pid", "_flag", "_inner", "_entry", "_bprev")
