"""Session jobs: sessionize, merge, audit and the session-shape reports.

All of them start from the valid messages (one per msg_id) and the skew-safe
sessionizer; per-session results are aggregates that Spark computes
partially before each shuffle, so a key that never pauses is never held by
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.operators.conform import merge_fields
from sessionfold.operators.merge import merge_long, merged_objects
from sessionfold.operators.sessions import assign_sessions
from sessionfold.plans.common import read_table, session_table, sessions_of, stored_messages, targets
from sessionfold.operators.decode import decode_messages
from sessionfold.sources.sinks import settled

GAP_SWEEP = (300, 1800, 21600)
MICROS = 1_000_000


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages, copies included (the sessionizer drops copies)."""
    d = decode_messages(stored_messages(spark, folder))
    return d.where(F.col("reason").isNull()).select("msg_id", "publish_time", "quote_key", "obj")


def sessionize(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """Inactivity sessions per quote: bounds, size, first and last message."""
    t = session_table(valid_events(spark, folder), gap_seconds)
    return t.select("quote_key", "session_start", "session_end", "n_messages", "first_msg_id", "last_msg_id")


def _assigned(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Messages with their sessions, and those of their ``columns`` beside time and key."""
    return sessions_of(valid_events(spark, folder).select("msg_id", "publish_time", "quote_key", *columns))


def merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-empty value per session and destination field."""
    fields = [f for f in merge_fields(targets(spark, folder))]
    long = merge_long(_assigned(spark, folder, "obj"), ["quote_key", "session_start"], fields=fields)
    return long.select(
        "quote_key", "session_start", "field", F.to_json("value").alias("value"),
        F.when(F.col("value").isNotNull(), F.col("from_id")).alias("from_msg_id"),
    )


def merge_latest_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """The same merge over every top-level field, with no target schema."""
    long = merge_long(_assigned(spark, folder, "obj"), ["quote_key", "session_start"])
    objs = merged_objects(long, ["quote_key", "session_start"])
    return objs.select(
        "quote_key", "session_start",
        F.to_json(F.to_variant_object("merged_map")).alias("merged"),
        F.size("merged_map").alias("n_fields"),
    )


def session_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty merged sessions with their key and UTC window bounds."""
    assigned = _assigned(spark, folder, "obj")
    long = merge_long(assigned, ["quote_key", "session_start"])
    filled = long.groupBy("quote_key", "session_start").agg(
        F.count(F.when(F.col("value").isNotNull() & ~F.is_variant_null("value"), 1)).cast("int").alias("n_fields_filled")
    ).where(F.col("n_fields_filled") > 0)
    sizes = assigned.groupBy("quote_key", "session_start").agg(
        F.max("_t").alias("_last"), F.count(F.lit(1)).alias("n_messages")
    )
    return filled.join(sizes, ["quote_key", "session_start"]).select(
        "quote_key", F.col("session_start").alias("window_start"),
        F.timestamp_micros(F.col("_last") + F.lit(300 * MICROS)).alias("window_end"),
        "n_fields_filled", "n_messages",
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's event count and its msg_ids in order.

    The id list is the requested output, so its size is the session's size;
    everything before the final list is built by partial aggregation.
    """
    a = _assigned(spark, folder).select("quote_key", "session_start", "_t", "msg_id")
    g = a.groupBy("quote_key", "session_start").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(F.collect_list(F.struct("_t", "msg_id"))).alias("_ordered"),
    )
    return g.select("quote_key", "session_start", "event_count", F.transform("_ordered", lambda x: x["msg_id"]).alias("msg_ids"))


def _sweep_row(valid: DataFrame, gap: int) -> DataFrame:
    t = session_table(valid, gap)
    dur = (F.unix_micros("last_time") - F.unix_micros("session_start")) / F.lit(float(MICROS))
    return t.agg(
        F.lit(gap).alias("gap_seconds"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("quote_key").alias("keys"),
        F.count(F.when(F.col("n_messages") == 1, 1)).alias("single_message_sessions"),
        (F.sum("n_messages") / F.count(F.lit(1))).alias("avg_messages"),
        F.max(dur).alias("max_duration_seconds"),
    )


def session_gap_sweep(spark: SparkSession, folder: str, gaps=GAP_SWEEP) -> DataFrame:
    """Sessions, keys and session shape under several inactivity gaps."""
    # Written, as each gap reads it.
    valid = settled(valid_events(spark, folder).select("msg_id", "publish_time", "quote_key"), "valid")
    out = None
    for g in gaps:
        row = _sweep_row(valid, g)
        out = row if out is None else out.unionByName(row)
    return out.select(F.col("gap_seconds").cast("int"), "sessions", "keys", "single_message_sessions",
                      "avg_messages", "max_duration_seconds")


def session_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by size in powers of two: 1, 2-3, 4-7, ..."""
    t = session_table(valid_events(spark, folder), 300)
    exp = F.floor(F.log2(F.col("n_messages").cast("double")) + F.lit(1e-9)).cast("int")
    low = F.pow(F.lit(2.0), exp).cast("bigint")
    b = t.select(low.alias("bucket_low"), "n_messages", "quote_key")
    return b.groupBy("bucket_low").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_messages").alias("messages"),
        F.count_distinct("quote_key").alias("keys"),
    ).select("bucket_low", (F.col("bucket_low") * 2 - 1).alias("bucket_high"), "sessions", "messages", "keys")


def long_sessions(spark: SparkSession, folder: str, min_seconds: int = 3600) -> DataFrame:
    """Sessions open longer than an hour, with their longest pause."""
    t = session_table(valid_events(spark, folder), 300)
    dur = (F.unix_micros("last_time") - F.unix_micros("session_start")) / F.lit(float(MICROS))
    return t.where(dur > min_seconds).select(
        "quote_key", "session_start", dur.alias("duration_seconds"), "n_messages",
        F.coalesce(F.col("_max_pause_us") / F.lit(float(MICROS)), F.lit(0.0)).alias("max_pause_seconds"),
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of session duration and size (1% rank error at
    the default accuracy), with the exact session count."""
    t = session_table(valid_events(spark, folder), 300)
    dur = (F.unix_micros("last_time") - F.unix_micros("session_start")) / F.lit(float(MICROS))
    q = [0.5, 0.9, 0.99]
    a = t.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(dur, q, accuracy).alias("d"),
        F.percentile_approx(F.col("n_messages").cast("double"), q, accuracy).alias("m"),
    )
    return a.select(
        "sessions",
        *[F.col("d")[i].cast("double").alias(f"d{int(p * 100)}") for i, p in enumerate(q)],
        *[F.col("m")[i].cast("double").alias(f"m{int(p * 100)}") for i, p in enumerate(q)],
    )


def open_sessions_hourly(
    spark: SparkSession, folder: str,
    start: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Sessions, keys and buffered messages open at each hour boundary.

    Each session expands only to the hour boundaries it spans, and messages
    are first counted per session and hour, so the work grows with sessions
    and hours, not with messages times hours.
    """
    hour = 3600 * MICROS
    a = _assigned(spark, folder).select("quote_key", "session_start", "_t")
    per_hour = a.groupBy("quote_key", "session_start", F.ceil(F.col("_t") / F.lit(hour)).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    bounds = a.groupBy("quote_key", "session_start").agg(
        F.min("_t").alias("_s"), (F.max("_t") + F.lit(300 * MICROS)).alias("_e")
    )
    first, last = F.ceil(F.col("_s") / F.lit(hour)), F.ceil(F.col("_e") / F.lit(hour)) - 1
    # A session within one hour spans no boundary; a sequence would count down.
    grid = bounds.where(first <= last).select("quote_key", "session_start", F.explode(F.sequence(first, last)).alias("_h"))
    w = Window.partitionBy("quote_key", "session_start").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_hour, ["quote_key", "session_start", "_h"], "left").withColumn(
        "_buf", F.sum(F.coalesce("_n", F.lit(0))).over(w)
    )
    open_ = filled.groupBy("_h").agg(
        F.count(F.lit(1)).alias("open_sessions"),
        F.count_distinct("quote_key").alias("open_keys"),
        F.sum("_buf").alias("buffered_messages"),
    )
    h0 = int(start.timestamp()) // 3600
    h1 = int(end.timestamp()) // 3600
    hours = spark.range(h0, h1 + 1).select(F.col("id").alias("_h"))
    return hours.join(open_, "_h", "left").select(
        F.timestamp_seconds(F.col("_h") * 3600).alias("h"),
        F.coalesce("open_sessions", F.lit(0)).cast("bigint").alias("open_sessions"),
        F.coalesce("open_keys", F.lit(0)).cast("bigint").alias("open_keys"),
        F.coalesce("buffered_messages", F.lit(0)).cast("bigint").alias("buffered_messages"),
    )


def _events(spark: SparkSession, folder: str) -> DataFrame:
    e = read_table(spark, folder, "events").where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return e.withColumn("ts_utc", F.to_utc_timestamp(F.col("ts").cast("timestamp"), "UTC"))


def events_user_sessions(spark: SparkSession, folder: str, gap_seconds: int = 21600) -> DataFrame:
    """Per user, the final state in each inactivity session of the event table."""
    e = _events(spark, folder)
    props = F.try_parse_json("props").try_cast("map<string,variant>").getItem("k")
    k = F.when(F.to_json(props) == "null", F.lit(None)).when(
        F.startswith(F.to_json(props), F.lit('"')), props.cast("string")
    ).otherwise(F.to_json(props))
    e = e.withColumn("k", k)
    a = assign_sessions(e, "user_id", "ts_utc", "event_id", gap_seconds)

    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("_t", "event_id"))).alias(c)

    g = a.groupBy("user_id", "session_start").agg(
        F.max("_t").alias("_last"), F.count(F.lit(1)).alias("n_events"),
        latest("event_type"), latest("value"), latest("k"),
    )
    return g.select(
        "user_id", "session_start",
        F.timestamp_micros(F.col("_last") + F.lit(gap_seconds * MICROS)).alias("session_end"),
        "n_events", "event_type", "value", "k",
    )


def events_session_gap_counts(spark: SparkSession, folder: str, gaps=GAP_SWEEP) -> DataFrame:
    """Sessions per user in the event table under several gaps."""
    e = _events(spark, folder).select("user_id", "ts_utc", "event_id")
    out = None
    for g in gaps:
        a = assign_sessions(e, "user_id", "ts_utc", "event_id", g)
        row = a.agg(
            F.lit(g).cast("int").alias("gap_seconds"),
            F.count_distinct("user_id", "session_start").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# Reference SQL (DuckDB, tables as views): sessions per user under each gap,
# a new session where the pause from the previous event is at least the gap.
EVENTS_SESSION_GAP_COUNTS_SQL = """
WITH e AS (
  SELECT user_id, ts, event_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), gaps(gap_seconds) AS (VALUES (300), (1800), (21600)),
marked AS (
  SELECT g.gap_seconds, e.user_id,
         CASE WHEN lag(e.ts) OVER (PARTITION BY g.gap_seconds, e.user_id ORDER BY e.ts, e.event_id) IS NULL
                OR epoch_us(e.ts) - epoch_us(lag(e.ts) OVER (PARTITION BY g.gap_seconds, e.user_id ORDER BY e.ts, e.event_id))
                   >= CAST(g.gap_seconds AS BIGINT) * 1000000
              THEN 1 ELSE 0 END AS starts
  FROM e CROSS JOIN gaps g
)
SELECT CAST(gap_seconds AS INTEGER) AS gap_seconds, CAST(sum(starts) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events
FROM marked GROUP BY gap_seconds
"""
