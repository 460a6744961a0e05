"""Operational reports over the message stream and the destination table.

Delivery, redelivery, rejects, hot keys and schema drift are all aggregates
with partial (map-side) aggregation. The late-arrival rule needs, for every
message, the greatest publish time received before it; that running maximum
is computed per receipt-time bucket and carried across buckets through a
small per-bucket table, so no single task sees the whole stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionfold.conf import new_run_dir
from sessionfold.operators.order import received_before_max
from sessionfold.plans.common import (
    decoded_once,
    read_table,
    session_table,
    sessions_of,
    stored_messages,
    targets,
    valid_once,
)
from sessionfold.plans.decoding import split_fields
from sessionfold.plans.job import quote_sessions_batch
from sessionfold.sources.messages import first_receipts
from sessionfold.sources.sinks import append_rows, read_destination, settled

MICROS = 1_000_000


def received_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages at their first receipt: id, key and both times."""
    return valid_once(spark, folder).select("msg_id", "quote_key", "publish_time", F.col("first_received_at").alias("received_at"))


def late_of(valid: DataFrame, gap_seconds: int, lateness_seconds: int) -> DataFrame:
    """Messages published more than gap + lateness before the greatest publish
    time of the messages received before them."""
    m = received_before_max(valid, "publish_time", "received_at", "msg_id")
    behind = (F.unix_micros("max_before") - F.unix_micros("publish_time")) / F.lit(float(MICROS))
    return m.withColumn("behind_seconds", behind).where(F.col("behind_seconds") > gap_seconds + lateness_seconds).select(
        "msg_id", "quote_key", "publish_time", "received_at", "behind_seconds")


def late_messages(spark: SparkSession, folder: str, gap_seconds: int = 300, lateness_seconds: int = 120) -> DataFrame:
    """Valid messages that a streaming run drops as too late."""
    return late_of(received_valid(spark, folder), gap_seconds, lateness_seconds)


def late_loss_by_gap(spark: SparkSession, folder: str, gaps: tuple[int, ...] = (60, 300, 1800)) -> DataFrame:
    """What each inactivity gap costs in late messages and damaged sessions.

    The allowed lateness is half the gap, two minutes at most.
    """
    valid, out = settled(received_valid(spark, folder), "received"), None
    for gap in gaps:
        lateness = min(gap // 2, 120)
        late = late_of(valid, gap, lateness).select("msg_id", F.lit(1).alias("late"))
        assigned = sessions_of(valid.select("msg_id", "publish_time", "quote_key"), gap).join(late, "msg_id", "left")
        damaged = assigned.groupBy("quote_key", "session_start").agg(F.count("late").alias("late"), F.count(F.lit(1)).alias("all")).where("late > 0")
        row = damaged.agg(
            F.lit(gap).cast("int").alias("gap_seconds"), F.lit(lateness).cast("int").alias("lateness_seconds"),
            F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_messages"), F.count_distinct("quote_key").alias("late_quotes"),
            F.count(F.when(F.col("late") < F.col("all"), 1)).alias("cut_sessions"), F.count(F.when(F.col("late") == F.col("all"), 1)).alias("lost_sessions"))
        out = row if out is None else out.unionByName(row)
    return out


def approx_distinct_quotes_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and approximate distinct quotes per publish hour (HyperLogLog++,
    1% relative standard deviation)."""
    v = valid_once(spark, folder)
    return v.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("quote_key", rsd=0.01).cast("double").alias("approx_quotes"),
    )


def _delays(spark: SparkSession, folder: str) -> DataFrame:
    m = first_receipts(stored_messages(spark, folder))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("publish_time")) / F.lit(float(MICROS))
    return m.select("msg_id", "publish_time", F.col("attributes").getItem("source").alias("source"),
                    delay.alias("delay"))


def approx_delivery_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay quantiles per source."""
    d = _delays(spark, folder)
    q = d.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("source", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Quote keys carrying more than a share of valid messages, in one pass.

    A sketch of bounded size counts the most frequent keys beside the total. Its
    error, a few parts in ten thousand of the total, is far below the share, and
    keys are reported from three quarters of the share on, so none is missed.
    """
    most = math.ceil(2 / share)
    found = valid_once(spark, folder).agg(
        F.count(F.lit(1)).alias("total"), F.call_function("approx_top_k", F.col("quote_key"), F.lit(most), F.lit(100 * most)).alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") > 0.75 * share * F.col("total")).select(
        F.col("item").alias("quote_key"), F.col("count").cast("double").alias("approx_messages"))


def failed_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination column: rows, filled rows and conversion failures."""
    rows = quote_sessions_batch(spark, folder)
    cols = [c.name for c in targets(spark, folder)]
    agg = rows.agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.col(f"`{c}`")).alias(f"filled::{c}") for c in cols],
        *[F.count(F.when(F.array_contains("failed_fields", c), 1)).alias(f"failed::{c}") for c in cols],
    )
    stacked = agg.select("sessions", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`filled::{c}`").alias("filled"),
                 F.col(f"`failed::{c}`").alias("failed")) for c in cols
    ])).alias("_c"))
    return stacked.select(
        "_c.column_name", "sessions", "_c.filled", "_c.failed",
        F.when(F.col("sessions") > 0, F.col("_c.filled") / F.col("sessions")).alias("fill_ratio"),
    )


def schema_drift_daily(spark: SparkSession, folder: str, lateness_seconds: int = 120) -> DataFrame:
    """Unknown fields per UTC day, in messages that a streaming run with the given lateness keeps."""
    # Written, as the order of receipt is read twice.
    split = settled(split_fields(spark, folder).drop("kept"), "unknown-fields")
    fields = received_before_max(split, "publish_time", "first_received_at", "msg_id")
    day = F.to_date("publish_time")
    closed = F.date_add(day, 1).cast("timestamp") + F.make_interval(secs=F.lit(lateness_seconds)) < F.col("max_before")
    kept = fields.where(~F.coalesce(closed, F.lit(False)))
    return kept.select(day.alias("day"), "msg_id", "quote_key", F.explode("dropped").alias("field_name")).groupBy("day", "field_name").agg(
        F.count_distinct("msg_id").alias("messages"), F.count_distinct("quote_key").alias("quotes")
    )


def message_rate_per_minute(spark: SparkSession, folder: str, lateness_seconds: int = 120) -> DataFrame:
    """Messages per publish minute (all, valid, rejected, active quotes),
    counting only messages a streaming run with the given lateness keeps."""
    d = decoded_once(spark, folder).select(
        "msg_id", "publish_time", F.col("first_received_at").alias("received_at"), "reason", "quote_key"
    )
    m = received_before_max(d, "publish_time", "received_at", "msg_id")
    win = F.date_trunc("minute", "publish_time")
    win_close = win + F.make_interval(secs=F.lit(60 + lateness_seconds))
    kept = m.where(F.col("max_before").isNull() | ~(win_close < F.col("max_before")))
    valid = F.col("reason").isNull()
    return kept.groupBy(win.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(~valid, 1)).alias("rejected"),
        F.count_distinct(F.when(valid, F.col("quote_key"))).alias("quotes"),
    )


def rejects_by_reason_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per hour, reason and source."""
    d = decoded_once(spark, folder).where(F.col("reason").isNotNull())
    return d.groupBy(
        F.date_trunc("hour", "publish_time").alias("hour"), "reason",
        F.col("attributes").getItem("source").alias("source"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: messages delivered more than once and how late copies came."""
    m = stored_messages(spark, folder).select(
        "msg_id", "received_at", F.col("attributes").getItem("source").alias("source")
    )
    per_msg = m.groupBy("msg_id").agg(
        F.any_value("source").alias("source"), F.count(F.lit(1)).alias("_copies"),
        ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / F.lit(float(MICROS))).alias("_spread"),
    )
    return per_msg.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("repeated"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.coalesce(F.max("_spread"), F.lit(0.0)).alias("max_copy_delay_seconds"),
    )


def delivery_delay_hourly(spark: SparkSession, folder: str, lateness_seconds: int = 120) -> DataFrame:
    """Hourly delivery delay and messages too late for the session job."""
    d = _delays(spark, folder)
    late = late_messages(spark, folder).select("msg_id", F.lit(1).alias("_late"))
    j = d.join(late, "msg_id", "left")
    return j.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > lateness_seconds, 1)).alias("over_lateness"),
        F.count("_late").alias("late"),
    )


def hot_keys_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k quotes with the most valid messages, with their share and sessions.

    Per-key counts are partial aggregates; the top-k is taken over the
    per-key table, never over raw messages.
    """
    # Written, as it is read three times.
    valid = settled(valid_once(spark, folder).select("msg_id", "publish_time", "quote_key"), "valid")
    counts = valid.groupBy("quote_key").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).first()[0] or 0
    top = counts.orderBy(F.col("messages").desc(), F.col("quote_key").asc()).limit(k)
    sessions = session_table(
        valid.join(top.select("quote_key"), "quote_key", "left_semi"), 300
    ).groupBy("quote_key").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.orderBy(F.col("messages").desc(), F.col("quote_key").asc())
    return top.join(sessions, "quote_key", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "quote_key", "messages",
        (F.col("messages") / F.lit(float(total) if total else None)).alias("share"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
    )


def key_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes whose key arrives both as a JSON number and as text."""
    d = decoded_once(spark, folder).where(F.col("quote_key").isNotNull())
    d = settled(d.select("msg_id", "publish_time", "quote_key", "key_kind", "reason"), "keys")
    kinds = d.groupBy("quote_key").agg(
        F.count(F.when(F.col("key_kind") == "number", 1)).alias("number_messages"),
        F.count(F.when(F.col("key_kind") == "string", 1)).alias("string_messages"),
        F.count(F.when(~F.col("key_kind").isin("number", "string"), 1)).alias("other_messages"),
    )
    n_kinds = (
        (F.col("number_messages") > 0).cast("int") + (F.col("string_messages") > 0).cast("int")
        + (F.col("other_messages") > 0).cast("int")
    )
    conflicts = kinds.where(n_kinds > 1)
    valid = d.where(F.col("reason").isNull()).select("msg_id", "publish_time", "quote_key")
    sessions = session_table(valid.join(conflicts.select("quote_key"), "quote_key", "left_semi"), 300).groupBy(
        "quote_key"
    ).agg(F.count(F.lit(1)).alias("sessions"))
    return conflicts.join(sessions, "quote_key", "left").select(
        "quote_key", "number_messages", "string_messages", "other_messages",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
    )


def sessions_by_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions per channel, with accepted and priced counts."""
    rows = quote_sessions_batch(spark, folder, only=["quoteId", "channel", "accepted", "premium"])
    return rows.groupBy(F.to_date("session_start").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("quoteId").alias("quotes"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count("premium").alias("priced"),
    )


STATE_COLUMNS = ["email", "names", "age", "premium", "accepted", "birthDate", "channel"]


def current_quote_state(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only destination folded into one current row per quote."""
    rows = read_table(spark, folder, "quote_rows")

    def newest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("processDatetime"))).alias(c)

    return rows.groupBy("quoteId").agg(
        F.max("processDatetime").alias("last_processed"), F.count(F.lit(1)).alias("n_rows"),
        *[newest(c) for c in STATE_COLUMNS],
    )


def append_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the batch job's rows to a copy of the destination table and
    return the whole table afterwards (old rows kept, new columns null)."""
    columns = targets(spark, folder)
    dest = new_run_dir(spark, "destination")
    # The stored rows are the table as it stands, under its older schema.
    read_table(spark, folder, "quote_rows").write.mode("append").parquet(dest)
    append_rows(quote_sessions_batch(spark, folder), dest, columns)
    return read_destination(spark, dest, columns)


# Reference SQL (DuckDB, tables as views): redelivered copies per source.
REDELIVERY_REPORT_SQL = """
WITH m AS (
  SELECT msg_id, any_value(map_extract(attributes, 'source')[1]) AS source, count(*) AS copies,
         (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread
  FROM quote_messages GROUP BY msg_id
)
SELECT source, CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies, coalesce(max(spread), 0.0) AS max_copy_delay_seconds
FROM m GROUP BY source
"""

# Reference SQL (DuckDB): the destination folded to one current row per quote
# (newest non-null value per column; ties at the newest stamp are left open).
CURRENT_QUOTE_STATE_SQL = """
SELECT quoteId, max(processDatetime) AS last_processed, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max(email, processDatetime) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(names, processDatetime) FILTER (WHERE names IS NOT NULL) AS names,
       arg_max(age, processDatetime) FILTER (WHERE age IS NOT NULL) AS age,
       arg_max(premium, processDatetime) FILTER (WHERE premium IS NOT NULL) AS premium,
       arg_max(accepted, processDatetime) FILTER (WHERE accepted IS NOT NULL) AS accepted,
       arg_max(birthDate, processDatetime) FILTER (WHERE birthDate IS NOT NULL) AS birthDate,
       arg_max(channel, processDatetime) FILTER (WHERE channel IS NOT NULL) AS channel
FROM quote_rows GROUP BY quoteId
"""
