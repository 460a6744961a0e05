"""Per-message jobs: decoding, repair, parsing, keying and field projection.

Each job reads the stored messages, counts copies of a msg_id once (at the
first receipt), and reports one stage of decoding as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.functions.jsonvals import sorted_keys
from sessionfold.functions.nested import nulls_to_empty as without_nulls
from sessionfold.functions.text import repair_json, repair_json_literal, with_unwrapped
from sessionfold.operators.barrier import materialize
from sessionfold.plans.common import decoded_once, stored_messages, targets, valid_once
from sessionfold.sources.messages import as_job_messages, first_receipts
from sessionfold.sources.tables import CONTROL_FIELDS


def unwrap_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each message body as text: strict UTF-8, base64-decoded once when it
    does not start with a brace; the reason when it cannot be decoded."""
    unwrapped = materialize(with_unwrapped(stored_messages(spark, folder)).select(
        "msg_id", "received_at", "was_base64", "text", F.col("unwrap_reason").alias("reason")))
    return first_receipts(unwrapped).select("msg_id", "was_base64", "text", "reason")


def repair_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired text of every decodable message and whether repair changed it."""
    u = unwrap_payloads(spark, folder).where(F.col("text").isNotNull())
    r = materialize(u.select("msg_id", "text", repair_json(F.col("text")).alias("repaired")))
    return r.select("msg_id", "repaired", (F.col("repaired") != F.col("text")).alias("changed"))


def repair_json_literal_report(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy repair of every decodable message, and where it differs
    from the quote-aware repair."""
    u = unwrap_payloads(spark, folder).where(F.col("text").isNotNull())
    r = materialize(u.select(
        "msg_id",
        repair_json_literal(F.col("text")).alias("repaired"),
        repair_json(F.col("text")).alias("_aware"),
    ))
    return r.select("msg_id", "repaired", (F.col("repaired") != F.col("_aware")).alias("differs"))


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose repaired text holds a JSON object (directly or as JSON
    text inside a JSON string): its sorted top-level keys and the object."""
    d = decoded_once(spark, folder).where(F.col("obj").isNotNull())
    keys = sorted_keys(F.col("obj"))
    return d.select(
        "msg_id", "publish_time", keys.alias("field_names"), F.size(keys).alias("n_fields"),
        F.to_json("value").alias("payload"),
    )


def parse_encoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose JSON was a string holding an object, and that object's keys."""
    d = decoded_once(spark, folder).where(F.col("obj").isNotNull() & F.col("encoded"))
    keys = sorted_keys(F.col("obj"))
    return d.select(
        "msg_id", F.col("was_base64").alias("outer_base64"), keys.alias("field_names"),
        F.size(keys).alias("n_fields"),
    )


def nulls_to_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Every null and null-like string at any depth of each parsed object
    rewritten as the empty string, with the number of values replaced."""
    d = decoded_once(spark, folder).where(F.col("obj").isNotNull()).select("msg_id", "value")
    w = materialize(d.select("msg_id", without_nulls(F.col("value")).alias("w")))
    return w.select("msg_id", F.col("w.json").alias("cleaned"), F.col("w.n").alias("n_replaced"))


def key_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages keyed by the text of their top-level quoteId."""
    d = decoded_once(spark, folder).where(F.col("quote_key").isNotNull())
    return d.select("msg_id", "publish_time", "quote_key")


def drop_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed messages whose key is not blank: the valid messages."""
    return valid_once(spark, folder).select("msg_id", "publish_time", "quote_key")


def _without_control(obj_keys):
    return F.array_sort(F.array_distinct(F.filter(obj_keys, lambda k: ~k.isin(*CONTROL_FIELDS))))


def drop_control_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages' top-level keys without the control fields."""
    v = valid_once(spark, folder)
    keys = F.map_keys("obj")
    removed = F.size(F.filter(F.array_distinct(keys), lambda k: k.isin(*CONTROL_FIELDS)))
    return v.select("msg_id", _without_control(keys).alias("field_names"), removed.alias("removed"))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages with the names of fields that the destination has (``kept``) and lacks (``dropped``)."""
    known = [c.name for c in targets(spark, folder)]
    v = valid_once(spark, folder)
    names = _without_control(F.map_keys("obj"))
    return v.select(
        "msg_id", "publish_time", "first_received_at", "quote_key",
        F.filter(names, lambda k: k.isin(*known)).alias("kept"),
        F.filter(names, lambda k: ~k.isin(*known)).alias("dropped"),
    )


def project_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message's fields split into those the destination has and
    those it lacks (case-sensitive)."""
    return split_fields(spark, folder).select("msg_id", "kept", "dropped")


def unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift: fields arriving in valid messages that the destination lacks."""
    p = split_fields(spark, folder).select("msg_id", "publish_time", "quote_key", F.explode("dropped").alias("field_name"))
    return p.groupBy("field_name").agg(
        F.count_distinct("msg_id").alias("messages"),
        F.count_distinct("quote_key").alias("quotes"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored message rows in the job's message shape, copies included."""
    return as_job_messages(stored_messages(spark, folder))


def read_with_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with their transport attributes kept beside the key."""
    d = decoded_once(spark, folder)
    return d.select(
        "msg_id", "attributes",
        F.col("attributes").getItem("source").alias("source"),
        F.col("attributes").getItem("contentEncoding").alias("content_encoding"),
        "quote_key",
    )


def rejected_messages(spark: SparkSession, folder: str, keep_payload: bool = False) -> DataFrame:
    """Quarantine: messages that cannot become valid keyed events, with the
    first failing stage. The payload holds plaintext, so it is only kept
    when asked for."""
    d = decoded_once(spark, folder).where(F.col("reason").isNotNull())
    cols = ["msg_id", "publish_time", F.col("attributes").getItem("source").alias("source"), "reason"]
    if keep_payload:
        cols.append("payload")
    return d.select(*cols)


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per msg_id at its first receipt, with its copy count."""
    return first_receipts(stored_messages(spark, folder)).select(
        "msg_id", "publish_time", "first_received_at", "copies", "payload"
    )


# Reference SQL (DuckDB, tables as views): one row per msg_id at its first
# receipt, with the number of stored copies.
DEDUPE_MESSAGES_SQL = """
SELECT msg_id, any_value(publish_time) AS publish_time, min(received_at) AS first_received_at,
       CAST(count(*) AS BIGINT) AS copies, any_value(payload) AS payload
FROM quote_messages GROUP BY msg_id
"""

# Reference SQL (DuckDB): stored rows in the job's message shape.
READ_MESSAGES_SQL = """
SELECT payload AS value, publish_time AS event_time, msg_id AS seq FROM quote_messages
"""
