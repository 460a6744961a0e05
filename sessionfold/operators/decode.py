"""Decode raw messages into keyed JSON events, or quarantine them with a reason.

Every step is a column expression evaluated where the message is read, before
any shuffle: unwrap the body, repair the JSON text, parse it (one more time
when it holds JSON text), and key it by the text of its top-level key field.
Rows that fail carry the first failing stage in ``reason``:

``empty``, ``bad_utf8``, ``bad_base64`` (unwrapping), ``bad_json``,
``not_object`` (parsing), ``no_key``, ``null_key`` (keying), ``blank_key``
(the key is one of the blank words, or the object has no keys).

Blank keys are dropped here, before grouping, so they never form a session
(and never form one huge hot group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionfold.functions.jsonvals import as_object, is_encoded, key_text, kind, parse_outer, unwrap_encoded
from sessionfold.functions.text import repair_json, repair_json_literal, with_unwrapped
from sessionfold.operators.barrier import materialize
from sessionfold.sources.tables import KEY_FIELD

# Key texts that mean "no key" (exact, case-sensitive).
BLANK_KEYS = ["", "null", "Null", "NONE", "None"]

REASONS = [
    "empty", "bad_utf8", "bad_base64", "bad_json", "not_object", "no_key", "null_key", "blank_key",
]


def decode_messages(messages: DataFrame, key: str = KEY_FIELD, literal_repair: bool = False) -> DataFrame:
    """Add decoding columns to stored message rows (copies are kept).

    Adds ``was_base64``, ``text``, ``repaired``, ``encoded`` (the JSON was a
    string holding JSON), ``value`` (variant), ``obj`` (``map<string,
    variant>``), ``key_kind`` (JSON type of the key), ``quote_key`` and
    ``reason`` (null for valid messages).
    """
    repair = repair_json_literal if literal_repair else repair_json
    # One column per step, each built on the previous column, so that the
    # optimizer never inlines (and repeats) an expensive step.
    df = with_unwrapped(messages)
    df = df.withColumn("repaired", repair(F.col("text")))
    df = df.withColumn("_outer", parse_outer(F.col("repaired")))
    df = df.withColumn("encoded", is_encoded(F.col("repaired"), F.col("_outer")))
    df = df.withColumn("value", unwrap_encoded(F.col("_outer"), F.col("encoded")))
    df = df.withColumn("obj", as_object(F.col("value")))
    df = df.withColumn("_key_value", F.col("obj").getItem(key))
    df = df.withColumn("key_kind", kind(F.col("_key_value")))
    df = df.withColumn("quote_key", key_text(F.col("_key_value")))
    reason = (
        F.when(F.col("unwrap_reason").isNotNull(), F.col("unwrap_reason"))
        .when(F.col("value").isNull(), F.lit("bad_json"))
        .when(F.col("obj").isNull(), F.lit("not_object"))
        .when(F.col("key_kind").isNull(), F.lit("no_key"))
        .when(F.col("key_kind") == "null", F.lit("null_key"))
        .when(F.col("quote_key").isin(*BLANK_KEYS) | (F.size("obj") == 0), F.lit("blank_key"))
    )
    return materialize(df.withColumn("reason", reason).drop("unwrap_reason", "_outer", "_key_value"))


def valid_events(decoded: DataFrame) -> DataFrame:
    """Messages that became keyed events with a usable key."""
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())
