"""Shared building blocks of the quote jobs: table access and job settings.

Every job takes the folder holding the tables as an argument and reads
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.conf import apply_job_conf
from sessionfold.functions.crypto import Cipher
from sessionfold.functions.jsonvals import as_object
from sessionfold.operators.decode import decode_messages
from sessionfold.operators.protect import QUOTE_PII_FIELDS
from sessionfold.operators.sessions import assign_sessions
from sessionfold.sources.messages import first_receipts, read_message_table
from sessionfold.sources.tables import target_columns

# AES-128 key and IV that protect the sample quote tables (test values, not
# secrets), and the key those tables were protected with before rotation.
SAMPLE_KEY = "0123456789abcdef"
SAMPLE_IV = "fedcba9876543210"
RETIRED_KEY = "k3y-r0tat10n-old"
# Processing clock of reproducible sample runs.
SAMPLE_CLOCK = dt.datetime(2024, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class JobSettings:
    """Parameters of the quote session job."""

    cipher: Cipher
    key_field: str = "quoteId"
    gap_seconds: int = 300
    protected: tuple[str, ...] = tuple(QUOTE_PII_FIELDS)
    rule_set: str | None = "quotes_default"
    # The processing clock; the current time where it is None.
    clock: dt.datetime | None = None
    bucket_seconds: int | None = None

    @property
    def lateness(self) -> int:
        """Allowed lateness in seconds: half the gap, two minutes at most."""
        return min(self.gap_seconds // 2, 120)


# What the sample tables were written with.
SAMPLE_SETTINGS = JobSettings(Cipher(SAMPLE_KEY, SAMPLE_IV), clock=SAMPLE_CLOCK)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_message_table(spark, table_path(folder, "quote_messages"))


def decoded_once(spark: SparkSession, folder: str, literal_repair: bool = False) -> DataFrame:
    """One decoded row per msg_id, at its first receipt.

    Fields are taken apart after the shuffle: each then carries all field names of its message.
    """
    decoded = decode_messages(stored_messages(spark, folder), literal_repair=literal_repair)
    return first_receipts(decoded.drop("obj")).withColumn("obj", as_object(F.col("value"))).select("msg_id", "first_received_at", "copies", *[c for c in decoded.columns if c not in ("msg_id", "received_at")])


def valid_once(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages (keyed, non-blank key), one per msg_id."""
    return decoded_once(spark, folder).where(F.col("reason").isNull())


def targets(spark: SparkSession, folder: str):
    return target_columns(read_table(spark, folder, "quote_target_schema"))


def sessions_of(valid: DataFrame, gap_seconds: float = 300, bucket_seconds: int | None = None,
                drop_copies: bool = True) -> DataFrame:
    """Valid messages with ``session_start`` assigned per quote key."""
    # Fields cross the shuffle as one value, with one list of their names.
    whole = {"obj": F.to_variant_object("obj")} if "obj" in valid.columns else {}
    assigned = assign_sessions(valid.withColumns(whole), "quote_key", "publish_time", "msg_id", gap_seconds,
                               bucket_seconds=bucket_seconds, drop_copies=drop_copies)
    return assigned.withColumns({c: as_object(F.col(c)) for c in whole})


def session_table(valid: DataFrame, gap_seconds: float = 300, bucket_seconds: int | None = None) -> DataFrame:
    """One row per session: bounds, size, first and last message."""
    assigned = sessions_of(valid.select("msg_id", "publish_time", "quote_key"), gap_seconds, bucket_seconds)
    gap_us = int(round(gap_seconds * 1_000_000))
    return assigned.groupBy("quote_key", "session_start").agg(
        F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min_by("msg_id", F.struct("_t", "msg_id")).alias("first_msg_id"),
        F.max_by("msg_id", F.struct("_t", "msg_id")).alias("last_msg_id"),
        F.max("prev_gap_us").alias("_max_pause_us"),
    ).select(
        "quote_key", "session_start",
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        "n_messages", "first_msg_id", "last_msg_id",
        F.timestamp_micros("_last").alias("last_time"),
        "_max_pause_us",
    )
