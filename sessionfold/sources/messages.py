"""Message sources: stored message files read in batch or as a stream.

Messages are read with a declared schema (never inferred), so a stream and a
batch over the same files see the same columns and types. The job's message
shape is ``(value binary, event_time timestamp, seq bigint)``; transport
attributes and the receipt time ride along where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """All stored message rows, copies included, with the declared schema."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer partitions.

    A large input already has many more scan partitions than cores, so this
    never adds a shuffle there; a small file in one row group would
    otherwise be decoded by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same rows as a stream: files are taken in the order they arrive."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_job_messages(messages: DataFrame) -> DataFrame:
    """Project stored rows to the job's message shape."""
    return messages.select(
        F.col("payload").alias("value"),
        F.col("publish_time").alias("event_time"),
        F.col("msg_id").alias("seq"),
    )


def first_receipts(messages: DataFrame) -> DataFrame:
    """One row per msg_id, at its first receipt, with the number of copies.

    Copies share all columns but the receipt time, so any copy's will do. Decode
    messages before this: then only the columns that a job needs are shuffled,
    and never whole bodies.
    """
    shared = [c for c in messages.columns if c not in ("msg_id", "received_at")]
    return messages.groupBy("msg_id").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in shared])
