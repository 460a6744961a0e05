"""Per-field conversion reports and the destination-schema check.

Each ``coerce_*`` job converts one field of every valid message that carries
it, as the destination column of that type would receive it, and flags the
values that fail to convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.functions import coerce
from sessionfold.operators.barrier import materialize
from sessionfold.operators.conform import PROTECTABLE_TYPES
from sessionfold.operators.rules import protected_fields
from sessionfold.plans.common import read_table, valid_once
from sessionfold.plans.job import quote_sessions_batch
from sessionfold.sources.tables import CONTROL_FIELDS


def _field_values(spark: SparkSession, folder: str, field: str) -> DataFrame:
    v = valid_once(spark, folder).where(F.map_contains_key("obj", field))
    return materialize(v.select("msg_id", F.col("obj").getItem(field).alias("v")))


def coerce_field(spark: SparkSession, folder: str, field: str, type_name: str) -> DataFrame:
    """``msg_id, raw, value, failed`` for one field converted to one type."""
    vals = _field_values(spark, folder, field)
    out = coerce.converted(vals, "v", type_name, name="value")
    return out.select("msg_id", F.to_json("v").alias("raw"), "value", "failed")


def coerce_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid message and top-level field: is the value a null token?"""
    v = valid_once(spark, folder)
    e = v.select("msg_id", F.explode("obj").alias("field", "v")).where(~F.col("field").isin(*CONTROL_FIELDS))
    return e.select("msg_id", "field", coerce.is_null_token("v").alias("is_null_token"))


def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "age", "INTEGER")


def coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "accepted", "BOOLEAN")


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "birthDate", "DATE")


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "createdAt", "TIMESTAMP")


def coerce_datetime(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "localAt", "DATETIME")


def coerce_time(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "callTime", "TIME")


def coerce_string(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "channel", "STRING")


def coerce_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_field(spark, folder, "token", "BYTES")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """score as a double and premium as an exact decimal(38,9)."""
    score = coerce.converted(_field_values(spark, folder, "score"), "v", "FLOAT", name="value_double")
    score = score.select(
        "msg_id", F.lit("score").alias("field"), F.to_json("v").alias("raw"), "value_double",
        F.lit(None).cast("decimal(38,9)").alias("value_decimal"), "failed",
    )
    premium = coerce.converted(_field_values(spark, folder, "premium"), "v", "NUMERIC", name="value_decimal")
    premium = premium.select(
        "msg_id", F.lit("premium").alias("field"), F.to_json("v").alias("raw"),
        F.lit(None).cast("double").alias("value_double"), "value_decimal", "failed",
    )
    return score.unionByName(premium)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each merged, encrypted session as one destination row with its
    failed fields."""
    return quote_sessions_batch(spark, folder)


def stamp_process_time(spark: SparkSession, folder: str) -> DataFrame:
    """The processing stamp of each output row."""
    rows = quote_sessions_batch(spark, folder)
    return rows.select(F.col("quoteId").alias("quote_key"), "session_start", "processDatetime")


def validate_target_schema(spark: SparkSession, folder: str, rule_set: str = "quotes_default") -> DataFrame:
    """The destination schema checked before the job starts: Spark type per
    column, protected flag and status (``ok``, ``control``,
    ``unknown_type``, ``protected_not_text``)."""
    protected = protected_fields(read_table(spark, folder, "field_rules"), rule_set)
    schema = read_table(spark, folder, "quote_target_schema")
    mapping = F.create_map(*[x for k, v in coerce.SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))])
    spark_type = mapping.getItem(F.upper("type_name"))
    is_protected = F.col("column_name").isin(*protected)
    status = (
        F.when(spark_type.isNull(), F.lit("unknown_type"))
        .when(is_protected & ~F.upper("type_name").isin(*PROTECTABLE_TYPES), F.lit("protected_not_text"))
        .when(F.col("column_name").isin(*CONTROL_FIELDS), F.lit("control"))
        .otherwise(F.lit("ok"))
    )
    return schema.select(
        "column_name", spark_type.alias("spark_type"), is_protected.alias("protected"), status.alias("status")
    )
