"""The current state of every quote, kept up to date one day at a time.

The state of a quote is, for each column, its newest known value with the time it
dates from. Of two states the newer values win, so states can be folded in any
order, and twice, without a change. The stored table makes use of that: a day's
sessions are folded to one row for each quote and appended, which touches nothing
else, and readers fold a quote's few rows. ``compacted`` folds them for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.conf import new_run_dir
from sessionfold.plans.common import read_table, targets
from sessionfold.plans.job import quote_sessions_batch
from sessionfold.sources.sinks import settled
from sessionfold.sources.tables import CONTROL_FIELDS, KEY_FIELD, STAMP_COLUMN


def folded(states: DataFrame) -> DataFrame:
    """One state per quote: for each column the greatest of (source, time, value)."""
    return states.groupBy(KEY_FIELD).agg(*[F.max(c).alias(c) for c in states.columns if c != KEY_FIELD])


def states_of(rows: DataFrame, columns: dict[str, str], at: Column, from_sessions: bool) -> DataFrame:
    """Rows as states of ``columns`` (name to type); sessions are newer than stored rows."""
    def dated(name: str, kind: str) -> Column:
        value = F.col(name).cast(kind) if name in rows.columns else F.lit(None).cast(kind)
        return F.when(value.isNotNull(), F.struct(F.lit(from_sessions).alias("session"), at.alias("at"), value.alias("value"))).alias(name)

    last = at if from_sessions else F.lit(None).cast("timestamp")
    return folded(rows.select(
        KEY_FIELD, *[dated(*c) for c in columns.items()], last.alias("last_session"), F.lit(not from_sessions).alias("stored")))


def merge_into(state: str, states: DataFrame) -> None:
    """Merge folded states into the table at ``state``, creating it if needed."""
    states.write.mode("append").parquet(state)


def current(spark: SparkSession, state: str, columns: Sequence[str]) -> DataFrame:
    """One row per quote: its newest values, last session, and what sessions changed."""
    change = F.when(~F.col("stored"), "new").when(F.col("last_session").isNull(), "same").otherwise("updated")
    return folded(spark.read.parquet(state)).select(KEY_FIELD, *[F.col(f"{c}.value").alias(c) for c in columns], "last_session", change.alias("change"))


def compacted(spark: SparkSession, state: str, target: str) -> None:
    """Write the table at ``state`` to the new folder ``target`` with one row per quote."""
    folded(spark.read.parquet(state)).write.parquet(target)


def upsert_quote_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state after the stored rows and each UTC day of sessions were merged in."""
    columns = {c.name: c.spark_type for c in targets(spark, folder) if c.name not in (KEY_FIELD, STAMP_COLUMN, *CONTROL_FIELDS)}
    state = f"{new_run_dir(spark, 'state')}/rows"
    stored = read_table(spark, folder, "quote_rows")
    merge_into(state, states_of(stored, columns, F.col(STAMP_COLUMN).cast("timestamp"), from_sessions=False))
    sessions = settled(quote_sessions_batch(spark, folder).withColumn("day", F.to_date("session_start")), "sessions", by="day")
    for row in sessions.select("day").distinct().orderBy("day").collect():
        merge_into(state, states_of(sessions.where(F.col("day") == F.lit(row["day"])), columns, F.col("session_start"), from_sessions=True))
    return current(spark, state, list(columns))
