"""Latest non-empty value per session and field.

Within a session, each field takes its value from the last event (by event
time, then id) where it is not empty (JSON null, ``""`` or ``"null"``).
Empty values never erase real ones; zero, false, blank strings and empty
containers are values. Objects and arrays are taken whole (no deep merge).

``max_by`` keyed on ``(time, id)`` is a mergeable aggregate: Spark computes
it partially on each map task before the shuffle, so a huge session (a key
that never pauses) is reduced to one row per task before it moves, and the
result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionfold.functions.jsonvals import is_empty_for_merge


def _order(nonempty: Column, id_col: str) -> Column:
    return F.when(nonempty, F.struct(F.col("_t"), F.col(id_col)))


def latest_fields(obj: Column, fields: list[str], id_col: str = "msg_id") -> list[Column]:
    """Aggregates for a wide merge: per field ``f`` the columns ``f`` (latest
    non-empty variant, null when always empty) and ``has::f`` (carried by
    some event)."""
    out = []
    for f in fields:
        v = obj.getItem(f)
        nonempty = v.isNotNull() & ~is_empty_for_merge(v)
        out.append(F.max_by(v, _order(nonempty, id_col)).alias(f))
        out.append(F.max(v.isNotNull()).alias(f"has::{f}"))
    return out


def merge_long(
    assigned: DataFrame, keys: list[str], fields: list[str] | None = None,
    exclude: tuple[str, ...] = ("event", "timestamp"), id_col: str = "msg_id",
) -> DataFrame:
    """One row per session and field carried: ``field``, ``value`` (variant,
    null when every occurrence was empty) and ``from_id``."""
    exploded = assigned.select(*keys, "_t", id_col, F.explode(F.col("obj")).alias("field", "v"))
    cond = ~F.col("field").isin(*exclude)
    if fields is not None:
        cond = cond & F.col("field").isin(*fields)
    exploded = exploded.where(cond)
    nonempty = ~is_empty_for_merge(F.col("v"))
    best = F.max_by(F.struct(F.col("v").alias("value"), F.col(id_col).alias("from_id")), _order(nonempty, id_col))
    return exploded.groupBy(*keys, "field").agg(best.alias("_best")).select(
        *keys, "field", F.col("_best.value").alias("value"), F.col("_best.from_id").alias("from_id")
    )


def merged_objects(long: DataFrame, keys: list[str]) -> DataFrame:
    """Fold :func:`merge_long` rows into one JSON object per session.

    The fields of one session are bounded by the distinct field names, so
    the per-session list stays small however many events the session has.
    """
    return long.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("merged_map"),
    )
