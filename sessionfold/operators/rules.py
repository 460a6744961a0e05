"""Protection rule sets: a set's global mode with per-field overrides.

A rule names one field; its action overrides the set's mode when given.
Names are trimmed; blank names and names holding a list separator are
reported and never applied. Among rules for one name with different
actions, the largest rule id wins. A set with no usable name is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionfold.functions.text import trim_ws


def resolve_rules(rules: DataFrame) -> DataFrame:
    """One row per rule set and trimmed name: ``rule_set, field_name, action,
    status`` (``ok``, ``blank``, ``separator``), plus one ``no_fields`` row
    per set without an ``ok`` name."""
    named = rules.withColumn("field_name", trim_ws(F.col("field_name"))).withColumn(
        "action", F.coalesce(F.col("action"), F.col("mode"))
    )
    w = Window.partitionBy("rule_set", "field_name").orderBy(F.col("rule_id").desc())
    latest = named.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    status = (
        F.when(F.col("field_name") == "", F.lit("blank"))
        .when(F.col("field_name").rlike(r"[,|]"), F.lit("separator"))
        .otherwise(F.lit("ok"))
    )
    resolved = latest.select("rule_set", "field_name", "action", status.alias("status"))
    invalid = resolved.groupBy("rule_set").agg(F.max(F.col("status") == "ok").alias("_any_ok")).where(
        ~F.col("_any_ok")
    ).select(
        "rule_set",
        F.lit(None).cast("string").alias("field_name"),
        F.lit(None).cast("string").alias("action"),
        F.lit("no_fields").alias("status"),
    )
    return resolved.unionByName(invalid)


def rule_actions(rules: DataFrame, rule_set: str) -> dict[str, str]:
    """Usable ``name -> action`` of one rule set (a small, fixed table read
    when the plan is built). Raises when the set has no usable name."""
    rows = resolve_rules(rules).where((F.col("rule_set") == rule_set) & (F.col("status") == "ok")).collect()
    if not rows:
        raise ValueError(f"rule set {rule_set!r} has no usable field names")
    return {r["field_name"]: r["action"] for r in rows}


def protected_fields(rules: DataFrame, rule_set: str) -> list[str]:
    """Fields an encrypting rule set protects, sorted."""
    return sorted(n for n, a in rule_actions(rules, rule_set).items() if a == "encrypt")
