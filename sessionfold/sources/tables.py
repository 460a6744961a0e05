"""Small configuration tables: the destination schema and protection rules.

Both are fixed, tiny tables (tens of rows) that decide the *shape* of the
plan: which columns to extract, convert and protect. They are read once when
the plan is built, as the destination catalog would be, and never grow with
the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sessionfold.functions.coerce import SPARK_TYPES

# Fields the job removes from every message before projecting.
CONTROL_FIELDS = ("event", "timestamp")
# Column stamped with the processing clock.
STAMP_COLUMN = "processDatetime"
# The session key field.
KEY_FIELD = "quoteId"


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type_name: str
    mode: str
    ordinal: int

    @property
    def spark_type(self) -> str | None:
        return SPARK_TYPES.get(self.type_name.upper())


def target_columns(schema_table: DataFrame) -> list[TargetColumn]:
    """The destination columns in ordinal order (a fixed, small table)."""
    rows = schema_table.orderBy("ordinal").collect()
    return [TargetColumn(r["column_name"], r["type_name"], r["mode"], int(r["ordinal"])) for r in rows]
