"""Helpers over parsed JSON values (Spark ``VARIANT``).

Messages are parsed once into a variant and cast to ``map<string, variant>``
so that top-level fields are looked up by exact, case-sensitive name. These
helpers classify a value and render it as text the way the destination
expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionfold.functions.text import WHITE_SPACE, trim_ws

OBJECT_MAP = "map<string,variant>"
# JSON types by the first letters of Spark's type names; all others are numbers.
KINDS = {"ST": "string", "OB": "object", "AR": "array", "BO": "boolean", "VO": "null"}


def parse_outer(text: Column) -> Column:
    """The first complete JSON value of the text (trailing text ignored)."""
    return F.try_parse_json(text)


def is_encoded(text: Column, outer: Column) -> Column:
    """True when a text was parsed to a JSON string (that may hold JSON)."""
    return outer.isNotNull() & F.coalesce(F.startswith(F.ltrim(text, F.lit(WHITE_SPACE)), F.lit('"')), F.lit(False))


def unwrap_encoded(outer: Column, encoded: Column) -> Column:
    """A JSON string's content parsed once more (without repair)."""
    return F.when(encoded, F.try_parse_json(outer.cast("string"))).otherwise(outer)


def as_object(v: Column) -> Column:
    """The value as ``map<string, variant>``, or null when it is not an object."""
    return v.try_cast(OBJECT_MAP)


def kind(v: Column) -> Column:
    """JSON type of a value: null, string, number, boolean, object or array.

    SQL NULL (an absent field) gives SQL NULL.
    """
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return F.when(v.isNotNull(), F.coalesce(kinds[F.substring(F.schema_of_variant(v), 1, 2)], F.lit("number")))


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def string_value(v: Column) -> Column:
    """The content of a JSON string (other values give their JSON text)."""
    return v.cast("string")


def is_empty_for_merge(v: Column) -> Column:
    """Empty for the latest-value merge: JSON null, ``""`` or ``"null"``, exactly.

    Zero, false, empty containers and blank strings are values.
    """
    # No number, boolean or container has such a text.
    return F.is_variant_null(v) | string_value(v).isin("", "null")


def is_null_token(v: Column) -> Column:
    """Null for every target type: JSON null, or a string that trimmed of
    white space and lower-cased is ``''``, ``'null'`` or ``'none'``."""
    return F.is_variant_null(v) | F.lower(trim_ws(string_value(v))).isin("", "null", "none")


def value_text(v: Column) -> Column:
    """Text of a value as destination STRING columns receive it.

    A string as is, an integer as its digits, booleans as ``True``/``False``,
    objects and arrays as compact JSON, JSON null as SQL NULL.
    """
    j = F.to_json(v)
    return (
        F.when(is_string(v), string_value(v))
        .when(j == "true", F.lit("True"))
        .when(j == "false", F.lit("False"))
        .when(j == "null", F.lit(None).cast("string"))
        .otherwise(j)
    )


def key_text(v: Column) -> Column:
    """Text of a key value: strings as is, numbers as JSON digits,
    booleans as ``true``/``false``, containers as compact JSON."""
    j = F.to_json(v)
    return (
        F.when(is_string(v), string_value(v))
        .when(j == "null", F.lit(None).cast("string"))
        .otherwise(j)
    )


def sorted_keys(obj: Column) -> Column:
    """Distinct top-level keys sorted by code point."""
    return F.array_sort(F.array_distinct(F.map_keys(obj)))


def sql_string(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def kind_sql(x: str) -> str:
    """JSON type of a variant expression as SQL (SQL NULL stays NULL)."""
    kinds = ", ".join(sql_string(k) for pair in KINDS.items() for k in pair)
    return f"CASE WHEN {x} IS NOT NULL THEN coalesce(map({kinds})[substr(schema_of_variant({x}), 1, 2)], 'number') END"
