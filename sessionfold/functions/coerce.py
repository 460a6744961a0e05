"""Schema-driven conversion of JSON values to destination column types.

Each converter takes a parsed JSON value (a variant; SQL NULL when the field
is absent) and returns the converted column. The shared rule first: JSON
null and strings that, trimmed of white space and lower-cased, are ``''``,
``'null'`` or ``'none'`` give NULL without counting as a failure
(:func:`failed` tells the two apart).

Converters are generated as SQL expressions over a column name and handed to
Spark in one call each, so wide destination schemas plan quickly; at run
time they are ordinary built-in expressions inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionfold.functions.jsonvals import ident, kind_sql, sql_string
from sessionfold.functions.text import WHITE_SPACE

# Decimal number text: sign, digits, optional fraction, optional exponent.
NUMBER_RE = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

# Spanish and English words read as true (lower-cased, not trimmed).
TRUE_WORDS = ["true", "1", "yes", "si", "sí"]

# Destination type names and the Spark type each one becomes.
SPARK_TYPES = {
    "STRING": "string",
    "TIME": "string",
    "JSON": "string",
    "RECORD": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "NUMERIC": "decimal(38,9)",
    "BIGNUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
    "BYTES": "binary",
}

# Date layouts in use: regex with year, month and day groups, and the
# group numbers of year, month and day.
DATE_LAYOUTS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3)),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", (3, 2, 1)),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 2, 1)),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", (1, 2, 3)),
]
# ISO 8601: date, or date and time with 'T' or a space, optional seconds and
# fraction, optional Z or +hh:mm offset.
ISO_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
# Fallback date-time layouts with 1- or 2-digit fields (year, month, day,
# hour, minute, second, fraction groups), read as UTC.
DATETIME_LAYOUTS = [
    r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})()$",
    r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})()$",
    r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})$",
]


def _lit(s: str) -> str:
    return sql_string(s)


class Refs:
    """SQL names of a value and its prepared parts (see :func:`with_prepared`)."""

    def __init__(self, prefix: str):
        self.v = ident(f"{prefix}")
        self.k, self.s, self.j, self.t, self.nt, self.n, self.d = (ident(f"{prefix}::{part}") for part in PARTS)


# What converters read of a value, each built on those before it: JSON type,
# string content, JSON text of anything else, trimmed string content, whether it
# is a null token, its text if that is a number, and the day part of a string.
PARTS: dict[str, Callable[[Refs], str]] = {
    "kind": lambda r: kind_sql(r.v),
    "str": lambda r: f"CASE WHEN {r.k} = 'string' THEN CAST({r.v} AS STRING) END",
    "json": lambda r: f"CASE WHEN {r.k} <> 'string' THEN to_json({r.v}) END",
    "trim": lambda r: f"btrim({r.s}, {_lit(WHITE_SPACE)})",
    "nulltoken": lambda r: f"coalesce({r.k} = 'null' OR lower({r.t}) IN ('', 'null', 'none'), false)",
    "number": lambda r: f"CASE WHEN {r.k} IN ('string', 'number') AND coalesce({r.t}, {r.j}) RLIKE {_lit(NUMBER_RE)} THEN coalesce({r.t}, {r.j}) END",
    "day": lambda r: f"substring_index(substring_index({r.s}, 'T', 1), ' ', 1)",
}


def null_token_sql(v: str) -> str:
    trimmed = f"lower(btrim(CAST({v} AS STRING), {_lit(WHITE_SPACE)}))"
    return f"({v} IS NOT NULL AND (is_variant_null({v}) OR {trimmed} IN ('', 'null', 'none')))"


def _bool_number(r: Refs, one: str, zero: str) -> str:
    return f"WHEN {r.j} = 'true' THEN {one} WHEN {r.j} = 'false' THEN {zero}"


def integer_sql(r: Refs) -> str:
    whole = f"substring_index({r.n}, '.', 1)"
    plain = f"try_cast(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS BIGINT)"
    scientific = f"try_cast(try_cast({r.n} AS DECIMAL(38,18)) AS BIGINT)"
    return (
        f"CASE WHEN {r.nt} THEN CAST(NULL AS BIGINT) {_bool_number(r, 'CAST(1 AS BIGINT)', 'CAST(0 AS BIGINT)')} "
        f"WHEN contains(lower({r.n}), 'e') THEN {scientific} ELSE {plain} END"
    )


def double_sql(r: Refs) -> str:
    return (
        f"CASE WHEN {r.nt} THEN CAST(NULL AS DOUBLE) {_bool_number(r, 'CAST(1 AS DOUBLE)', 'CAST(0 AS DOUBLE)')} "
        f"ELSE try_cast({r.n} AS DOUBLE) END"
    )


def decimal_sql(r: Refs, precision: int = 38, scale: int = 9) -> str:
    t = f"DECIMAL({precision},{scale})"
    return (
        f"CASE WHEN {r.nt} THEN CAST(NULL AS {t}) {_bool_number(r, f'CAST(1 AS {t})', f'CAST(0 AS {t})')} "
        f"ELSE try_cast({r.n} AS {t}) END"
    )


def boolean_sql(r: Refs) -> str:
    words = ", ".join(_lit(w) for w in TRUE_WORDS)
    return (
        f"CASE WHEN {r.nt} THEN CAST(NULL AS BOOLEAN) "
        f"WHEN {r.k} = 'boolean' THEN {r.j} = 'true' "
        f"WHEN {r.k} = 'string' THEN lower({r.s}) IN ({words}) "
        f"WHEN {r.k} = 'number' THEN coalesce(try_cast({r.j} AS DOUBLE) <> 0, true) "
        f"WHEN {r.k} = 'object' THEN {r.j} <> '{{}}' "
        f"WHEN {r.k} = 'array' THEN {r.j} <> '[]' END"
    )


def date_text_sql(s: str) -> str:
    """``yyyy-MM-dd`` text of the first date layout that gives a real date."""
    candidates = []
    for pattern, (y, m, d) in DATE_LAYOUTS:
        p = _lit(pattern)
        text = (
            f"concat_ws('-', regexp_extract({s}, {p}, {y}), lpad(regexp_extract({s}, {p}, {m}), 2, '0'), "
            f"lpad(regexp_extract({s}, {p}, {d}), 2, '0'))"
        )
        candidates.append(f"CASE WHEN {s} RLIKE {p} THEN try_cast({text} AS DATE) END")
    return f"coalesce({', '.join(candidates)})"


def date_sql(r: Refs) -> str:
    return f"CASE WHEN {r.nt} THEN CAST(NULL AS DATE) ELSE {date_text_sql(r.d)} END"


def _local_sql(s: str) -> str:
    """Zoneless date-time of the first fitting layout (ISO, then fallbacks)."""
    iso = _lit(ISO_RE)
    iso_local = (
        f"concat(regexp_extract({s}, {iso}, 1), ' ', "
        f"CASE WHEN regexp_extract({s}, {iso}, 2) = '' THEN '00:00' ELSE regexp_extract({s}, {iso}, 2) END, "
        f"CASE WHEN regexp_extract({s}, {iso}, 3) = '' THEN ':00' ELSE regexp_extract({s}, {iso}, 3) END)"
    )
    candidates = [f"CASE WHEN {s} RLIKE {iso} THEN try_cast({iso_local} AS TIMESTAMP_NTZ) END"]
    for pattern in DATETIME_LAYOUTS:
        p = _lit(pattern)
        g = [f"lpad(regexp_extract({s}, {p}, {i}), 2, '0')" for i in range(2, 7)]
        local = (
            f"concat(regexp_extract({s}, {p}, 1), '-', {g[0]}, '-', {g[1]}, ' ', {g[2]}, ':', {g[3]}, ':', "
            f"{g[4]}, regexp_extract({s}, {p}, 7))"
        )
        candidates.append(f"CASE WHEN {s} RLIKE {p} THEN try_cast({local} AS TIMESTAMP_NTZ) END")
    candidates.append(f"CAST({date_text_sql(s)} AS TIMESTAMP_NTZ)")
    return f"coalesce({', '.join(candidates)})"


def _offset_seconds_sql(s: str) -> str:
    """Seconds east of UTC of a written ISO offset (0 for Z or none)."""
    iso = _lit(ISO_RE)
    off = f"regexp_extract({s}, {iso}, 4)"
    return (
        f"CASE WHEN {s} RLIKE {iso} AND {off} NOT IN ('', 'Z') THEN "
        f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INT) * 3600 + CAST(substr({off}, 5, 2) AS INT) * 60) ELSE 0 END"
    )


def timestamp_sql(r: Refs) -> str:
    local = _local_sql(r.t)
    instant = f"timestamp_seconds(0) + (({local}) - TIMESTAMP_NTZ'1970-01-01 00:00:00') - make_interval(0, 0, 0, 0, 0, 0, {_offset_seconds_sql(r.t)})"
    return f"CASE WHEN {r.nt} THEN CAST(NULL AS TIMESTAMP) ELSE {instant} END"


def datetime_sql(r: Refs) -> str:
    return f"CASE WHEN {r.nt} THEN CAST(NULL AS TIMESTAMP_NTZ) ELSE {_local_sql(r.t)} END"


def text_sql(r: Refs) -> str:
    return f"CASE WHEN {r.nt} THEN CAST(NULL AS STRING) WHEN {r.j} = 'true' THEN 'True' WHEN {r.j} = 'false' THEN 'False' ELSE coalesce({r.s}, {r.j}) END"


def bytes_sql(r: Refs) -> str:
    return f"encode({text_sql(r)}, 'UTF-8')"


def convert_sql(r: Refs, type_name: str) -> str:
    """SQL converting a prepared value to a destination type."""
    t = type_name.upper()
    if t == "INTEGER":
        return integer_sql(r)
    if t == "FLOAT":
        return double_sql(r)
    if t in ("NUMERIC", "BIGNUMERIC"):
        return decimal_sql(r)
    if t == "BOOLEAN":
        return boolean_sql(r)
    if t == "DATE":
        return date_sql(r)
    if t == "TIMESTAMP":
        return timestamp_sql(r)
    if t == "DATETIME":
        return datetime_sql(r)
    if t == "BYTES":
        return bytes_sql(r)
    if t in SPARK_TYPES:
        return text_sql(r)
    raise ValueError(f"unknown destination type {type_name!r}")


def convert(column: str, type_name: str) -> Column:
    """Convert the variant column ``column``, in a frame from :func:`with_prepared`, to a destination type."""
    return F.expr(convert_sql(Refs(column), type_name))


def with_prepared(df, columns: list[str]):
    """Add the parts of each named variant column, each computed once per value."""
    for part, sql in PARTS.items():
        df = df.withColumns({f"{c}::{part}": F.expr(sql(Refs(c))) for c in columns})
    return df


def converted(df, column: str, type_name: str, name: str = "value"):
    """Add ``name`` (the converted value) and ``failed`` for one variant
    column, in two projections so each conversion runs once."""
    prepared = with_prepared(df, [column])
    out = prepared.withColumn(name, convert(column, type_name))
    r = Refs(column)
    failed_col = F.expr(f"{r.v} IS NOT NULL AND {ident(name)} IS NULL AND NOT {r.nt}")
    return out.withColumn("failed", failed_col).drop(*[f"{column}::{part}" for part in PARTS])


def is_null_token(column: str) -> Column:
    """True for JSON null and blank, 'null' or 'none' strings (any type's null)."""
    return F.expr(null_token_sql(ident(column)))
