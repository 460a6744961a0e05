"""Message body decoding and JSON text repair, as Spark column expressions.

Message bodies arrive as raw bytes: mostly JSON text, sometimes base64 of it,
sometimes damaged. These functions turn a body into text and fix the common
defects before parsing, without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard padded base64: whole 4-character groups, optional final padding.
BASE64_RE = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Characters that are not part of the standard base64 alphabet.
NON_BASE64_RE = r"[^A-Za-z0-9+/=]"

# One string literal, or an unterminated one running to the end of the text,
# or a run of characters outside string literals. Possessive quantifiers keep
# Java's regex engine from recursing on long strings.
_STRING_LIT = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_OPEN_STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+'
_PIECES_RE = _STRING_LIT + "|" + _OPEN_STRING + r'|[^"]++'

# Bare tokens some producers write instead of JSON null.
_BARE_NULL_RE = r"(?<![A-Za-z0-9_])(?:NULL|None|NaN)(?![A-Za-z0-9_])"
# String literals whose whole content is one of those tokens.
NULL_WORD_LITERALS = ['"NULL"', '"None"', '"NaN"']
# A comma whose next non-blank character closes an object.
_COMMA_BEFORE_BRACE_RE = r",(?=[ \t\r\n]*\})"
# A whole text that needs no repair, matched in one pass.
_SOUND_RE = r"^(?:[^\n,N]++|,(?![ \t\r\n]*\})|N(?!ULL|one|aN))*+\z"
# The legacy repair: comma, any Unicode white space, closing brace.
_LEGACY_COMMA_RE = r"(?U),[\s\x1c-\x1f]*\}"

# White space as JSON and the producers understand it.
WHITE_SPACE = " \t\r\n"


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs, CR and LF at both ends (``trim`` only drops spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


# The steps of unwrapping, each a column over those before it and ``payload``.
_UNWRAPPING: dict[str, Callable[[Mapping[str, Column]], Column]] = {
    "_raw": lambda c: c["payload"].cast("string"),
    "_left": lambda c: F.ltrim(c["_raw"], F.lit(" \t\n\x0b\f\r")),
    "_valid": lambda c: F.is_valid_utf8(c["_raw"]),
    # A lone line separator is blank too, though no white space.
    "_blank": lambda c: (F.octet_length(c["_left"]) <= 3) & c["_raw"].rlike(r"^[\s]*$"),
    "was_base64": lambda c: c["_valid"] & ~c["_blank"] & ~F.startswith(c["_left"], F.lit("{")),
    "_direct": lambda c: F.try_to_binary(F.when(c["was_base64"], c["_raw"]), F.lit("base64")),
    # Encoding again, without the line breaks, is many times faster than matching characters, and proves the same.
    "_clean": lambda c: F.coalesce(F.replace(F.base64(c["_direct"]), F.lit("\r\n"), F.lit("")) == c["_raw"], F.lit(False)),
    "_cleaned": lambda c: F.when(c["was_base64"] & ~c["_clean"], F.regexp_replace(c["_raw"], NON_BASE64_RE, "")),
    "_decoded": lambda c: F.when(c["_clean"], c["_direct"]).when(
        c["_cleaned"].rlike(BASE64_RE), F.try_to_binary(c["_cleaned"], F.lit("base64"))).cast("string"),
    "text": lambda c: F.when(c["was_base64"], F.when(F.is_valid_utf8(c["_decoded"]), c["_decoded"])).when(c["_valid"] & ~c["_blank"], c["_raw"]),
    "unwrap_reason": lambda c: F.when(~c["_valid"], F.lit("bad_utf8")).when(c["_blank"], F.lit("empty")).when(
        c["was_base64"] & c["text"].isNull(), F.lit("bad_base64")),
}


def with_unwrapped(df: DataFrame) -> DataFrame:
    """``df`` with its ``payload`` unwrapped: ``was_base64``, ``text`` and ``unwrap_reason``.

    Each step is a projection of its own, so none is computed more than once.
    """
    for name, step in _UNWRAPPING.items():
        df = df.withColumn(name, step({c: F.col(c) for c in ("payload", *_UNWRAPPING)}))
    return df.drop(*[name for name in _UNWRAPPING if name.startswith("_")])


def _unwrapped(payload: Column, part: str) -> Column:
    columns = {"payload": payload}
    for name, step in _UNWRAPPING.items():
        columns[name] = step(columns)
    return columns[part]


def unwrap_reason(payload: Column) -> Column:
    """Why a body cannot be decoded (``bad_utf8``, ``empty``, ``bad_base64``), else null."""
    return _unwrapped(payload, "unwrap_reason")


def unwrap_text(payload: Column) -> Column:
    """The decoded text of a body, or null when it cannot be decoded."""
    return _unwrapped(payload, "text")


def unwrap_was_base64(payload: Column) -> Column:
    """True when the body went through the base64 step."""
    return _unwrapped(payload, "was_base64")


def repair_json(text: Column) -> Column:
    """Fix common JSON defects while leaving quoted text alone.

    Outside string literals, bare ``NULL``/``None``/``NaN`` become ``null`` and
    a comma before ``}`` is dropped (one before ``]`` stays). A string literal
    whose whole content is one of those words becomes ``"null"``. Every line
    feed is deleted, inside strings too. Carriage returns and tabs stay.

    Most texts hold none of this and are not taken apart.
    """
    pieces = F.regexp_extract_all(text, F.lit(_PIECES_RE), 0)

    def fix(p: Column) -> Column:
        outside = F.regexp_replace(
            F.regexp_replace(
                F.regexp_replace(p, _BARE_NULL_RE, "null"), "\n", ""
            ),
            _COMMA_BEFORE_BRACE_RE,
            "",
        )
        return (
            F.when(p.isin(*NULL_WORD_LITERALS), F.lit('"null"'))
            .when(p.startswith('"'), F.regexp_replace(p, "\n", ""))
            .otherwise(outside)
        )

    return F.when(~text.rlike(_SOUND_RE), F.array_join(F.transform(pieces, fix), "")).otherwise(text)


def repair_json_literal(text: Column) -> Column:
    """The legacy repair, byte for byte, for comparing with rows written by it.

    Replaces every ``NULL``, then ``None``, then ``NaN`` substring with
    ``null`` anywhere (keys and quoted text included), deletes line feeds and
    collapses a comma, any white space and ``}`` into ``}``.
    """
    out = F.replace(text, F.lit("NULL"), F.lit("null"))
    out = F.replace(out, F.lit("None"), F.lit("null"))
    out = F.replace(out, F.lit("NaN"), F.lit("null"))
    out = F.replace(out, F.lit("\n"), F.lit(""))
    return F.regexp_replace(out, _LEGACY_COMMA_RE, "}")
