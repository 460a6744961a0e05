"""Rewrite JSON values at any depth through objects and arrays.

Spark expressions cannot recurse, and compact JSON text needs no recursion: in
a flat list of its tokens, a value under a key follows that key, and any other
value is an array element. So each value is decided on by itself and the one
token before it, however deep it lies. A regular expression can do that for all
values under given keys, and skips the text between them. Only a container that is
replaced whole needs its closing bracket, which one pass over the tokens finds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string (a key with its colon), a number or word, or a single mark.
STRING, WORD = r'"(?:[^"\\]++|\\.)*+"', r"[-+.\w]++"
TOKEN = rf"{STRING}:?|{WORD}|[\[\]{{}},]"
# What JSON text has in place of a character of a key.
ESCAPES = {chr(i): f"\\u{i:04X}" for i in range(32)} | {
    "\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t", '"': r"\"", "\\": r"\\"}
# Alternatives that match no text, for an empty list of keys.
NO_KEY = "(?!)"
OPENING, CLOSING = ("{", "["), ("}", "]")
NULL_LIKE = r'(?i)^(?:null|"(?: |\\[trn])*null(?: |\\[trn])*")$'


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def is_key(token: Column) -> Column:
    return F.endswith(token, F.lit(":"))


def join_containers(tokens: Column, keys: Column) -> Column:
    """The tokens, with each container under one of ``keys`` joined to one token."""
    zero = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("since"), F.lit(0).alias("open"), F.lit(False).alias("named"),
        F.array().cast("array<struct<since:int,until:int>>").alias("found"),
    )

    def step(s: Column, token: Column) -> Column:
        at, inside = s["at"] + 1, s["open"] > 0
        opens, closes = token.isin(*OPENING), token.isin(*CLOSING)
        still = F.when(inside, s["open"] + opens.cast("int") - closes.cast("int")).otherwise((s["named"] & opens).cast("int"))
        ends = inside & closes & (s["open"] == 1)
        return F.struct(
            at.alias("at"), F.when(inside, s["since"]).otherwise(at).alias("since"), still.alias("open"),
            (~inside & is_key(token) & F.array_contains(keys, token)).alias("named"),
            F.when(ends, F.concat(s["found"], F.array(F.struct(s["since"].alias("since"), at.alias("until")))))
            .otherwise(s["found"]).alias("found"),
        )

    def cut(found: Column) -> Column:
        def part(j: Column) -> Column:
            since = F.coalesce(F.get(found, j - 1)["until"], F.lit(0)) + 1
            own = F.get(found, j)
            before = F.slice(tokens, since, F.coalesce(own["since"], F.size(tokens) + 1) - since)
            whole = F.array_join(F.slice(tokens, own["since"], own["until"] - own["since"] + 1), "")
            return F.concat(before, F.when(own.isNotNull(), F.array(whole)).otherwise(F.array().cast("array<string>")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(found)), part))

    under_key = F.filter(tokens, lambda t, i: t.isin(*OPENING) & F.array_contains(keys, F.get(tokens, i - 1)))
    return F.when(F.size(under_key) == 0, tokens).otherwise(bound(F.aggregate(tokens, zero, step)["found"], cut))


def replace_values(json: Column, tokens_of: Callable[[Column], Column], hit: Callable[[Column, Column], Column],
                   new: Callable[[Column], Column]) -> Column:
    """Struct ``(json, n, lost)``: JSON text after replacement,
    how many values were replaced, and for how many of them ``new`` gave null.

    ``hit`` takes a token and the one before it; ``new`` gives JSON text. A
    value that is no container stays as it is.
    """

    def rewritten(tokens: Column) -> Column:
        changes = F.transform(tokens, lambda t, i: F.when(hit(t, F.get(tokens, i - 1)), F.array(new(t))))
        return bound(changes, lambda c: F.struct(
            F.array_join(F.zip_with(tokens, c, lambda t, x: F.when(x.isNull(), t).otherwise(F.coalesce(x[0], F.lit("null")))), "").alias("json"),
            F.size(F.filter(c, lambda x: x.isNotNull())).alias("n"),
            F.size(F.filter(c, lambda x: x.isNotNull() & x[0].isNull())).alias("lost"),
        ))

    same = F.struct(json.alias("json"), F.when(json.isNotNull(), 0).alias("n"), F.lit(0).alias("lost"))
    return F.when(F.substring(json, 1, 1).isin(*OPENING), bound(tokens_of(F.regexp_extract_all(json, F.lit(TOKEN), 0)), rewritten)).otherwise(same)


def nulls_to_empty(value: Column) -> Column:
    """JSON null, and strings that trimmed and lower-cased are 'null', become ''."""
    return bound(F.to_json(value), lambda json: replace_values(
        json, lambda tokens: tokens, lambda t, before: t.rlike(NULL_LIKE), lambda t: F.lit('""')))


def written_keys(names: Column | Sequence[str]) -> tuple[Column, Column]:
    """The names as keys of JSON text, in a list and as a regular expression."""
    if isinstance(names, Column):
        keys = F.transform(F.coalesce(names, F.array().cast("array<string>")), lambda n: F.concat(F.to_json(n.cast("variant")), F.lit(":")))
        escaped = F.transform(keys, lambda k: F.regexp_replace(F.substring(k, F.lit(2), F.length(k) - 3), r"([^\w])", r"\\$1"))
        return keys, F.concat(F.lit('"(?:'), F.array_join(F.concat(F.array(F.lit(NO_KEY)), escaped), "|"), F.lit(')":'))
    keys = ['"' + "".join(ESCAPES.get(c, c) for c in n) + '":' for n in names]
    return F.array(*map(F.lit, keys)).cast("array<string>"), F.lit('"(?:' + "|".join([NO_KEY, *(re.escape(k[1:-2]) for k in keys)]) + ')":')


def scalar_text(token: Column) -> Column:
    return (
        F.when(F.startswith(token, F.lit('"')) & ~F.contains(token, F.lit("\\")), F.substring(token, F.lit(2), F.length(token) - 2))
        .when(F.startswith(token, F.lit('"')), F.parse_json(token).cast("string"))
        .when(token == "true", F.lit("True")).when(token == "false", F.lit("False")).otherwise(token)
    )


def quoted(text: Column) -> Column:
    """The text as a JSON string."""
    return F.when(text.rlike(r'["\\\x00-\x1F]'), F.to_json(text.cast("variant"))).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def change_scalars(json: Column, named: Column, action: Callable[[Column], Column]) -> Column:
    """As :func:`change_named`, for JSON text without a container under one of the keys."""
    # All up to the next value to change: marks, nulls, keys with a value that stays, and the key itself.
    kept = F.concat(F.lit(r"((?:[\[\]{},]++|null|"), named, F.lit(rf"|{STRING}:(?:{STRING}|{WORD})?+)*+)({STRING}|{WORD})?+"))
    changes = F.transform(F.regexp_extract_all(json, kept, 2), lambda t: F.when(t != "", F.array(action(scalar_text(t)))))
    return bound(changes, lambda c: F.struct(
        F.array_join(F.zip_with(F.regexp_extract_all(json, kept, 1), c, lambda t, x: F.when(x.isNull(), t).otherwise(
            F.concat(t, F.coalesce(quoted(x[0]), F.lit("null"))))), "").alias("json"),
        F.size(F.filter(c, lambda x: x.isNotNull())).alias("n"),
        F.size(F.filter(c, lambda x: x.isNotNull() & x[0].isNull())).alias("lost"),
    ))


def change_named(value: Column, names: Column | Sequence[str], action: Callable[[Column], Column]) -> Column:
    """Apply ``action`` to the text of values under the given keys and of all
    scalar array elements; nulls stay. The result becomes a JSON string, or
    null where it is null."""
    keys, named = written_keys(names)

    def hit(token: Column, before: Column) -> Column:
        is_value = ~is_key(token) & ~token.isin(*OPENING, *CLOSING, ",", "null")
        return is_value & (~is_key(before) | F.array_contains(keys, before))

    def changed(json: Column) -> Column:
        with_containers = replace_values(json, lambda tokens: bound(tokens, lambda t: join_containers(t, keys)), hit,
                                         lambda t: F.to_json(action(scalar_text(t)).cast("variant")))
        holds_container = F.regexp_like(json, F.concat(named, F.lit(r"[\[{]")))
        return F.when(~F.substring(json, 1, 1).isin(*OPENING) | holds_container, with_containers).otherwise(change_scalars(json, named, action))

    return bound(F.to_json(value), changed)
