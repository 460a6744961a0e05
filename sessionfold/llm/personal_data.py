"""Personal data in texts, found by anchors and bounded by local parsers.

One Aho-Corasick pass finds what personal data cannot lack: at-signs, digits
and URL schemes. Around each anchor a small deterministic parser finds where
the address, number or account begins and ends, and checks it:

========  ==================================================================
email     an address with a dotted domain
ip        four dotted numbers of at most 255
card      16 to 19 digits, single blanks or hyphens between, Luhn check passed
phone     a plus sign and 8 to 15 digits with usual separators
iban      an international bank account number with valid check digits
login     the user part of a URL, ``user:password@``
========  ==================================================================

Each kind is matched on its own, leftmost first and without overlaps. A null
or empty text has no spans. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login")

AT, DIGIT, SCHEME = range(3)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMERIC_ZONE = re.compile(r"[0-9 ().-]++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
USER_PART = re.compile(r"[^\s/@:\"'<>?#]++(?::[^\s/@\"'<>?#]*+)?@")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, DIGIT)
    found.add_word("@", AT)
    found.add_word("://", SCHEME)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    packed = text.replace(" ", "")
    return 15 <= len(packed) <= 34 and int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def numbers_in(text: str, start: int, end: int):
    """IP addresses, cards and phones within one run of numeric characters."""
    for chain in DOTTED.finditer(text, start, end):
        at, parts = chain.start(), chain[0].split(".")
        for k in range(0, len(parts) - 3, 4):
            own = parts[k : k + 4]
            stop = at + sum(map(len, own)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in own):
                yield "ip", at, stop
            at = stop + 1
    for m in DIGIT_GROUPS.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if start and text[start - 1] == "+":
        stop = start + len(text[start:end].rstrip(" ().-"))
        if stop - start >= 3 and 8 <= sum(c.isdigit() for c in text[start:stop]) <= 15:
            yield "phone", start - 1, stop


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind as listed, then by start."""
    found = []
    email_end = numeric_end = iban_end = 0
    for at, kind in anchors().iter(text or ""):
        if kind == DIGIT:
            if at < numeric_end:
                continue
            numeric_end = NUMERIC_ZONE.match(text, at).end()
            found += numbers_in(text, at, numeric_end)
            if at - 2 >= iban_end and (m := IBAN.match(text, at - 2)) and not text[at - 3 : at - 2].isalnum() and iban_valid(m[0]):
                found.append(("iban", m.start(), m.end()))
                iban_end = m.end()
        elif kind == AT:
            start = at
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                found.append(("email", start, email_end))
        elif m := USER_PART.match(text, at + 1):
            found.append(("login", m.start(), m.end()))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans_column(text: Column) -> Column:
    """Column of ``array<struct<kind,start,end>>`` for a column of texts."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = ([dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py())] for t in texts)
        return pa.array(rows, SPANS)

    return spans(text)


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data for every document."""
    spans = F.col("found")
    counts = [count_of(spans, kind) for kind in KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return (
        read_table(spark, folder, "documents").select("doc_id", spans_column(F.col("text")).alias("found"))
        .select("doc_id", *counts[:4], F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"), *counts[4:])
    )
