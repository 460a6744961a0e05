"""Secrets against plain patterns; all credentials here are made up for the test."""

import random
import re
import time

from sessionfold.llm import secrets
from pyspark.sql import functions as F

NAMED = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in NAMED.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_marked_spans_equal_plain_patterns(spark):
    random.seed(8)
    parts = ["password", "Token", "apikey", "api_key", "AKIA", "ABCDEFGH1234", "0f" * 16, "=", ":", " ", "'", '"', "é", "😀", "short", "longenough1", ".", "\n", "x"]
    texts = [None, ""] + ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, str(i % 9), t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    found = {r.row.doc_id: [(s.start, s.kind, s.end) for s in r.secrets if s.kind < 3] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: plain_spans(t or "") for i, t in enumerate(texts)}


def test_overlapping_live_values_are_masked_once(spark):
    own = "é token=" + "0a1b2c3d" * 5 + " and 😀 secret: 'abcd1234efgh' end"
    docs = spark.createDataFrame([(1, "a", own)], "doc_id long, source string, text string")
    row = secrets.find_secrets(docs).select(secrets.masked(F.col("row.text"), F.col("secrets")).alias("text")).first()
    assert row.text == "é token=[SECRET] and 😀 secret: '[SECRET]' end"


def test_time_grows_with_the_text_not_its_square(spark):
    def seconds(keys):
        text = " ".join(f"{k:032x}" for k in range(keys))
        docs = spark.createDataFrame([(1, "a", text)], "doc_id long, source string, text string")
        start = time.monotonic()
        row = secrets.find_secrets(docs).select(F.size("secrets").alias("n"), F.length(secrets.masked(F.col("row.text"), F.col("secrets"))).alias("left")).first()
        assert (row.n, row.left) == (keys, keys * (len(secrets.MASK) + 1) - 1)
        return time.monotonic() - start

    seconds(10)
    assert seconds(32_000) < 8 * max(seconds(8_000), 1)
