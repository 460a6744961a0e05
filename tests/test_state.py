"""Keeping the state of quotes, repairing stored rows, and sessions without a schema."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sessionfold.functions.crypto import Cipher, encrypt_text
from sessionfold.plans import  reports, sessions, state

COLUMNS = {"age": "long", "email": "string"}


def test_days_merge_in_any_order_and_twice(spark, tmp_path):
    # Made up: stored rows that tie, and sessions of two days.
    stored = spark.createDataFrame(
        [("q", 9, 1, "b"), ("q", 9, 2, "a"), ("r", 3, 5, None)], "quoteId string, at int, age long, email string").withColumn("at", F.timestamp_seconds("at"))
    days = [
        spark.createDataFrame([("q", 5, None, "new"), ("s", 6, None, None)], "quoteId string, at int, age long, email string").withColumn("at", F.timestamp_seconds("at")),
        spark.createDataFrame([("q", 7, 8, None)], "quoteId string, at int, age long, email string").withColumn("at", F.timestamp_seconds("at")),
    ]
    found = []
    for name, order in (("a", [0, 1]), ("b", [1, 0, 1])):
        path = str(tmp_path / name)
        state.merge_into(path, state.states_of(stored, COLUMNS, F.col("at"), from_sessions=False))
        for k in order:
            state.merge_into(path, state.states_of(days[k], COLUMNS, F.col("at"), from_sessions=True))
        found.append(sorted((r.quoteId, r.age, r.email, r.change) for r in state.current(spark, path, list(COLUMNS)).collect()))
        state.compacted(spark, path, path + "-folded")
        found.append(sorted((r.quoteId, r.age, r.email, r.change) for r in state.current(spark, path + "-folded", list(COLUMNS)).collect()))
    assert found == [[("q", 8, "new", "updated"), ("r", 5, None, "same"), ("s", None, None, "new")]] * 4


def test_late_losses_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = {r.gap_seconds: r for r in reports.late_loss_by_gap(spark, folder).collect()}
    assert [found[g].lateness_seconds for g in (60, 300, 1800)] == [30, 120, 120]
    assert found[300].late_messages == reports.late_messages(spark, folder).count() > 0
    assert found[60].late_messages >= found[300].late_messages >= found[1800].late_messages


def test_heavy_keys_are_those_of_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counts = {r.quote_key: r["count"] for r in sessions.valid_events(spark, folder).dropDuplicates(["msg_id"]).groupBy("quote_key").count().collect()}
    total, found = sum(counts.values()), {r.quote_key: r.approx_messages for r in reports.approx_heavy_keys(spark, folder).collect()}
    assert {k for k, n in counts.items() if n > 0.01 * total} <= found.keys()
    assert all(counts[k] >= 0.005 * total and abs(counts[k] - n) <= 0.005 * total for k, n in found.items())
