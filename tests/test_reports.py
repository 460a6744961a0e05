"""Reports over small made-up tables, with expected rows written by hand."""

import base64
import datetime as dt
import json
import random
import re

from sessionfold.functions.crypto import Cipher, encrypt_text
from sessionfold.plans.reports import hot_keys_top, key_type_conflicts
from sessionfold.plans.sessions import open_sessions_hourly
from pyspark.sql import functions as F


def utc(hour, minute, second=0):
    return dt.datetime(2024, 3, 1, hour, minute, second, tzinfo=dt.timezone.utc)


def test_sessions_are_open_only_at_hours_they_span(spark, tmp_path):
    times = [("within", utc(1, 10)), ("on the hour", utc(3, 0)), ("across", utc(4, 58)), ("across", utc(5, 1))]
    rows = [(i, t, t, json.dumps({"quoteId": key}).encode(), {"source": "web"}) for i, (key, t) in enumerate(times)]
    spark.createDataFrame(rows, "msg_id bigint, publish_time timestamp, received_at timestamp, payload binary, attributes map<string,string>").write.parquet(
        str(tmp_path / "quote_messages.parquet"))
    found = open_sessions_hourly(spark, str(tmp_path))
    hour = found.columns[0]
    opened = [(r.open_sessions, r.buffered_messages) for r in found.where("open_sessions > 0").orderBy(hour).collect()]
    assert opened == [(1, 1), (1, 1)]


def test_key_reports_decode_messages_once(spark, tmp_path):
    # Made up: one quote whose key comes as text and as a number.
    rows = [(i, utc(1, i), utc(1, i), json.dumps({"quoteId": key}).encode(), {"source": "web"}) for i, key in enumerate(["7", 7, "8"])]
    spark.createDataFrame(rows, "msg_id bigint, publish_time timestamp, received_at timestamp, payload binary, attributes map<string,string>").write.parquet(
        str(tmp_path / "quote_messages.parquet"))
    top, conflicts = hot_keys_top(spark, str(tmp_path)), key_type_conflicts(spark, str(tmp_path))
    assert [(r.quote_key, r.messages) for r in top.orderBy("rank").collect()] == [("7", 2), ("8", 1)]
    assert [(r.quote_key, r.number_messages, r.string_messages) for r in conflicts.collect()] == [("7", 1, 1)]
    # What was decoded is read from where it was written, not decoded again.
    assert not any("quote_messages" in file for report in (top, conflicts) for file in report.inputFiles())


def test_plans_show_no_key(spark):
    cipher = Cipher("an invented key!", "an invented iv 1")
    plan = spark.range(1).select(encrypt_text(F.col("id").cast("string"), cipher))._jdf.queryExecution().toString()
    for secret in (b"an invented key!", b"an invented iv 1"):
        for shown in (secret.decode(), secret.hex(), secret.hex(" "), ", ".join(map(str, secret)), base64.b64encode(secret).decode()):
            assert shown.lower() not in plan.lower()
