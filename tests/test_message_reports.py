"""Message reports over a few made-up messages, with expected rows written by hand."""

import datetime as dt
import json

import pytest

from sessionfold.plans import decoding, reports, sessions

START = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


# Message id, seconds of publishing and of receipt, body. Message 2 came twice; message 6 came after one
# that was published an hour later; message 7 has no key.
MESSAGES = [
    (1, 0, 1, {"quoteId": 7, "email": "a", "Email": "b"}),
    (2, 10, 11, {"quoteId": "7", "colour": "red"}),
    (2, 10, 400, {"quoteId": "7", "colour": "red"}),
    (3, 20, 220, {"quoteId": "8", "colour": "blue", "event": "x", "timestamp": "y"}),
    (4, 1000, 1001, {"quoteId": "7"}),
    (5, 3700, 3701, {"quoteId": "9"}),
    (6, 30, 3800, {"quoteId": "9"}),
    (7, 40, 41, {"size": 1}),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("messages")
    rows = [(i, at(sent), at(received), json.dumps(body).encode(), {"source": "web"}) for i, sent, received, body in MESSAGES]
    spark.createDataFrame(rows, "msg_id bigint, publish_time timestamp, received_at timestamp, payload binary, attributes map<string,string>").write.parquet(
        str(path / "quote_messages.parquet"))
    columns = [(1, "quoteId", "STRING", "NULLABLE"), (2, "email", "STRING", "NULLABLE")]
    spark.createDataFrame(columns, "ordinal int, column_name string, type_name string, mode string").write.parquet(str(path / "quote_target_schema.parquet"))
    return str(path)


def rows_of(found, *columns):
    return sorted(tuple(row) for row in found.select(*columns).collect())


def seconds(column):
    return f"unix_timestamp({column}) - {int(START.timestamp())}"


def test_hot_keys(spark, folder):
    found = reports.hot_keys_top(spark, folder, k=2)
    assert rows_of(found, "rank", "quote_key", "messages", "share", "sessions") == [(1, "7", 3, 0.5, 2), (2, "9", 2, 2 / 6, 2)]


def test_keys_of_two_types(spark, folder):
    assert [tuple(row) for row in reports.key_type_conflicts(spark, folder).collect()] == [("7", 1, 2, 0, 2)]


def test_unknown_fields(spark, folder):
    found = decoding.unknown_fields(spark, folder).selectExpr("field_name", "messages", "quotes", seconds("first_seen"), seconds("last_seen"))
    assert rows_of(found, "*") == [("Email", 1, 1, 0, 0), ("colour", 2, 2, 10, 20)]


def test_rate_leaves_out_messages_of_closed_minutes(spark, folder):
    found = reports.message_rate_per_minute(spark, folder).selectExpr(seconds("window_start"), "messages", "valid", "rejected", "quotes")
    assert rows_of(found, "*") == [(0, 4, 3, 1, 2), (960, 1, 1, 0, 1), (3660, 1, 1, 0, 1)]


def test_delays_count_first_receipts(spark, folder):
    found = reports.delivery_delay_hourly(spark, folder).selectExpr(seconds("hour"), "messages", "max_delay_seconds", "over_lateness", "late")
    assert rows_of(found, "*") == [(0, 6, 3770.0, 2, 1), (3600, 1, 1.0, 0, 0)]


def plan_of(found):
    return found._jdf.queryExecution().optimizedPlan().toString()


def test_gap_sweep_decodes_messages_once(spark, folder):
    found = sessions.session_gap_sweep(spark, folder)
    assert "parseJson" not in plan_of(found)
    assert rows_of(found, "gap_seconds", "sessions", "keys") == [(300, 5, 3), (1800, 4, 3), (21600, 3, 3)]


def test_schema_drift_decodes_messages_once(spark, folder):
    assert "parseJson" not in plan_of(reports.schema_drift_daily(spark, folder))
