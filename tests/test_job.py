import base64
import datetime as dt

from pyspark.sql import functions as F

from sessionfold.functions import crypto

T0 = dt.datetime(2024, 1, 15, 10, 0, 0)
CIPHER = crypto.Cipher("0123456789abcdef", "fedcba9876543210")

TARGET = [
    ("quoteId", "STRING"), ("names", "STRING"), ("email", "STRING"), ("age", "INTEGER"), ("score", "FLOAT"),
    ("premium", "NUMERIC"), ("accepted", "BOOLEAN"), ("birthDate", "DATE"), ("createdAt", "TIMESTAMP"),
    ("localAt", "DATETIME"), ("callTime", "TIME"), ("token", "BYTES"), ("details", "JSON"),
    ("processDatetime", "DATETIME"),
]


def _messages(spark):
    second = base64.b64encode(b'{"quoteId":"q1","names":"","email":"ana@example.com","accepted":"si",}')
    bodies = [
        (0, b'{"quoteId":"q1","event":"start","names":"Ana","age":"31.7","extra":1}'),
        (60, second),
        (90, b'{"quoteId":'),
        (120, b'{"quoteId":"q1","age":None,"birthDate":"05/03/1992"}'),
        (900, b'{"quoteId":"q1","age":"abc"}'),
    ]
    rows = [(i + 1, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), b, {"source": "app"})
            for i, (s, b) in enumerate(bodies)]
    # A redelivered copy of the first message.
    rows.append((1, T0, T0 + dt.timedelta(seconds=30), bodies[0][1], {"source": "app"}))
    return spark.createDataFrame(
        rows, "msg_id bigint, publish_time timestamp, received_at timestamp, payload binary, "
              "attributes map<string,string>")


def _folder(spark, path):
    columns = [(n, t, "NULLABLE", i + 1) for i, (n, t) in enumerate([*TARGET, ("channel", "STRING")])]
    for name, table in {
        "quote_messages": _messages(spark),
        "quote_target_schema": spark.createDataFrame(columns, "column_name string, type_name string, mode string, ordinal int"),
        "field_rules": spark.createDataFrame(
            [(1, "quotes_default", "encrypt", "email", None)], "rule_id int, rule_set string, mode string, field_name string, action string"),
    }.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_daily_channels_take_only_what_they_count(spark, tmp_path):
    from sessionfold.plans.reports import sessions_by_channel_daily

    days = sessions_by_channel_daily(spark, _folder(spark, tmp_path))
    assert [tuple(r) for r in days.collect()] == [(T0.date(), None, 2, 1, 1, 0)]
    assert "birthDate" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_rejects_and_valid_partition_the_messages(spark, data_dir):
    from sessionfold.plans import decoding

    folder = f"{data_dir}/sf0.001"
    valid = decoding.drop_invalid_rows(spark, folder).select("msg_id")
    rejected = decoding.rejected_messages(spark, folder).select("msg_id")
    distinct = decoding.dedupe_messages(spark, folder).select("msg_id")
    assert valid.join(rejected, "msg_id").count() == 0
    assert valid.union(rejected).exceptAll(distinct).count() == 0
    assert distinct.exceptAll(valid.union(rejected)).count() == 0


def test_sessions_cover_every_valid_message(spark, data_dir):
    from sessionfold.plans import decoding, sessions

    folder = f"{data_dir}/sf0.001"
    s = sessions.sessionize(spark, folder)
    n_valid = decoding.drop_invalid_rows(spark, folder).count()
    assert s.agg(F.sum("n_messages")).first()[0] == n_valid
    summary = sessions.session_summary(spark, folder)
    assert summary.where(F.size("msg_ids") != F.col("event_count")).count() == 0
