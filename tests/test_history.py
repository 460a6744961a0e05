"""Versions, people, steps and corrections, with small rows made up for the test."""

import datetime as dt
import hashlib
import os
import random

from pyspark.sql import functions as F

from sessionfold.operators.people import groups_by_shared_values
from sessionfold.plans import common, history, reports, sessions

T0 = dt.datetime(2024, 3, 1)


def test_versions_leave_no_gaps_and_keep_known_values(spark):
    rows = [("q", 1, None, "x"), ("q", 2, 5, None), ("q", 3, None, "x"), ("q", 4, 5, "X"), ("q", 5, 6, None), ("r", 9, None, None)]
    found = history.versions(spark.createDataFrame(rows, "key string, at int, price int, name string"), "key", "at", ["price", "name"])
    assert sorted(map(tuple, found.collect())) == [
        ("q", 1, 1, 2, 1, None, "x"), ("q", 2, 2, 4, 2, 5, "x"), ("q", 3, 4, 5, 1, 5, "X"), ("q", 4, 5, None, 1, 6, "X"), ("r", 1, 9, None, 1, None, None)]


def test_long_chains_and_popular_values_are_one_group(spark):
    random.seed(9)
    names = [f"q{k:03d}" for k in range(300)]
    random.shuffle(names)
    chain = [(names[k + step], f"c{k}") for k in range(49) for step in (0, 1)]
    crowd = [(name, "shared") for name in names[60:250]] + [(names[250], "alone")]
    found = {r.key: r.group for r in groups_by_shared_values(spark.createDataFrame(chain + crowd, "key string, value string")).collect()}
    assert found == {name: min(names[:50]) for name in names[:50]} | {name: min(names[60:250]) for name in names[60:250]}


def test_random_groups_equal_brute_force(spark):
    random.seed(10)
    pairs = [(f"k{random.randrange(120)}", f"v{random.randrange(90)}") for _ in range(150)]
    group = {key: key for key, _ in pairs}
    for _ in group:
        for value in {v for _, v in pairs}:
            own = [k for k, v in pairs if v == value]
            least = min(group[k] for k in own)
            group |= {k: least for k in own}
    found = {r.key: r.group for r in groups_by_shared_values(spark.createDataFrame(pairs, "key string, value string")).collect()}
    assert {key: found.get(key, key) for key in group} == group


def test_next_step_crosses_parts_of_a_session(spark):
    steps = [("q", T0, i, t * 1_000_000, s) for i, (t, s) in enumerate([(5, "a"), (5, "b"), (70, "a"), (200, "c")])]
    found = history.next_in_session(spark.createDataFrame(steps, "quote_key string, session_start timestamp, msg_id long, _t long, step string"), bucket_seconds=60)
    assert [(r.step, r.next_step) for r in found.orderBy("msg_id").collect()] == [("a", "b"), ("b", "a"), ("a", "c"), ("c", None)]


def test_acceptances_find_their_offers_across_parts(spark):
    rows = [("q", 1, 5, None, True), ("q", 2, 10, 7, False), ("q", 3, 20, 8, False), ("q", 4, 90, None, True), ("q", 5, 200, 9, True), ("r", 6, 1, None, False)]
    messages = spark.createDataFrame(rows, "quote_key string, msg_id long, at int, premium int, accepted boolean").withColumn("publish_time", F.timestamp_seconds("at"))
    found = history.accepted_offers(messages, bucket_seconds=60).orderBy("msg_id").collect()
    assert [(r.msg_id, r.premium, r.first_premium, r.n_offers, r.wait_seconds) for r in found] == [(1, None, None, 0, None), (4, 8, 7, 2, 70.0), (5, 9, 7, 3, 0.0)]


def test_last_event_that_had_ended(spark):
    rows = spark.createDataFrame([("q", 5, "a"), ("q", 9, "b"), ("q", 10, "c"), ("q", 10, "c"), ("r", 50, "d")], "key string, at int, name string")
    events = spark.createDataFrame([("q", 9, 1), ("q", 10, 2), ("q", 60, 3)], "key string, ended int, n int")
    found = history.last_before(rows, F.col("at"), events, F.col("ended"), "key", F.col("n"))
    assert sorted((r.name, r.found) for r in found.where("found is not null").collect()) == [("b", 1), ("c", 2), ("c", 2)] and found.count() == 5


def test_corrections_turn_streamed_sessions_into_those_of_all_messages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    late = reports.late_messages(spark, folder)
    valid = sessions.valid_events(spark, folder).select("msg_id", "publish_time", "quote_key")
    streamed = {(r.quote_key, r.session_start) for r in common.session_table(valid.join(late, "msg_id", "left_anti").select(valid.columns)).collect()}
    whole = {(r.quote_key, r.session_start) for r in common.session_table(valid).collect()}
    found = history.late_session_corrections(spark, folder).collect()
    replaced = [(r.quoteId, start) for r in found for start in r.replaced_starts]
    assert len(set(replaced)) == len(replaced) and set(replaced) <= streamed
    assert streamed - set(replaced) | {(r.quoteId, r.session_start) for r in found} == whole
    assert sum(r.late_messages for r in found) == late.count()


def test_late_by_trigger_is_late_for_each_message(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = history.late_events_by_trigger(spark, folder)
    assert found.count() > 0 and found.join(reports.late_messages(spark, folder), "msg_id", "left_anti").count() == 0


def test_plans_shuffle_no_payload(spark, data_dir):
    from sessionfold.plans import coercion, decoding

    for query in (coercion.coerce_integer, decoding.key_events):
        plan = query(spark, os.path.join(data_dir, "sf0.001"))
        plan.collect()
        text = plan._jdf.queryExecution().executedPlan().toString()
        grouped = [line for line in text.splitlines() if "Aggregate(" in line]
        assert grouped and not any("payload" in line for line in grouped)


def test_latest_identifying_values_travel_as_short_texts(spark, monkeypatch):
    """Contact data made up for the test."""
    messages = [
        (1, 0, "a", '{"email":" X@mail.example ","cellPhone":5,"documentNumber":"1-9","details":{"notes":"long"}}'),
        (2, 9, "a", '{"email":"","cellPhone":"none","documentNumber":"null"}'),
        (3, 0, "b", '{"email":"x@MAIL.example","cellPhone":"5"}'), (4, 0, "c", '{"cellPhone":1.5,"documentNumber":["1-9"]}'), (5, 900, "c", '{"documentNumber":"1-9"}'),
    ]
    rows = [(i, T0 + dt.timedelta(seconds=s), key, text) for i, s, key, text in messages]
    events = spark.createDataFrame(rows, "msg_id long, publish_time timestamp, quote_key string, j string").withColumn("obj", F.parse_json("j").cast("map<string,variant>"))
    shuffled = []
    monkeypatch.setattr(history, "sessions_of", lambda rows: shuffled.append(rows) or common.sessions_of(rows))
    found = history.identified_sessions(events)
    assert dict(shuffled[0].dtypes) == {
        "msg_id": "bigint", "publish_time": "timestamp", "quote_key": "string", **dict.fromkeys(history.IDENTIFYING, "string")}
    got = sorted((r.quote_key, sorted(r.found)) for r in found.collect())
    email, phone, number = (hashlib.sha256(t.encode()).hexdigest() for t in ("email:x@mail.example", "cellPhone:5", "documentNumber:1-9"))
    assert got == [("a", sorted([email, number])), ("b", sorted([email, phone])), ("c", []), ("c", [number])]
