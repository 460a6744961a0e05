import datetime as dt
import json

from pyspark.sql import functions as F

from sessionfold.functions import crypto
from sessionfold.functions.nested import nulls_to_empty
from sessionfold.operators.merge import latest_fields, merge_long
from sessionfold.operators.protect import protect_value
from sessionfold.operators.sessions import assign_sessions

T0 = dt.datetime(2024, 1, 1)
CIPHER = crypto.Cipher("0123456789abcdef", "fedcba9876543210")


def _assigned(spark, events):
    rows = [("q1", T0 + dt.timedelta(seconds=s), i, j) for s, i, j in events]
    df = spark.createDataFrame(rows, "quote_key string, publish_time timestamp, msg_id bigint, j string")
    df = df.withColumn("obj", F.try_parse_json("j").try_cast("map<string,variant>"))
    return assign_sessions(df, "quote_key", "publish_time", "msg_id", 300)


def _wide(spark, events, fields):
    a = _assigned(spark, events)
    m = a.groupBy("quote_key", "session_start").agg(*latest_fields(F.col("obj"), fields))
    r = m.select(*[F.to_json(F.col(f)).alias(f) for f in fields]).first()
    return {f: (json.loads(r[f]) if r[f] is not None else None) for f in fields}


def test_empties_do_not_erase(spark):
    got = _wide(spark, [(0, 1, '{"a":1,"b":"x"}'), (60, 2, '{"a":"","b":"null","c":null}')], ["a", "b", "c"])
    assert got == {"a": 1, "b": "x", "c": None}


def test_falsy_values_and_shallow_merge(spark):
    assert _wide(spark, [(0, 1, '{"a":1,"b":true}'), (60, 2, '{"a":0,"b":false}')], ["a", "b"]) == {"a": 0, "b": False}
    assert _wide(spark, [(0, 1, '{"d":{"x":1}}'), (60, 2, '{"d":{"y":2}}')], ["d"]) == {"d": {"y": 2}}


def test_ties_break_by_id(spark):
    assert _wide(spark, [(0, 2, '{"a":2}'), (0, 1, '{"a":1}')], ["a"]) == {"a": 2}


def test_long_merge_reports_source(spark):
    a = _assigned(spark, [(0, 1, '{"a":1,"z":""}'), (60, 2, '{"a":"none"}')])
    rows = {r.field: (r.value, r.from_id) for r in merge_long(a, ["quote_key", "session_start"]).collect()}
    assert rows["z"] == (None, None)
    assert json.loads(rows["a"][0].toJson()) == "none"
    assert rows["a"][1] == 2


def _protect(spark, doc, names):
    df = spark.createDataFrame([(doc,)], "j string").select(F.parse_json("j").alias("v"))
    r = df.select(protect_value(F.col("v"), names, CIPHER).alias("w")).select(F.col("w.json").alias("p"), "w.n").first()
    return json.loads(r.p), r.n


def _e(spark, text):
    return spark.range(1).select(crypto.encrypt_text(F.lit(text), CIPHER)).first()[0]


def test_protect_nested_cases(spark):
    assert _protect(spark, '{"email":null,"Email":"x"}', ["email"]) == ({"email": None, "Email": "x"}, 0)
    assert _protect(spark, '{"p":{"email":"x","age":1}}', ["email"]) == ({"p": {"email": _e(spark, "x"), "age": 1}}, 1)
    assert _protect(spark, '{"ps":[{"email":"x","age":1}]}', ["email"]) == (
        {"ps": [{"email": _e(spark, "x"), "age": 1}]}, 1)
    assert _protect(spark, '{"tags":["x",1,null]}', ["email"]) == ({"tags": [_e(spark, "x"), _e(spark, "1"), None]}, 2)
    assert _protect(spark, '{"email":{"a":1}}', ["email"]) == ({"email": _e(spark, '{"a":1}')}, 1)
    assert _protect(spark, '{"email":true}', ["email"]) == ({"email": _e(spark, "True")}, 1)


def test_nulls_to_empty_is_idempotent(spark):
    df = spark.createDataFrame([('{"a":null,"b":[null," Null "],"c":0,"d":{"e":"nullcy","f":"null"}}',)], "j string")
    df = df.select(F.parse_json("j").alias("v"))
    once = df.select(nulls_to_empty(F.col("v")).alias("w")).select("w.*")
    r = once.first()
    assert json.loads(r.json) == {"a": "", "b": ["", ""], "c": 0, "d": {"e": "nullcy", "f": ""}}
    assert r.n == 4
    assert once.select(nulls_to_empty(F.parse_json("json")).alias("w")).first().w.n == 0


def test_any_depth(spark):
    """Fifty objects and arrays in each other."""
    def nested(inner):
        for k in range(25):
            inner = {"d": [inner, {"k": k}]}
        return inner

    doc = nested({"email": "a@b.example", "x": None})
    assert _protect(spark, json.dumps(doc), ["email"]) == (nested({"email": _e(spark, "a@b.example"), "x": None}), 1)
    r = spark.range(1).select(nulls_to_empty(F.parse_json(F.lit(json.dumps(doc)))).alias("w")).first().w
    assert (json.loads(r.json), r.n) == (nested({"email": "a@b.example", "x": ""}), 1)


def test_containers_under_names(spark):
    got, n = _protect(spark, '{"a":1,"email":{"b":[1,{"email":"x"}]},"c":{"email":[],"q\\"}:":"y:"},"z":[]}', ["email"])
    assert got == {"a": 1, "email": _e(spark, '{"b":[1,{"email":"x"}]}'), "c": {"email": _e(spark, "[]"), 'q"}:': "y:"}, "z": []}
    assert n == 2
