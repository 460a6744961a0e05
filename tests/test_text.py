import base64

from pyspark.sql import functions as F

from sessionfold.functions.text import repair_json, repair_json_literal, unwrap_reason, unwrap_text, unwrap_was_base64, with_unwrapped
from sessionfold.operators.decode import decode_messages


def _unwrap(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, payload binary")
    rows = df.select("i", unwrap_was_base64(F.col("payload")).alias("b64"), unwrap_text(F.col("payload")).alias("t"),
                     unwrap_reason(F.col("payload")).alias("r")).orderBy("i").collect()
    return [(r.b64, r.t, r.r) for r in rows]


def test_unwrap_plain_base64_and_bad(spark):
    obj = b'{"quoteId":"q1","a":1}'
    b64 = base64.b64encode(obj)
    crlf = b64[:8] + b"\r\n" + b64[8:]
    out = _unwrap(spark, [obj, b"  " + obj, b64, crlf, b"\xff", b"", b"   ", b"YWJ", b"[1,2]"])
    assert out[0] == (False, obj.decode(), None)
    assert out[1] == (False, "  " + obj.decode(), None)
    assert out[2] == (True, obj.decode(), None)
    assert out[3] == (True, obj.decode(), None)
    assert out[4] == (False, None, "bad_utf8")
    assert out[5][1:] == (None, "empty")
    assert out[6][1:] == (None, "empty")
    assert out[7] == (True, None, "bad_base64")
    # "[1,2]" is not a brace: its base64 alphabet part "12" is not whole groups.
    assert out[8][2] == "bad_base64"


def test_unwrap_decodes_once(spark):
    inner = base64.b64encode(b'"{\\"quoteId\\":\\"q1\\"}"')
    assert _unwrap(spark, [inner])[0] == (True, '"{\\"quoteId\\":\\"q1\\"}"', None)


def _repair(spark, texts, fn=repair_json):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.x for r in df.select("i", fn(F.col("t")).alias("x")).orderBy("i").collect()]


def test_repair_is_quote_aware(spark):
    texts = [
        '{"quoteId":"q1","a":NULL,"b":None,"c":NaN,}',
        '{"quoteId":"q1","a":"None"}',
        '{"quoteId":"q1","a":"NaNcy"}',
        '{"a":[1,]}',
        '{"a":"x,}"}',
        '{"a":\n1,\n}',
        '{"a":"line\nfeed","b":" None "}',
        '{"a":"unterminated NULL',
    ]
    assert _repair(spark, texts) == [
        '{"quoteId":"q1","a":null,"b":null,"c":null}',
        '{"quoteId":"q1","a":"null"}',
        '{"quoteId":"q1","a":"NaNcy"}',
        '{"a":[1,]}',
        '{"a":"x,}"}',
        '{"a":1}',
        '{"a":"linefeed","b":" None "}',
        '{"a":"unterminated NULL',
    ]


def test_repair_literal_rewrites_everywhere(spark):
    texts = ['{"a":"NaNcy","NULLkey":1, }', '{"a":"x, }"}']
    assert _repair(spark, texts, repair_json_literal) == ['{"a":"nullcy","nullkey":1}', '{"a":"x}"}']


def test_repair_long_strings_do_not_overflow(spark):
    long = "x" * 200_000
    text = '{"notes":"' + long + '\\"' + long + '","a":NULL}'
    assert _repair(spark, [text])[0] == '{"notes":"' + long + '\\"' + long + '","a":null}'


def test_decoding_computes_each_step_once(spark):
    messages = spark.range(1).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("payload"))
    plan = decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") < 6


def test_long_base64_bodies_unwrap(spark):
    body = '{"note":"' + "á" * 200 + '"}'
    coded = base64.b64encode(body.encode())
    # The last one has a stray character, which is left out.
    df = spark.createDataFrame([(0, coded), (1, coded[:100] + b"\n" + coded[100:]), (2, coded[:8] + b"#" + coded[8:])], "i int, payload binary")
    assert [r["text"] for r in with_unwrapped(df).orderBy("i").collect()] == [body] * 3
