import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionfold.functions import coerce


def _convert(spark, type_name, json_values):
    df = spark.createDataFrame([(i, j) for i, j in enumerate(json_values)], "i int, j string")
    df = df.select("i", F.try_parse_json("j").alias("v"))
    out = coerce.converted(df, "v", type_name).orderBy("i").collect()
    return [(r.value, r.failed) for r in out]


def test_null_tokens_for_every_type(spark):
    for t in ["INTEGER", "FLOAT", "NUMERIC", "BOOLEAN", "DATE", "TIMESTAMP", "DATETIME", "STRING", "BYTES"]:
        assert _convert(spark, t, ['""', '" None "', '"NULL"', "null", '"\\tnull\\n"']) == [(None, False)] * 5


def test_integer(spark):
    got = _convert(spark, "INTEGER", ['"12.9"', '"-12.9"', '"1e3"', "true", '"abc"', "[1]", '"9007199254740993"',
                                      '"inf"', '"1,5"', "31.7", '"99999999999999999999"', '" 7 "'])
    assert got == [(12, False), (-12, False), (1000, False), (1, False), (None, True), (None, True),
                   (9007199254740993, False), (None, True), (None, True), (31, False), (None, True), (7, False)]


def test_numeric(spark):
    assert _convert(spark, "FLOAT", ['"1.5"', '"1,5"', '"1d"', "false", '"Infinity"']) == [
        (1.5, False), (None, True), (None, True), (0.0, False), (None, True)]
    assert _convert(spark, "NUMERIC", ['"1.0000000005"', '"-2.5e-10"', "12"]) == [
        (Decimal("1.000000001"), False), (Decimal("-0E-9"), False), (Decimal("12.000000000"), False)]


def test_boolean(spark):
    got = _convert(spark, "BOOLEAN", ['"SÍ"', '"yes"', '"1"', "2", '" true"', '"t"', '"2"', "0", "[]", "{}", '{"a":1}'])
    assert [v for v, _ in got] == [True, True, True, True, False, False, False, False, False, False, True]


def test_date(spark):
    got = _convert(spark, "DATE", ['"5-3-2024"', '"05/03/2024"', '"2024/3/5"', '"2024-03-05T23:00:00-05:00"',
                                   '"31/02/2024"', "20240305", '"2024-03-05 10:00"'])
    d = dt.date(2024, 3, 5)
    assert got == [(d, False), (d, False), (d, False), (d, False), (None, True), (None, True), (d, False)]


def test_timestamp_and_datetime(spark):
    values = ['"2024-03-05T10:00:00-05:00"', '"05/03/2024"', '"2024"', '"05/03/2024 10:00"',
              '"2024-03-05T10:00:00Z"', '"2024-3-5 1:02:03"', "1709632800"]
    ts = _convert(spark, "TIMESTAMP", values)
    utc = dt.timezone.utc
    # Spark returns session-zone (UTC) naive datetimes.
    assert [v for v, _ in ts] == [
        dt.datetime(2024, 3, 5, 15, 0), dt.datetime(2024, 3, 5), None, None,
        dt.datetime(2024, 3, 5, 10, 0), dt.datetime(2024, 3, 5, 1, 2, 3), None]
    ntz = _convert(spark, "DATETIME", values)
    assert [v for v, _ in ntz] == [
        dt.datetime(2024, 3, 5, 10, 0), dt.datetime(2024, 3, 5), None, None,
        dt.datetime(2024, 3, 5, 10, 0), dt.datetime(2024, 3, 5, 1, 2, 3), None]
    assert utc is not None


def test_text_time_and_bytes(spark):
    assert _convert(spark, "STRING", ["true", '" a "', '{"a":1}', "12"]) == [
        ("True", False), (" a ", False), ('{"a":1}', False), ("12", False)]
    assert _convert(spark, "TIME", ['"25:99"']) == [("25:99", False)]
    assert _convert(spark, "BYTES", ['"ñ"']) == [(b"\xc3\xb1", False)]


def test_unknown_type_is_refused():
    with pytest.raises(ValueError):
        coerce.convert_sql(coerce.Refs("v"), "GEOGRAPHY")
