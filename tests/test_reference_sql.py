"""Queries compared with their reference SQL, run by DuckDB on the same tables."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from sessionfold.plans import decoding, reports, sessions

CASES = [
    (sessions.events_session_gap_counts, sessions.EVENTS_SESSION_GAP_COUNTS_SQL, ["gap_seconds"]),
    (decoding.dedupe_messages, decoding.DEDUPE_MESSAGES_SQL, ["msg_id"]),
    (reports.redelivery_report, reports.REDELIVERY_REPORT_SQL, ["source"]),
    (reports.current_quote_state, reports.CURRENT_QUOTE_STATE_SQL, ["quoteId"]),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or (not isinstance(v, (bytes, bytearray, memoryview, list)) and pd.isna(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, Decimal) or (isinstance(v, int) and not isinstance(v, bool)):
        v = float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


@pytest.mark.parametrize("query, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, query, sql, keys):
    folder = os.path.join(data_dir, "sf0.001")
    got = query(spark, folder).toPandas()
    want = _duck(folder, sql)
    cols = list(got.columns)
    assert sorted(want.columns) == sorted(cols)
    g = sorted(tuple(_norm(x) for x in row) for row in got[cols].itertuples(index=False))
    w = sorted(tuple(_norm(x) for x in row) for row in want[cols].itertuples(index=False))
    assert g == w
