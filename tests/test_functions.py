"""Scalar column functions against hand-computed values."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spindle.functions import dates, durations, messages, numbers


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_ms_to_seconds_rounds_half_away_from_zero(spark):
    got = values(spark, [(1499,), (1500,), (2500,), (-2500,), (-1499,), (None,)], "ms bigint",
                 durations.ms_to_seconds(F.col("ms")))
    assert got == [1, 2, 3, -3, -1, None]


def test_wait_is_absolute_and_cycle_rounds_once(spark):
    df = spark.createDataFrame([(60500, 50000, 10500), (60000, 65000, 0), (None, 1, 1)], "p bigint, a bigint, i bigint")
    rows = df.select(durations.wait_seconds(F.col("p"), F.col("a")), durations.cycle_seconds(F.col("p"), F.col("i"))).collect()
    assert [tuple(r) for r in rows] == [(11, 71), (5, 60), (None, None)]


def test_seconds_to_hms_has_unbounded_hours(spark):
    got = values(spark, [(0,), (90061,), (3600000,), (-5,), (59,), (None,)], "s bigint",
                 durations.seconds_to_hms(F.col("s")))
    assert got == ["00:00:00", "25:01:01", "1000:00:00", "-00:00:05", "00:00:59", None]


def test_humanize_skips_zero_parts(spark):
    got = values(spark, [(0,), (3600,), (3601,), (3725,), (61,), (-10,), (None,)], "s bigint",
                 durations.humanize_seconds(F.col("s")))
    assert got == ["", "1시간", "1시간 1초", "1시간 2분 5초", "1분 1초", None, None]


@pytest.mark.parametrize(
    "text, expected",
    [("10", 10), ("12A", 12), ("A1", 0), ("2.5", 3), ("", 0), (" 3", 3), ("No.4", 0), ("-2.5", -3), ("1E", 1), (None, None)],
)
def test_lenient_decimal(spark, text, expected):
    got = values(spark, [(text,)], "t string", numbers.lenient_decimal(F.col("t")))[0]
    assert (None if got is None else int(got)) == expected


def test_lenient_unsigned(spark):
    got = values(spark, [(" 12",), ("7a",), ("x",), ("+5",), (None,)], "t string", numbers.lenient_unsigned(F.col("t")))
    assert got == [12, 7, 0, 0, None]


def test_sentinel_resolves_to_local_yesterday(spark):
    rows = [("0000-00-00", dt.datetime(2024, 1, 15, 14, 59, 59)), ("0000-00-00", dt.datetime(2024, 1, 15, 15, 0, 0)),
            ("2024-02-30", dt.datetime(2024, 1, 1)), ("2024-1-5", dt.datetime(2024, 1, 1)),
            ("2024-03-01", dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "t string, p timestamp")
    got = [r[0] for r in df.select(dates.resolve_report_date(F.col("t"), F.col("p"))).collect()]
    assert got == [dt.date(2024, 1, 14), dt.date(2024, 1, 15), None, None, dt.date(2024, 3, 1), None]


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 14, 59, 59, 999900),)], "p timestamp")
    expr = [dates.local_date(F.col("p")).alias("d"), dates.local_timestamp_text(F.col("p")).alias("t")]
    before = df.select(*expr).collect()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(*expr).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(before) == tuple(after) == (dt.date(2024, 1, 15), "2024-01-15 23:59:59.999")


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_decode_members_by_json_kind(spark):
    # Made-up payloads for the test, covering each kind of member and broken input.
    payloads = [
        b64('{"ent_id":"1","report_date":"2024-01-15"}'),
        b64('{"ent_id":3,"report_date":"2024-01-15"}'),
        b64('{"ent_id":" 12 ","recv_email_addr":"qa@example.com","extra":[1]}'),
        b64('{"ent_id":12.5,"report_date":20240115}'),
        b64("{}"),
        b64("[1]"),
        b64("null"),
        b64("{x"),
        "",
        "e30",
        "/w==",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    obj = messages.json_object(F.col("data"))
    rows = df.select(
        obj.isNotNull(),
        messages.integer_member(obj, "ent_id"),
        messages.string_member(obj, "report_date"),
        messages.string_member(obj, "recv_email_addr"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, 1, "2024-01-15", None),
        (True, 3, "2024-01-15", None),
        (True, 12, None, "qa@example.com"),
        (True, None, None, None),
        (True, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
    ]


def test_encoded_requests_round_trip(spark):
    rows = [(1, dt.date(2024, 1, 15), None), (10, None, "qa@example.com"), (2, dt.date(2024, 3, 1), "")]
    df = spark.createDataFrame(rows, "ent_id bigint, report_date date, addr string")
    out = df.select(messages.encode_json_base64(
        messages.request_json(F.col("ent_id"), F.col("report_date"), F.col("addr")))).collect()
    decoded = [json.loads(base64.b64decode(r[0], validate=True).decode("utf-8")) for r in out]
    assert decoded == [
        {"ent_id": 1, "report_date": "2024-01-15"},
        {"ent_id": 10, "report_date": None, "recv_email_addr": "qa@example.com"},
        {"ent_id": 2, "report_date": "2024-03-01", "recv_email_addr": ""},
    ]
