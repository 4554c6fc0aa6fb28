"""Repeated runs in one output root, tables stored as folders, strict messages, and session zones."""

from __future__ import annotations

import base64
import datetime as dt
from dataclasses import replace
from pathlib import Path
from pyspark.sql import functions as F
from spindle.functions.dates import local_timestamp_text
from spindle.functions.messages import integer_member, json_object


def trigger(spark, *messages):
    """Run triggers made up for the test; a day of None gives a payload that can't be read."""
    rows = [
        (name, dt.datetime(2026, 4, 1), base64.b64encode((f'{{"report_date": "{day}"}}' if day else "{").encode()).decode())
        for name, day in messages
    ]
    return spark.createDataFrame(rows, "message_id string, publish_ts timestamp, data string")


def test_only_whole_objects_are_messages(spark):
    texts = {'{"ent_id":1}': 1, ' {"ent_id":1} ': 1, '{"ent_id":1} x': None, '{"ent_id":1}{"a":2}': None, '{"ent_id":1},"b":2': None, "[1]": None, "": None,
             '{"ent_id":1},"payload end":true} junk': None, '{"ent_id":1}} junk': None, '{"ent_id":1},0] junk': None, '{"ent_id":1}] junk': None,
             '{"ent_id":1},"a":2} junk': None, '{"ent_id":1},': None, '{"ent_id":{"a":[1,"]},0]"]},"ent_id2":1}': None, '{"a":"}],0]","ent_id":1}': 1}
    rows = [(base64.b64encode(t.encode()).decode(), want) for t, want in texts.items()]
    rows.append((rows[0][0] + "\n", None))
    found = spark.createDataFrame(rows, "data string, want int").withColumn("got", integer_member(json_object(F.col("data")), "ent_id"))
    assert found.where(~F.col("got").eqNullSafe(F.col("want"))).collect() == []


def test_local_time_in_an_hour_that_the_session_zone_has_twice(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.range(1).select(F.timestamp_seconds(F.lit(1793514600)).alias("at"))  # 2026-11-01 06:30 UTC
        assert instants.select(local_timestamp_text(F.col("at"))).first()[0] == "2026-11-01 15:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
