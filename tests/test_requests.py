"""Request and run handling on small hand-built tables with known outcomes.

Tenants, recipient lists, payloads and addresses are all made up for the test.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spindle import schemas
from spindle.operators import requests
from spindle.plans.reports import ReportInputs, daily_run_status, mail_outbox, ready_rows, tenant_report_status

D = dt.datetime
DAY = dt.date(2024, 1, 15)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


@pytest.fixture()
def inputs(spark):
    tenants = spark.createDataFrame(
        [(1, "E1", "T1"), (2, "E2", "T2"), (3, "E3", "T3"), (4, "E4", "T4"), (5, "E5", "T5"), (6, "E6", None)],
        schemas.TENANTS,
    )
    codes = spark.createDataFrame(
        [
            ("proc_report_recvs", "1", "T1", "a@example.com, b@example.com", None),
            ("proc_report_recvs", "2", "T2", "c@example.com", None),
            ("proc_report_recvs", "3", "T3", "d@example.com,e@example.com", None),
            ("proc_report_recvs", "4", "T4", None, None),
            ("proc_report_recvs", " 10", "T10", "f@example.com", None),
            ("proc_report_recvs", "6", "T6", "g@example.com", None),
            ("proc_report_const", "1", "k", None, 1.5),
            ("proc_report_ver_hist", "1", "v", "v1\nv2", None),
        ],
        schemas.REF_CODES,
    )
    machines = spark.createDataFrame([(m, str(m)) for m in range(1, 7)], schemas.MACHINES)
    cycles = spark.createDataFrame(
        [(10 * e + i, e, 7, f"E{e}", "M", "O1", 1, i, D(2024, 1, 15, 8, i), None, 60000, 50000, 1000)
         for e in range(1, 7) for i in range(3)],
        schemas.CYCLES,
    )
    worktimes = spark.createDataFrame([(1, "BRK", 36000, 36600), (1, "WRK", 0, 1)], schemas.WORKTIMES)
    lots = spark.createDataFrame(
        [(DAY, e, e, 7) + (None,) * 20 for e in range(1, 7)], schemas.LOT_REPORTS
    )
    return ReportInputs(cycles, tenants, machines, worktimes, codes, lots)


REQUESTS = [
    ("m1", '{"ent_id":"1","report_date":"2024-01-15"}', "ready", 200, "a@example.com, b@example.com"),
    ("m2", '{"ent_id":3,"report_date":"2024-01-15"}', "ready", 200, "d@example.com,e@example.com"),
    ("m3", '{"ent_id":4,"report_date":"2024-01-15","recv_email_addr":"qa@example.com"}', "ready", 200, "qa@example.com"),
    ("m4", '{"ent_id":4,"report_date":"2024-01-15"}', "no_recipients", 204, None),
    ("m5", '{"ent_id":5,"report_date":"2024-01-15"}', "no_recipients", 204, None),
    ("m6", '{"ent_id":10,"report_date":"2024-01-15"}', "unknown_tenant", 204, "f@example.com"),
    ("m7", "{}", "unknown_tenant", 204, None),
    ("m8", '{"ent_id":1,"report_date":"2023-01-01"}', "no_data", 204, "a@example.com, b@example.com"),
    ("m9", '{"ent_id":1,"report_date":"0000-00-00"}', "no_data", 204, "a@example.com, b@example.com"),
    ("m10", '{"ent_id":6,"report_date":"2024-01-15"}', "unknown_tenant", 204, "g@example.com"),
    ("m11", "[1]", "bad_request", 400, None),
    ("m12", "null", "bad_request", 400, None),
    ("m13", "{x", "bad_request", 400, None),
]


def message_rows(spark, payloads):
    rows = [(mid, D(2024, 1, 15, 15, 10), b64(p)) for mid, p in payloads] + [("m14", D(2024, 1, 15, 15, 10), "")]
    return spark.createDataFrame(rows + rows[:2], schemas.MESSAGES)  # two redeliveries


def test_request_statuses(spark, inputs):
    messages = message_rows(spark, [(m, p) for m, p, *_ in REQUESTS])
    status = {r.message_id: r for r in tenant_report_status(messages, inputs).collect()}
    assert len(status) == len(REQUESTS) + 1
    for mid, _, want, code, recipients in REQUESTS:
        assert (status[mid].status, status[mid].code) == (want, code), mid
        if want != "bad_request" and recipients is not None:
            assert status[mid].recipients == recipients, mid
    assert (status["m14"].status, status["m14"].code) == ("bad_request", 400)
    ready = status["m1"]
    assert (ready.summary_rows, ready.detail_rows, ready.break_rows) == (1, 3, 1)
    assert status["m4"].summary_rows is None


def test_outbox_rows(spark, inputs):
    messages = message_rows(spark, [(m, p) for m, p, *_ in REQUESTS])
    status = tenant_report_status(messages, inputs)
    outbox = {r.message_id: r for r in mail_outbox(ready_rows(status), inputs.tenants, inputs.ref_codes, "G").collect()}
    assert set(outbox) == {"m1", "m2", "m3"}
    first = outbox["m1"]
    assert first.recipients == ["a@example.com", "b@example.com"]
    assert first.subject == "T1 일일 가공 리포트 (2024-01-15)"
    assert first.file_name == first.attachment == "2024-01-15 T1 일일가공리포트.xlsx"
    assert first.body == "G\n\n2024-01-15 T1 일일가공리포트.xlsx 파일을 첨부하였습니다.\n\nv1\nv2"
    assert outbox["m2"].recipients == ["d@example.com,e@example.com"]


def test_runs_fan_out_to_subscribers(spark, inputs):
    runs = spark.createDataFrame(
        [
            ("r1", D(2024, 1, 15, 1), b64('{"report_date":"2024-01-15"}')),
            ("r2", D(2024, 1, 15, 1), b64('{"report_date":"2024-01-15","only_receive_email":"qa@example.com"}')),
            ("r3", D(2024, 1, 15, 14, 59, 59), b64('{"report_date":"0000-00-00"}')),
            ("r4", D(2024, 1, 15, 15, 0, 0), b64('{"report_date":"0000-00-00"}')),
            ("r5", D(2024, 1, 15, 15, 0, 0), "e30"),
        ],
        schemas.MESSAGES,
    )
    fanned = requests.fan_out(requests.decode_runs(runs), inputs.ref_codes).collect()
    by_run = {}
    for r in fanned:
        by_run.setdefault(r.message_id, set()).add((r.ent_id, r.report_date, r.recv_email_addr))
    assert by_run["r1"] == {(e, DAY, None) for e in (1, 2, 3, 6, 10)}
    assert by_run["r2"] == {(e, DAY, "qa@example.com") for e in (1, 2, 3, 6, 10)}
    assert by_run["r3"] == {(e, dt.date(2024, 1, 14), None) for e in (1, 2, 3, 6, 10)}
    assert by_run["r4"] == {(e, DAY, None) for e in (1, 2, 3, 6, 10)}
    assert "r5" not in by_run
    encoded = requests.encode_requests(requests.fan_out(requests.decode_runs(runs), inputs.ref_codes))
    for r in encoded.where(F.col("message_id") == "r2").collect():
        assert json.loads(base64.b64decode(r.data)) == {
            "ent_id": r.ent_id, "report_date": "2024-01-15", "recv_email_addr": "qa@example.com"}

    status = {(r.message_id, r.ent_id): r for r in daily_run_status(runs, inputs).collect()}
    assert (status[("r5", None)].status, status[("r5", None)].code) == ("bad_request", 400)
    assert status[("r1", 1)].status == "ready"
    assert status[("r1", 10)].status == "unknown_tenant"
    assert ("r2", 4) not in status
    assert status[("r3", 1)].status == "no_data"
