"""Report requests and daily run triggers as tables.

A per-tenant request asks for one tenant-day; a daily run trigger asks for
every subscriber. Both arrive as Base64 JSON broker messages, possibly
redelivered (same ``message_id``, identical row). Checks run in a fixed order,
and each request gets a status with the service's return code:

==============  ====  ======================================================
status          code  when
==============  ====  ======================================================
bad_request     400   the message does not decode to a JSON object
unknown_tenant  204   no tenant id, no tenant with it, or its name is NULL
no_recipients   204   neither an override nor a registered recipient list
no_data         204   the tenant-day lacks a stored summary or detail rows
ready           200   otherwise; breaks are optional
==============  ====  ======================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.dates import parse_iso_date, resolve_report_date
from spindle.functions.messages import encode_json_base64, integer_member, json_object, request_json, string_member
from spindle.operators.codes import registered_recipients, subscribers

STATUS_CODES = {"bad_request": 400, "unknown_tenant": 204, "no_recipients": 204, "no_data": 204, "ready": 200}


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; a redelivery repeats an identical row."""
    return messages.dropDuplicates(["message_id"])


def decode_requests(messages: DataFrame) -> DataFrame:
    """Typed members of per-tenant requests; ``is_valid`` marks decodable JSON objects."""
    obj = json_object(F.col("data"))
    return distinct_messages(messages).select(
        "message_id",
        "publish_ts",
        obj.isNotNull().alias("is_valid"),
        integer_member(obj, "ent_id").alias("ent_id"),
        string_member(obj, "report_date").alias("report_date_text"),
        string_member(obj, "recv_email_addr").alias("recv_email_addr"),
    )


def decode_runs(messages: DataFrame) -> DataFrame:
    """Typed members of daily run triggers: the date text and an optional override address."""
    obj = json_object(F.col("data"))
    return distinct_messages(messages).select(
        "message_id",
        "publish_ts",
        obj.isNotNull().alias("is_valid"),
        string_member(obj, "report_date").alias("report_date_text"),
        string_member(obj, "only_receive_email").alias("only_receive_email"),
    )


def resolved_runs(decoded_runs: DataFrame) -> DataFrame:
    """Valid runs with their report date; the sentinel means yesterday at UTC+9 as of publication."""
    return decoded_runs.where(F.col("is_valid")).withColumn(
        "report_date", resolve_report_date(F.col("report_date_text"), F.col("publish_ts"))
    )


def with_request_date(decoded_requests: DataFrame) -> DataFrame:
    """Per-tenant requests carry a literal date: only valid ``YYYY-MM-DD`` text resolves."""
    return decoded_requests.withColumn("report_date", parse_iso_date(F.col("report_date_text")))


def tenant_name_lookup(decoded_requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Display name of each request's tenant; ``has_tenant`` tells absent from NULL-named."""
    asked = decoded_requests.where(F.col("is_valid") & F.col("ent_id").isNotNull())
    names = tenants.select("ent_id", "ent_name", F.lit(True).alias("_found"))
    return asked.join(names, on="ent_id", how="left").select(
        "message_id", "ent_id", "ent_name", F.coalesce(F.col("_found"), F.lit(False)).alias("has_tenant")
    )


def with_recipients(requests: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """``recipients``: the request's own address if given (even empty), else the registered list."""
    registered = registered_recipients(ref_codes).withColumnRenamed("recipients", "_registered")
    joined = requests.join(registered, on="ent_id", how="left")
    override = F.col("recv_email_addr").isNotNull()
    return joined.withColumn(
        "recipients", F.when(override, F.col("recv_email_addr")).otherwise(F.col("_registered"))
    ).withColumn(
        "source",
        F.when(override, F.lit("override")).when(F.col("_registered").isNotNull(), F.lit("registered")),
    ).drop("_registered")


def resolve_recipients(decoded_requests: DataFrame, ref_codes: DataFrame) -> DataFrame:
    asked = decoded_requests.where(F.col("is_valid") & F.col("ent_id").isNotNull())
    return with_recipients(asked, ref_codes).select("message_id", "ent_id", "recipients", "source")


def classify(requests: DataFrame, tenants: DataFrame, ref_codes: DataFrame, availability: DataFrame) -> DataFrame:
    """Add ``status``, ``code``, ``recipients``, ``ent_name`` and the tenant-day's row counts.

    ``requests`` needs ``is_valid``, ``ent_id``, ``report_date`` (a date) and
    ``recv_email_addr``. ``availability`` is one row per tenant-day with
    ``summary_rows`` and ``detail_rows``.
    """
    names = tenants.select("ent_id", "ent_name", F.lit(True).alias("_tenant"))
    avail = availability.select("ent_id", "report_date", "summary_rows", "detail_rows")
    rows = with_recipients(requests, ref_codes).join(names, on="ent_id", how="left").join(
        avail, on=["ent_id", "report_date"], how="left"
    )
    has_data = (F.coalesce(F.col("summary_rows"), F.lit(0)) > 0) & (F.coalesce(F.col("detail_rows"), F.lit(0)) > 0)
    status = (
        F.when(~F.col("is_valid"), F.lit("bad_request"))
        .when(F.col("ent_id").isNull() | F.col("_tenant").isNull() | F.col("ent_name").isNull(), "unknown_tenant")
        .when(F.col("recipients").isNull(), "no_recipients")
        .when(~has_data, "no_data")
        .otherwise("ready")
    )
    code = F.when(status == "bad_request", 400).when(status == "ready", 200).otherwise(204)
    return rows.withColumn("status", status).withColumn("code", code.cast("int")).drop("_tenant")


def fan_out(decoded_runs: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Every valid run paired with every subscriber, carrying the run's override address.

    The output is by definition runs times subscribers; both inputs are small
    control tables (daily triggers and the subscriber list), and the planner
    broadcasts the smaller one by its measured size.
    """
    subs = subscribers(ref_codes).select("ent_id")
    runs = resolved_runs(decoded_runs).select(
        "message_id", "report_date", F.col("only_receive_email").alias("recv_email_addr")
    )
    return runs.crossJoin(subs).select("message_id", "ent_id", "report_date", "recv_email_addr")


def encode_requests(fanned: DataFrame) -> DataFrame:
    """Each fanned-out request as a Base64 JSON message; an absent address is omitted."""
    return fanned.withColumn(
        "data", encode_json_base64(request_json(F.col("ent_id"), F.col("report_date"), F.col("recv_email_addr")))
    )
