"""Declared schemas of the input tables.

Files are read with these schemas instead of inferring them, so a file whose
columns do not match fails early and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: One machining cycle as logged by a machine controller. Times are local wall-clock.
CYCLES = _struct(
    ("seq", LongType()),
    ("mkey", LongType()),
    ("lot", LongType()),
    ("ent_code", StringType()),
    ("mid", StringType()),
    ("program", StringType()),
    ("plan_qty", LongType()),
    ("part_no", LongType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("period_ms", LongType()),
    ("active_ms", LongType()),
    ("idle_ms", LongType()),
)

#: One subscribing company; ``ent_code`` is what cycles carry, ``ent_name`` is shown.
TENANTS = _struct(("ent_id", LongType()), ("ent_code", StringType()), ("ent_name", StringType()))

#: One registered machine; ``machine_no`` is free text as typed by the tenant.
MACHINES = _struct(("mkey", LongType()), ("machine_no", StringType()))

#: A tenant's standard time ranges in seconds since midnight.
WORKTIMES = _struct(
    ("ent_id", LongType()),
    ("type_cd", StringType()),
    ("start_sec", IntegerType()),
    ("end_sec", IntegerType()),
)

#: Shared code table: recipients, the outlier multiplier and the mail footer live here.
REF_CODES = _struct(
    ("grp_cd", StringType()),
    ("cd", StringType()),
    ("cd_name", StringType()),
    ("value_str", StringType()),
    ("value_num", DoubleType()),
)

#: Stored daily lot summary from the upstream system.
LOT_REPORTS = _struct(
    ("report_date", DateType()),
    ("ent_id", LongType()),
    ("mkey", LongType()),
    ("lot", LongType()),
    ("ent_name", StringType()),
    ("machine_no", DecimalType(10, 0)),
    ("machine_name", StringType()),
    ("program", StringType()),
    ("part_count", LongType()),
    ("work_start", TimestampNTZType()),
    ("work_end", TimestampNTZType()),
    ("break_s", LongType()),
    ("net_work_s", LongType()),
    ("load_s", LongType()),
    ("machining_s", LongType()),
    ("down_vs_work_s", LongType()),
    ("down_vs_load_s", LongType()),
    ("util_vs_work", DoubleType()),
    ("util_vs_load", DoubleType()),
    ("avg_period_s", DoubleType()),
    ("avg_active_s", DoubleType()),
    ("avg_idle_s", DoubleType()),
    ("avg_wait_s", DoubleType()),
    ("real_cycle_s", DoubleType()),
)

#: Broker messages: per-tenant report requests and daily run triggers share this shape.
MESSAGES = _struct(("message_id", StringType()), ("publish_ts", TimestampType()), ("data", StringType()))

#: Typed members of a per-tenant report request after decoding.
REQUEST_FIELDS = _struct(
    ("is_valid", BooleanType()),
    ("ent_id", LongType()),
    ("report_date_text", StringType()),
    ("recv_email_addr", StringType()),
)

TABLES = {
    "cycles": CYCLES,
    "tenants": TENANTS,
    "machines": MACHINES,
    "worktimes": WORKTIMES,
    "ref_codes": REF_CODES,
    "lot_reports": LOT_REPORTS,
    "report_requests": MESSAGES,
    "report_runs": MESSAGES,
}
