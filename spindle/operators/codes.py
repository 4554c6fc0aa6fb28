"""Lookups in the shared code table: report settings, subscribers and recipients.

The code table may hold several rows for one key. Every lookup here takes the
least value, so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.mail import split_recipients
from spindle.functions.numbers import lenient_unsigned
from spindle.operators.numbering import number_rows

#: Code groups used by the report service.
RECIPIENTS_GROUP = "proc_report_recvs"
CONSTANTS_GROUP = "proc_report_const"
VERSION_GROUP = "proc_report_ver_hist"


def first_value_per_key(ref_codes: DataFrame) -> DataFrame:
    """One deterministic value per exact ``(grp_cd, cd)`` key, with the key's row count."""
    return ref_codes.groupBy("grp_cd", "cd").agg(
        F.min("value_str").alias("value_str"),
        F.min("value_num").alias("value_num"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def report_config(ref_codes: DataFrame) -> DataFrame:
    """Exactly one row: the outlier fence multiplier ``k`` and the mail ``footer``.

    ``k`` is NULL when the table has none; a missing footer is the empty string.
    A global aggregate always yields one row, so it can be broadcast safely.
    """
    def in_group(group: str):
        return (F.col("grp_cd") == group) & (F.col("cd") == "1")

    return ref_codes.where(F.col("grp_cd").isin(CONSTANTS_GROUP, VERSION_GROUP)).agg(
        F.min(F.when(in_group(CONSTANTS_GROUP), F.col("value_num"))).alias("k"),
        F.coalesce(F.min(F.when(in_group(VERSION_GROUP), F.col("value_str"))), F.lit("")).alias("footer"),
    )


def config_values(ref_codes: DataFrame) -> tuple[float | None, str]:
    """``(k, footer)`` as plain values: the one row of :func:`report_config`."""
    row = report_config(ref_codes).first()
    return row["k"], row["footer"]


def recipient_entries(ref_codes: DataFrame) -> DataFrame:
    """Recipient rows of subscribed tenants, with the tenant id read from ``cd``."""
    return ref_codes.where(
        (F.col("grp_cd") == RECIPIENTS_GROUP) & F.col("value_str").isNotNull()
    ).withColumn("ent_id", lenient_unsigned(F.col("cd")))


def subscribers(ref_codes: DataFrame) -> DataFrame:
    """Subscribed tenant ids (a non-NULL recipient entry, even empty) in numeric order."""
    ids = recipient_entries(ref_codes).groupBy("ent_id").agg(F.min("cd_name").alias("ent_name"))
    return number_rows(ids, by=[], order=["ent_id"], slices=[F.floor(F.col("ent_id") / 4096)]).select("ent_id", "ent_name", "row_no")


def registered_recipients(ref_codes: DataFrame) -> DataFrame:
    """The least registered recipient list per tenant id."""
    return recipient_entries(ref_codes).groupBy("ent_id").agg(F.min("value_str").alias("recipients"))


def recipient_pieces(ref_codes: DataFrame) -> DataFrame:
    """Each distinct registered list cut into addresses, one row per piece from 0."""
    lists = recipient_entries(ref_codes).select("cd", "value_str").distinct()
    return lists.select("cd", "value_str", F.posexplode(split_recipients(F.col("value_str"))).alias("pos", "address"))
