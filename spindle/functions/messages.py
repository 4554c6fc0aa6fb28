"""Base64 JSON message codecs.

Decoding is strict: the payload must be standard padded Base64, its bytes valid
UTF-8 and its text a JSON object. Members are typed by their JSON kind, read
through Spark's VARIANT type, so a number is never mistaken for text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def json_object(data: Column) -> Column:
    """The decoded payload as ``map<string, variant>``, or NULL when it is not a JSON object."""
    raw = F.when(data.rlike(_PADDED_BASE64), F.try_to_binary(data, F.lit("base64")))
    text = raw.cast("string")
    # The parser stops after the first value, so leftovers have to break what stands around it.
    # What could go on or close an object can't do so in a list, and the other way round.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    parsed = F.when(F.is_valid_utf8(text) & alone, F.try_parse_json(F.concat(F.lit('{"payload":'), text, F.lit("}"))))
    return F.try_variant_get(parsed, "$.payload", "map<string,variant>")


def string_member(obj: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else NULL."""
    value = obj.getItem(name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_member(obj: Column, name: str) -> Column:
    """A member read as an integer: a JSON integer, or a JSON string holding one.

    Surrounding white space of a string is ignored; anything else gives NULL.
    """
    value = obj.getItem(name)
    kind = F.schema_of_variant(value)
    as_text = F.regexp_replace(F.try_variant_get(value, "$", "string"), r"^\s+|\s+$", "")
    from_text = F.when(as_text.rlike(_INTEGER_TEXT), as_text.try_cast("bigint"))
    return (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when(kind == "STRING", from_text)
    )


def encode_json_base64(json_text: Column) -> Column:
    """UTF-8 bytes of JSON text as one line of standard padded Base64."""
    return F.regexp_replace(F.base64(F.encode(json_text, "UTF-8")), r"[\r\n]", "")


def request_json(ent_id: Column, report_date: Column, recv_email_addr: Column) -> Column:
    """A per-tenant request as JSON: the address member only when it is present.

    ``report_date`` is written as ``YYYY-MM-DD`` text, or JSON null when NULL.
    """
    keep_nulls = {"ignoreNullFields": "false"}
    date_text = F.date_format(report_date, "yyyy-MM-dd")
    without = F.to_json(F.struct(ent_id.alias("ent_id"), date_text.alias("report_date")), keep_nulls)
    with_addr = F.to_json(
        F.struct(ent_id.alias("ent_id"), date_text.alias("report_date"), recv_email_addr.alias("recv_email_addr")),
        keep_nulls,
    )
    return F.when(recv_email_addr.isNull(), without).otherwise(with_addr)
