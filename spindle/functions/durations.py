"""Duration arithmetic on millisecond counters and whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def round_half_away(value: Column) -> Column:
    """Round a decimal or integer expression to a whole ``bigint``, halves away from zero."""
    return F.round(value, 0).cast("bigint")


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long that isn't negative by a positive constant, in long arithmetic."""
    return F.call_function("div", x, F.lit(d))


def ms_to_seconds(ms: Column) -> Column:
    """Milliseconds to whole seconds, rounded half away from zero (1499 -> 1, -2500 -> -3).

    Integer arithmetic only: no binary fraction decides a tie, and no decimal
    object is created per row.
    """
    return F.when(ms >= 0, _floor_div(ms + 500, 1000)).otherwise(-_floor_div(500 - ms, 1000))


def wait_seconds(period_ms: Column, active_ms: Column) -> Column:
    """In-cycle waiting time: the absolute gap between machining and net machining time."""
    return ms_to_seconds(F.abs(period_ms - active_ms))


def cycle_seconds(period_ms: Column, idle_ms: Column) -> Column:
    """Cycle time: machining plus changeover, rounded once after adding."""
    return ms_to_seconds(period_ms + idle_ms)


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def seconds_to_hms(seconds: Column) -> Column:
    """Whole seconds as ``[-]HH:MM:SS`` text with unbounded hours (90061 -> 25:01:01)."""
    magnitude = F.abs(seconds)
    hours = _floor_div(magnitude, 3600)
    hours_text = F.when(hours < 10, F.concat(F.lit("0"), hours.cast("string"))).otherwise(hours.cast("string"))
    text = F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("")),
        hours_text,
        F.lit(":"),
        _two_digits(_floor_div(magnitude % 3600, 60)),
        F.lit(":"),
        _two_digits(magnitude % 60),
    )
    return F.when(seconds.isNotNull(), text)


#: Korean unit words for hours, minutes and seconds, in that order.
KOREAN_UNITS = ("시간", "분", "초")


def humanize_seconds(seconds: Column, units: tuple[str, str, str] = KOREAN_UNITS) -> Column:
    """Seconds as readable text such as ``1시간 2분 5초``, leaving out zero parts.

    Zero gives the empty string; negative or NULL input gives NULL.
    """
    hours = _floor_div(seconds, 3600)
    minutes = _floor_div(seconds % 3600, 60)
    rest = seconds % 60
    parts = [
        F.when(part > 0, F.concat(part.cast("string"), F.lit(unit)))
        for part, unit in zip((hours, minutes, rest), units)
    ]
    return F.when(seconds >= 0, F.concat_ws(" ", *parts))


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, as an exact decimal.

    Built from the calendar fields, so no session time zone or daylight saving
    shift can enter the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("decimal(12,0)")
    return days * 86400 + second_of_day(ts)


def second_of_day(ts: Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp, with its fraction."""
    whole = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(12,0)")
    return whole + F.extract(F.lit("SECOND"), ts)
