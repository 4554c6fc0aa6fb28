"""Business dates at the service's fixed local offset (UTC+9, no daylight saving)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+09:00"
#: Date text that asks for yesterday's report.
YESTERDAY_SENTINEL = "0000-00-00"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def local_wall_clock(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    """An instant (``timestamp``) as wall-clock time at ``offset`` (``timestamp_ntz``).

    Counted from the epoch, so the session's time zone and its daylight saving don't matter.
    """
    sign, hours, minutes = (-1 if offset[0] == "-" else 1), int(offset[1:3]), int(offset[4:6])
    micros = F.unix_micros(instant) + sign * (hours * 60 + minutes) * 60_000_000
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    none = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds)


def local_date(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    return F.to_date(local_wall_clock(instant, offset))


def local_timestamp_text(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    """``YYYY-MM-DD HH:MM:SS.mmm`` at the offset, milliseconds truncated."""
    return F.date_format(local_wall_clock(instant, offset), "yyyy-MM-dd HH:mm:ss.SSS")


def parse_iso_date(text: Column) -> Column:
    """Text read as a ``YYYY-MM-DD`` calendar date; anything else gives NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def resolve_report_date(text: Column, published: Column, offset: str = LOCAL_OFFSET) -> Column:
    """The sentinel ``0000-00-00`` becomes the local day before publication; other text is parsed."""
    return F.when(text == YESTERDAY_SENTINEL, F.date_sub(local_date(published, offset), 1)).otherwise(
        parse_iso_date(text)
    )
