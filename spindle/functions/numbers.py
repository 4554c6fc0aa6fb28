"""Lenient reading of numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading white space, then an optional sign, digits and an optional point with digits.
_DECIMAL_PREFIX = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)"
#: Leading white space, then digits.
_UNSIGNED_PREFIX = r"^\s*([0-9]+)"


def lenient_decimal(text: Column, precision: int = 10) -> Column:
    """Text read as a whole decimal by its numeric prefix, never failing.

    ``12A`` gives 12, ``A1`` and empty text give 0, ``2.5`` gives 3 and `` 3`` gives 3.
    NULL stays NULL. A prefix too long for the precision gives NULL.
    """
    prefix = F.regexp_extract(text, _DECIMAL_PREFIX, 1)
    number = F.when(prefix == "", F.lit("0")).otherwise(prefix).try_cast("decimal(38,10)")
    rounded = F.round(number, 0).try_cast(f"decimal({precision},0)")
    return F.when(text.isNotNull(), rounded)


def lenient_unsigned(text: Column) -> Column:
    """Text read as an unsigned integer: leading white space skipped, then the leading digits.

    Text without leading digits gives 0; NULL stays NULL.
    """
    digits = F.regexp_extract(text, _UNSIGNED_PREFIX, 1)
    number = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("bigint")
    return F.when(text.isNotNull(), number)
