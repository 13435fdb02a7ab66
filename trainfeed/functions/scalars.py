"""Integer and date arithmetic that does not depend on session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for any ``bigint``."""
    return F.call_function("div", dividend, F.lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
