"""Time literals and conversions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock origin used to turn zone-less timestamps into seconds.
_NTZ_EPOCH = "1970-01-01 00:00:00"


def ntz(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def utc(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text + "+00:00").cast("timestamp")


def ntz_seconds(col: Column | str) -> Column:
    """Whole seconds of a TIMESTAMP_NTZ value since 1970-01-01 00:00:00.

    Built from the wall-clock fields: timestamp arithmetic would pass the value
    through the session time zone and shift times near clock changes.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(c.cast("date"), F.lit(_NTZ_EPOCH[:10]).cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds (a double with a microsecond fraction) as a TIMESTAMP."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.round(c * 1_000_000).cast("long"))


def utc_clock(col: Column | str) -> Column:
    """'HH:mm:ss' of epoch seconds in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    secs = F.pmod(F.floor(c).cast("long"), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int")
    )


def ntz_text(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a TIMESTAMP_NTZ from its wall-clock fields.

    Formatting through ``date_format`` would pass the value through the session
    time zone, which shifts wall-clock times that fall into a daylight-saving gap.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c),
    )
