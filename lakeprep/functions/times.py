"""Timestamp columns: parsing event text, zone conversion, minute arithmetic.

Event times are kept as TIMESTAMP_NTZ (a UTC wall clock).  Arithmetic below uses
calendar fields of the zoneless value, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with a space or 'T', then an optional '.' and 1 to 6 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event text as TIMESTAMP_NTZ; NULL for any other shape or an impossible date."""
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def utc_to_local(utc_wall_clock: Column | str, zone: Column | str) -> Column:
    """The UTC wall clock as the wall clock of ``zone`` (IANA rules); NULL zone gives NULL."""
    zone = _col(zone)
    return F.convert_timezone(F.lit("UTC"), zone, _col(utc_wall_clock))


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end (10:00:59 to 10:01:00 is 1), BIGINT."""
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (
        days * 1440
        + (F.hour(end) - F.hour(start)).cast("bigint") * 60
        + (F.minute(end) - F.minute(start)).cast("bigint")
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed time from start to end in microseconds, BIGINT."""
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), end) - F.date_part(F.lit("SECOND"), start)
    return (
        days * 86_400_000_000
        + (F.hour(end) - F.hour(start)).cast("bigint") * 3_600_000_000
        + (F.minute(end) - F.minute(start)).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def timestamp_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.fraction' without trailing zeros when non-zero."""
    return _col(ts).cast("string")
