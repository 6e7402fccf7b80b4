"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; these helpers derive UTC dates and hours from the
microseconds since the epoch, so a session set to another zone gives the
same days and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, as a clock shows them."""
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * MICROS_PER_SECOND + (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference in seconds (fractional) between two timestamps."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
