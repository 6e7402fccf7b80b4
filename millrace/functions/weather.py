"""Fixed-width weather station records.

Layout of an intact 47-character record (1-based columns):

    1-6   station id           7-18  UTC time yyyyMMddHHmm
    19-24 latitude, 1/1000 deg 25-31 longitude, 1/1000 deg
    32-36 elevation, metres    37-41 air temperature, 1/10 degC (+9999 missing)
    42    quality code         43-47 sea-level pressure, 1/10 hPa (99999 missing)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_PATTERN = r"^\d{6}\d{12}[+-]\d{5}[+-]\d{6}[+-]\d{4}[+-]\d{4}[0129]\d{5}\z"
MISSING_TEMPERATURE = "+9999"
MISSING_PRESSURE = "99999"
USABLE_QUALITY = ("0", "1")


def _field(line: Column, start: int, length: int) -> Column:
    return F.substring(line, start, length)


def obs_time(line: Column) -> Column:
    """UTC observation time; null when the date or time does not exist."""
    return F.try_make_timestamp(
        _field(line, 7, 4).try_cast("int"),
        _field(line, 11, 2).try_cast("int"),
        _field(line, 13, 2).try_cast("int"),
        _field(line, 15, 2).try_cast("int"),
        _field(line, 17, 2).try_cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )


def invalid_reason(line: Column) -> Column:
    """Why a record is invalid, or null when it is valid."""
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(F.length(line) != 47, F.lit("wrong_length"))
        .when(~line.rlike(RECORD_PATTERN), F.lit("bad_field"))
        .when(obs_time(line).isNull(), F.lit("bad_time"))
    )


def is_valid(line: Column) -> Column:
    return line.isNotNull() & line.rlike(RECORD_PATTERN) & obs_time(line).isNotNull()


def parsed_fields(line: Column) -> list[Column]:
    """Typed columns of a valid record."""
    temp = _field(line, 37, 5)
    pressure = _field(line, 43, 5)
    return [
        _field(line, 1, 6).alias("station"),
        obs_time(line).alias("obs_time"),
        (_field(line, 19, 6).try_cast("int") / 1000.0).alias("latitude"),
        (_field(line, 25, 7).try_cast("int") / 1000.0).alias("longitude"),
        _field(line, 32, 5).try_cast("int").alias("elevation"),
        F.when(temp != MISSING_TEMPERATURE, temp.try_cast("int") / 10.0).alias("temperature"),
        _field(line, 42, 1).alias("quality"),
        F.when(pressure != MISSING_PRESSURE, pressure.try_cast("int") / 10.0).alias("pressure"),
    ]


def usable_reading(line: Column) -> Column:
    """Temperature present and quality good or suspect."""
    return (_field(line, 37, 5) != MISSING_TEMPERATURE) & _field(line, 42, 1).isin(*USABLE_QUALITY)
