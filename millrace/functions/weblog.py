"""Parsing of web server log lines in the combined log format.

    client - user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD target PROTOCOL" status bytes "referer" "agent"

A line is *well-formed* when it matches ``COMBINED_LOG_PATTERN`` from start to
end and its date is a real calendar date. Validation is one anchored regular
expression; the fields of a line that passed are then cut out with two
``split`` calls, which is far cheaper than one regex extraction per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

# Fields without spaces or quotes; \z, unlike $, lets no line break follow; time fields range-checked; offset +-hhmm.
COMBINED_LOG_PATTERN = (
    r'^[^\s"]+ - [^\s"]+ '
    r"\[\d{2}/(?:" + "|".join(MONTH_ABBREVIATIONS) + r")/\d{4}"
    r":(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](?:[01]\d|2[0-3])[0-5]\d\] "
    r'"[^\s"]+ [^\s"]+ [^\s"]+" \d{3} (?:\d+|-) "[^"]*" "[^"]*"\z'
)

_MONTHS_JOINED = "".join(MONTH_ABBREVIATIONS)


def matches_combined_format(line: Column) -> Column:
    """True when the line has the combined-format shape (date not yet checked)."""
    return line.isNotNull() & line.rlike(COMBINED_LOG_PATTERN)


def parse_combined_fields(line: Column) -> Column:
    """Struct of the fields of a line that matched ``COMBINED_LOG_PATTERN``.

    ``event_time`` is null when the date is not a real calendar date, which
    makes the line malformed. Every step is null-safe (``get``, ``try_cast``),
    so the expression may be evaluated on any line, even before the shape
    filter when the optimizer reorders predicates. ``user``, ``referer`` and ``agent`` are null
    when written as '-'; ``bytes`` is null when '-'.
    """
    tok = F.split(line, " ", 11)
    quoted = F.split(F.get(tok, 10), '"', -1)
    stamp = F.substring(F.get(tok, 3), 2, 20)  # dd/Mon/yyyy:HH:MM:SS
    offset = F.get(tok, 4)  # +hhmm]
    month = ((F.instr(F.lit(_MONTHS_JOINED), F.substring(stamp, 4, 3)) + 2) / 3).try_cast("int")
    local = F.try_make_timestamp(
        F.substring(stamp, 8, 4).try_cast("int"),
        month,
        F.substring(stamp, 1, 2).try_cast("int"),
        F.substring(stamp, 13, 2).try_cast("int"),
        F.substring(stamp, 16, 2).try_cast("int"),
        F.substring(stamp, 19, 2).try_cast("int"),
        F.lit("UTC"),
    )
    offset_seconds = (
        F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(offset, 2, 2).try_cast("int") * 3600 + F.substring(offset, 4, 2).try_cast("int") * 60)
    )
    event_time = F.timestamp_micros(F.unix_micros(local) - offset_seconds.cast("long") * 1_000_000)
    protocol_tok = F.get(tok, 7)
    target = F.get(tok, 6)
    return F.struct(
        F.get(tok, 0).alias("client"),
        F.nullif(F.get(tok, 2), F.lit("-")).alias("user"),
        event_time.alias("event_time"),
        F.substring(F.get(tok, 5), 2, 1 << 30).alias("method"),
        target.alias("target"),
        F.substring_index(target, "?", 1).alias("path"),
        F.substring(protocol_tok, F.lit(1), F.length(protocol_tok) - 1).alias("protocol"),
        F.get(tok, 8).try_cast("int").alias("status"),
        F.when(F.get(tok, 9) != "-", F.get(tok, 9).try_cast("long")).alias("bytes"),
        F.nullif(F.get(quoted, 1), F.lit("-")).alias("referer"),
        F.nullif(F.get(quoted, 3), F.lit("-")).alias("agent"),
    )


HIT_FIELDS = [
    "client", "user", "event_time", "method", "target", "path",
    "protocol", "status", "bytes", "referer", "agent",
]


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep well-formed lines and add their parsed fields as columns.

    Lines whose shape is wrong or whose date does not exist are dropped.
    """
    parsed = (
        df.where(matches_combined_format(F.col(line_col)))
        .withColumn("_f", parse_combined_fields(F.col(line_col)))
        .where(F.col("_f.event_time").isNotNull())
    )
    return parsed.select(*[c for c in df.columns], *[F.col(f"_f.{n}").alias(n) for n in HIT_FIELDS])


def status_class(status: Column) -> Column:
    """'2xx' style class of an HTTP status code."""
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))
