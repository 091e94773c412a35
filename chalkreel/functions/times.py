"""Parse dates, timestamps and durations from dirty data. Malformed values become null."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.numbers import truncated_number
from chalkreel.functions.text import extract_full_match

_ISO_TIMESTAMP = (
    r"((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?|\z))"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?"
)

# The first and last instants of the years 1 to 9999, in milliseconds since the epoch.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_AMOUNT = r"(\d+(?:\.\d+)?)"
_ISO_DURATION = rf"P(?!\z)(?:{_AMOUNT}W)?(?:{_AMOUNT}D)?(?:T(?!\z)(?:{_AMOUNT}H)?(?:{_AMOUNT}M)?(?:{_AMOUNT}S)?)?"
_ISO_DURATION_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)
_CLOCK_UNIT_SECONDS = (3_600, 60, 1)


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """Create a UTC timestamp literal. Values without a time zone are assumed to be UTC."""
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or date-time into a UTC timestamp. Values without an offset are assumed to be UTC."""
    normalized = F.translate(text, ",", ".")
    local, sign, hours, minutes = (
        extract_full_match(normalized, _ISO_TIMESTAMP, group) for group in (1, 2, 3, 4)
    )
    hours, minutes = (
        F.concat(sign, F.lit("0"), digits).cast("int") for digits in (hours, minutes)
    )
    return local.try_cast("timestamp_ntz") - F.make_dt_interval(
        hours=hours, mins=minutes
    )


def parse_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, given as a number or numeric string, to a UTC timestamp."""
    decimal_millis = millis.try_cast("decimal(18,3)")
    elapsed = F.make_dt_interval(secs=(decimal_millis / 1000).try_cast("decimal(18,6)"))
    return F.when(
        decimal_millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_literal("1970-01-01") + elapsed,
    )


def parse_calendar_date(text: Column | str) -> Column:
    """Parse the year-month-day before the first ``T``, without time zone conversion."""
    return extract_full_match(
        text, r"((?!0000)\d{4}-\d\d?-\d\d?)(?s:T.*)?", 1
    ).try_cast("date")


def parse_iso_duration_seconds(text: Column | str) -> Column:
    """Parse an ISO 8601 duration of weeks, days, hours, minutes and seconds into whole seconds."""
    normalized = F.translate(text, ",", ".")
    parts = [
        F.concat(
            F.lit("0"), extract_full_match(normalized, _ISO_DURATION, group)
        ).try_cast("decimal(28,9)")
        * seconds
        for group, seconds in enumerate(_ISO_DURATION_UNIT_SECONDS, start=1)
    ]
    return F.when(
        extract_full_match(normalized, _ISO_DURATION) != "",
        reduce(F.try_add, parts).try_cast("bigint"),
    )


def parse_hms_seconds(text: Column) -> Column:
    """Parse ``hours:minutes:seconds`` into seconds. Each field is truncated first and has no upper limit."""
    fields = F.split(text, ":")
    parts = [
        F.try_multiply(truncated_number(F.get(fields, index)), F.lit(seconds))
        for index, seconds in enumerate(_CLOCK_UNIT_SECONDS)
    ]
    return F.when(F.size(fields) == len(_CLOCK_UNIT_SECONDS), reduce(F.try_add, parts))
