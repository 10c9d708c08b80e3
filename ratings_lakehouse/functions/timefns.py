"""Time functions that never depend on the session time zone.

Ratings carry epoch seconds. Days, hours and weekdays are derived from the
epoch with integer arithmetic (UTC), or through an explicit IANA zone, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86400 * 1_000_000
# Seconds from the epoch that a timestamp can hold, in either direction.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(epoch_seconds: Column) -> Column:
    """The epoch, or NULL where no timestamp can hold it."""
    return F.when(epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds)


def epoch_to_timestamp(epoch_seconds: str | Column) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC; NULL beyond what a timestamp holds."""
    return F.timestamp_seconds(_in_range(_col(epoch_seconds)))


def utc_date_of_epoch(epoch_seconds: str | Column) -> Column:
    """UTC calendar day of an epoch in seconds; NULL for NULL and beyond what a timestamp holds."""
    days = F.floor(_in_range(_col(epoch_seconds)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def zoned_date_of_epoch(epoch_seconds: str | Column, zone: str) -> Column:
    """Calendar day of an epoch in the IANA ``zone``, with its daylight-saving rules.

    The epoch is first read as a zone-less UTC wall clock and then converted,
    which keeps two instants of a repeated autumn hour apart.
    """
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_date_of_epoch(epoch_seconds)
    # Build the UTC wall clock from integer fields: casts between timestamp
    # kinds would go through the session zone.
    utc_wall = F.make_timestamp_ntz(*_utc_fields(_col(epoch_seconds)))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.to_date(local)


def _utc_fields(epoch_seconds: Column) -> list[Column]:
    day = utc_date_of_epoch(epoch_seconds)
    secs = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    return [
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (secs / 3600).cast("int"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("decimal(8,6)"),
    ]


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def month_start(day: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def week_start(day: str | Column) -> Column:
    """Monday of the ISO week holding a date."""
    return F.date_trunc("week", _col(day)).cast("date")


def period_start(day: str | Column, period: str) -> Column:
    if period == "week":
        return week_start(day)
    if period == "month":
        return month_start(day)
    raise ValueError(f"period must be 'week' or 'month', got {period!r}")


def iso_weekday_of_epoch(epoch_seconds: str | Column) -> Column:
    """ISO day of week in UTC: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(_col(epoch_seconds) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def utc_hour_of_epoch(epoch_seconds: str | Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def hours_between_micros(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours as a double, fractions of a second included."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 3.6e9


def hours_between_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Whole-second difference of two timestamps, in hours."""
    return (F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))) / 3600.0
