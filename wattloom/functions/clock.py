"""UTC date and time helpers.

Column expressions use epoch arithmetic, so results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def floor_hour(timestamp: datetime) -> datetime:
    return as_utc(timestamp).replace(minute=0, second=0, microsecond=0)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def scheduled_run_times(
    start: datetime, end: datetime, interval: timedelta
) -> list[datetime]:
    """Return the run times from ``start`` to ``end`` inclusive, spaced ``interval`` apart."""
    start, end = as_utc(start), as_utc(end)
    return [start + i * interval for i in range((end - start) // interval + 1)]


def explode_hours(timestamps: list[datetime]) -> Column:
    """Explode each input row into one row per distinct hour in ``timestamps``."""
    hours = sorted({floor_hour(timestamp) for timestamp in timestamps})
    return F.explode(F.array(*[F.lit(hour) for hour in hours]).cast("array<timestamp>"))


def in_period(instant: str, start: datetime, end: datetime) -> Column:
    """Build a filter for the half-open range ``[start, end)`` that supports predicate pushdown."""
    return (F.col(instant) >= as_utc(start)) & (F.col(instant) < as_utc(end))


def in_any_period(
    instant: str, starts: Iterable[datetime], duration: timedelta
) -> Column:
    """Build a pushdown-friendly filter matching any ``[start, start + duration)`` range, merging overlaps."""
    periods: list[list[datetime]] = []
    for start in sorted(starts):
        if periods and start <= periods[-1][1]:
            periods[-1][1] = start + duration
        else:
            periods.append([start, start + duration])
    return reduce(
        or_, [in_period(instant, *period) for period in periods], F.lit(False)
    )


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / 3600)


def utc_hour(instant: Column | str) -> Column:
    return F.timestamp_seconds(epoch_hour(instant) * 3600)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def day_start(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def hour_of_day(instant: Column | str) -> Column:
    return F.pmod(epoch_hour(instant), F.lit(24)).cast("int")


def hour_bit(instant: Column | str) -> Column:
    """Return ``1 << hour_of_day``, so ``bit_or`` can aggregate a day's distinct hours into one bitmask."""
    return F.call_function("shiftleft", F.lit(1), hour_of_day(instant))


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the week containing ``instant``."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + hours * 3_600_000_000)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``."""
    return (epoch_hour(end) - epoch_hour(start)).cast("int")


def day_digits(instant: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, e.g. 20250216."""
    day = utc_day(instant)
    return F.year(day).cast("long") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def hour_digits(instant: Column | str) -> Column:
    """Return the hour as a yyyyMMddHH integer, e.g. 2025021605."""
    return day_digits(instant) * 100 + hour_of_day(instant)


def format_hour(instant: Column | str, date_pattern: str, suffix: str) -> Column:
    """Format the date with a ``date_format`` pattern, then append the two-digit hour and a literal suffix."""
    hour = F.lpad(hour_of_day(instant).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_day(instant), date_pattern), hour, F.lit(suffix))


def iso_hour(instant: Column | str) -> Column:
    """Format the hour as an ISO 8601 string, e.g. 2025-02-16T05:00:00."""
    return format_hour(instant, "yyyy-MM-dd'T'", ":00:00")
