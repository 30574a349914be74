"""Time arithmetic in UTC. Nothing here depends on the time zone of the session."""

import calendar
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

FUTURE_TOLERANCE = DAY
MAX_AGE_YEARS = 10

# The time formats that collectors write, each with the exact shape that its text must have.
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_FORMATS = {
    STANDARD_FORMAT: rf"{_YEAR}-\d\d-\d\d {_TIME_OF_DAY}",
    "yyyy-MM-dd'T'HH:mm:ss": rf"{_YEAR}-\d\d-\d\dT{_TIME_OF_DAY}",
    "dd/MM/yyyy HH:mm:ss": rf"\d\d/\d\d/{_YEAR} {_TIME_OF_DAY}",
}


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // MICROSECOND


def period_number(epoch_micros: Column, period: timedelta) -> Column:
    """How many whole periods lie between 1970 and the instant; negative before 1970."""
    length = F.lit(micros(period))
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, length), length)


def floor_time(time: Column, period: timedelta) -> Column:
    """The start of the UTC second, minute, hour or day that holds ``time``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(period)))
    )


def utc_date(time: Column) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(period_number(F.unix_micros(time), DAY).cast("int"))


def week_start_date(day: Column | str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def utc_hour(time: Column) -> Column:
    """The hour of the UTC day, from 0 to 23."""
    return F.pmod(period_number(F.unix_micros(time), HOUR), F.lit(24))


def utc_midnight(day: Column) -> Column:
    """The timestamp at which a date starts in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * micros(DAY))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """The time from ``start`` to ``end`` as a fractional number of units."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros(unit)


def parse_time(text: Column, formats: Sequence[str] = (STANDARD_FORMAT,)) -> Column:
    """Read a UTC time in one of ``TIME_FORMATS``; null unless all of the text names a real time."""
    return F.coalesce(
        *(
            F.when(
                text.rlike(rf"\A{TIME_FORMATS[time_format]}\z"),
                F.try_to_timestamp(
                    F.concat(text, F.lit("Z")), F.lit(f"{time_format}X")
                ),
            )
            for time_format in formats
        )
    )


def is_future(time: Column, now: datetime) -> Column:
    """True for times more than a day after ``now``, which no clock drift explains."""
    return time > F.lit(as_utc(now) + FUTURE_TOLERANCE)


def is_too_old(time: Column, now: datetime) -> Column:
    """True for times more than ten calendar years before ``now``."""
    now = as_utc(now)
    year = now.year - MAX_AGE_YEARS
    day = min(now.day, calendar.monthrange(year, now.month)[1])
    return time < F.lit(now.replace(year=year, day=day))
