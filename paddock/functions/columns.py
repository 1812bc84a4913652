"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A start time the races feed can be read as: two-digit hour 00-23, minute and second 00-59.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"

#: Format of a delivery date and of a batch name.
DATE_FORMAT = "yyyy-MM-dd"


def is_clock_time(time: Column) -> Column:
    """True when ``time`` is exactly HH:mm:ss; NULL stays NULL."""
    return time.rlike(CLOCK_TIME_PATTERN)


def is_malformed_time(time: Column) -> Column:
    """True for a delivered time that is present but not a clock time."""
    return time.isNotNull() & ~is_clock_time(time)


def combine_date_time(date: Column, time: Column) -> Column:
    """The instant ``date`` + ``time`` in UTC, or NULL when either is missing or malformed.

    Built with ``make_timestamp`` and an explicit zone, so the result does not
    depend on the session time zone and never raises on bad input.
    """
    ok = is_clock_time(time)
    hour = F.regexp_extract(time, CLOCK_TIME_PATTERN, 1).cast("int")
    minute = F.regexp_extract(time, CLOCK_TIME_PATTERN, 2).cast("int")
    second = F.regexp_extract(time, CLOCK_TIME_PATTERN, 3).cast("decimal(8,6)")
    stamp = F.make_timestamp(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second, F.lit("UTC"))
    return F.when(date.isNotNull() & ok, stamp)


def concat_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL (no trimming)."""
    return F.concat(forename, F.lit(" "), surname)


def position_score(position: Column, base: int = 11) -> Column:
    """Score of a finishing position: ``base - position`` (11 for a top-ten scale)."""
    return (F.lit(base) - position).cast("int")


def points_as_int(points: Column) -> Column:
    """Points cut toward zero to an integer (12.5 gives 12)."""
    return points.cast("int")


def load_time() -> Column:
    """Audit timestamp of the load."""
    return F.current_timestamp()


def race_bucket(race_id: Column, width: int) -> Column:
    """Storage bucket of a race: neighbouring race ids share a folder."""
    return F.floor(race_id / F.lit(width)).cast("long")


def format_batch_date(ts: Column) -> Column:
    """A timestamp as the ``yyyy-MM-dd`` name of its batch (session zone is UTC)."""
    return F.date_format(ts, DATE_FORMAT)


#: A lap time: minutes, seconds from 00 to 59, thousandths.
LAP_TIME_PATTERN = r"^([0-9]{1,9}):([0-5][0-9])\.([0-9]{3})$"


def duration_ms(duration: Column) -> Column:
    """A lap time ``m:ss.sss`` in milliseconds; NULL for any other text."""
    part = lambda i: F.regexp_extract(duration, LAP_TIME_PATTERN, i).cast("long")
    return F.when(duration.rlike(LAP_TIME_PATTERN), part(1) * 60_000 + part(2) * 1000 + part(3))
