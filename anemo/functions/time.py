"""Time helpers that do not depend on the session time zone.

Every calendar computation here goes through epoch microseconds, so a UTC day,
hour or month is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.floor(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def floor_to_step(ts: Column | str, step_seconds: int) -> Column:
    """Truncate ``ts`` to a multiple of ``step_seconds`` since the epoch (UTC clock hours for 3600)."""
    step = step_seconds * MICROS_PER_SECOND
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))
