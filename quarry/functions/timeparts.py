"""Calendar parts of timestamps, computed in UTC whatever the session time zone.

Spark's ``to_date``/``date_trunc`` on a ``timestamp`` use the session time zone.
These helpers work on the epoch value instead, so a cluster whose session zone
is not UTC still gets UTC days, hours and months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def month_start(d) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hour_index(ts) -> Column:
    """Whole hours since the epoch (UTC), as a bigint."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))
