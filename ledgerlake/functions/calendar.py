"""Calendar arithmetic with the bank's rules.

The bank moves dates by calendar months keeping the time of day, and snaps
to the target month's last day when the start is a month end or the day does
not exist there. Spark's ``add_months`` drops the time and only clamps, so it
is not used. Month differences are fractional with 31-day months, except when
both days match or both are month ends.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _last_day(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def shift_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Move ``ts`` by whole calendar months, keeping the time of day."""
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = _last_day(year, month)
    if ts.day == _last_day(ts.year, ts.month) or ts.day > last:
        day = last
    else:
        day = ts.day
    return ts.replace(year=year, month=month, day=day)


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(to_datetime(value)).cast("timestamp_ntz")


def _day_start(col: Column) -> Column:
    return F.to_date(col).cast("timestamp_ntz")


def shift_months_col(col: Column, months: int) -> Column:
    """Column form of :func:`shift_months` for a TIMESTAMP_NTZ column."""
    d = F.to_date(col)
    moved = F.add_months(d, months)
    day = F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)
    return day.cast("timestamp_ntz") + (col - _day_start(col))


def _seconds_of_day(col: Column) -> Column:
    return (F.hour(col) * 3600 + F.minute(col) * 60).cast("decimal(12,6)") + F.date_part(
        F.lit("SECOND"), col
    )


def months_between(a: Column, b: Column) -> Column:
    """Months from ``b`` to ``a``: whole when the days of month match or both
    are month ends (times ignored), else with a 31-day fraction."""
    da, db = F.to_date(a), F.to_date(b)
    whole = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    same = (F.dayofmonth(a) == F.dayofmonth(b)) | (
        (da == F.last_day(da)) & (db == F.last_day(db))
    )
    frac = (
        (F.dayofmonth(a) - F.dayofmonth(b)).cast("double")
        + (_seconds_of_day(a) - _seconds_of_day(b)).cast("double") / 86400.0
    ) / 31.0
    return F.when(same, whole.cast("double")).otherwise(whole.cast("double") + frac)


def cut_to_seconds(col: Column) -> Column:
    """Drop the sub-second part of a TIMESTAMP_NTZ, keeping the type."""
    frac = F.date_part(F.lit("SECOND"), col) - F.second(col)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), frac)
