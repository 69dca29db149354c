"""Month buckets of the forecast.

Bucket 0 is everything due up to the end of the planning month, with no lower
bound, so overdue demand lands in the current month. Bucket ``n`` (1..months)
is the n-th whole calendar month after it. Later or unknown dates have no
bucket.

All bounds are computed once on the driver as date literals and compared with
the raw date column, so Catalyst can push ``d <= horizon_end`` into the Parquet
scan and fold the rest into whole-stage code.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(d: date, n: int) -> date:
    """Shift ``d`` by ``n`` calendar months, clamping to the month's last day."""
    month_index = d.year * 12 + (d.month - 1) + n
    year, month = divmod(month_index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(d.day, last))


def month_start(d: date) -> date:
    return d.replace(day=1)


def month_end(d: date) -> date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def bucket_first_day(as_of: date, n: int) -> date | None:
    """First day of bucket ``n``; bucket 0 has no lower bound."""
    return None if n == 0 else month_start(add_months(month_start(as_of), n))


def bucket_last_day(as_of: date, n: int) -> date:
    """Last day of bucket ``n``."""
    return month_end(add_months(month_start(as_of), n))


def bucket_month_start(as_of: date, n: int) -> date:
    """First day of the calendar month that bucket ``n`` reports."""
    return month_start(add_months(month_start(as_of), n))


def horizon_end(as_of: date, months: int) -> date:
    """Last day that still has a bucket."""
    return bucket_last_day(as_of, months)


def seed_window(as_of: date, months: int) -> tuple[date, date]:
    """Inclusive due-date range of the lines that seed forecast keys:
    one year back to ``months`` months ahead, to the day."""
    return add_months(as_of, -12), add_months(as_of, months)


def month_bucket(date_col: Column | str, as_of: date, months: int = 18) -> Column:
    """Bucket number (int) of a date column, NULL when the date has no bucket."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    offset = (F.year(d) - F.lit(as_of.year)) * 12 + (F.month(d) - F.lit(as_of.month))
    return (
        F.when(d <= F.lit(month_end(as_of)), F.lit(0))
        .when(d <= F.lit(horizon_end(as_of, months)), offset)
        .cast("int")
    )


def in_horizon(date_col: Column | str, as_of: date, months: int = 18) -> Column:
    """True when the date has a bucket; a plain range test that reaches the scan."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d <= F.lit(horizon_end(as_of, months))


def days_between(start: date, end: date) -> int:
    return (end - start) // timedelta(days=1)
