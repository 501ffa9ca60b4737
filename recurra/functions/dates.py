"""Date expressions shared by the reports.

Report parameters arrive as ``YYYYMMDD`` strings (or dates) and become date
literals, so Catalyst folds them and pushes range tests into the scan.
Month arithmetic uses ``add_months``: the day of month is kept and clamped to
the end of a shorter month (2024-05-31 less 3 months is 2024-02-29).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_report_date(value: str | dt.date) -> dt.date:
    """A report parameter as a date: ``'20240131'``, ``'2024-01-31'`` or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y-%m-%d" if "-" in text else "%Y%m%d"
    return dt.datetime.strptime(text, fmt).date()


def date_lit(value: str | dt.date) -> Column:
    return F.lit(parse_report_date(value))


def months_before(value: str | dt.date | Column, months: int) -> Column:
    """``value`` shifted back by whole calendar months (day kept, clamped)."""
    base = value if isinstance(value, Column) else date_lit(value)
    return F.add_months(base, -months)


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def days_in_month(date: Column) -> Column:
    """Number of days (28-31) of the calendar month holding ``date``."""
    return F.dayofmonth(F.last_day(date)).cast("long")


def inclusive_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` counting both ends; 0 or less when reversed."""
    return (F.datediff(end, start) + F.lit(1)).cast("long")


def within(date: Column, low: Column, high: Column) -> Column:
    """``low <= date <= high``; NULL (not true) when any operand is NULL."""
    return date.between(low, high)
