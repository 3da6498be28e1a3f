"""ISO-8601 calendar helpers: week labels, weekdays and week arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(date: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(date) + F.lit(1)


def iso_week_label(date: Column) -> Column:
    """The ISO week of a date as ``YYYY-Www``.

    The ISO year is the calendar year of the week's Thursday, so 2024-12-30
    belongs to 2025-W01.
    """
    thursday = F.date_add(date, F.lit(3) - F.weekday(date))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(date))


def next_iso_monday(date: Column) -> Column:
    """The Monday that starts the ISO week after the one holding ``date``."""
    return F.next_day(date, "Mon")


def _monday_of(label: str) -> dt.date:
    year, week = label.split("-W")
    return dt.date.fromisocalendar(int(year), int(week), 1)


def shift_iso_week(label: str, weeks: int) -> str:
    """Move an ISO week label by a number of weeks: ('2025-W01', -1) -> '2024-W52'."""
    iso = (_monday_of(label) + dt.timedelta(weeks=weeks)).isocalendar()
    return f"{iso.year:04d}-W{iso.week:02d}"


def previous_iso_week(label: Column) -> Column:
    """Column form of ``shift_iso_week(label, -1)`` for labels held in data."""
    year = F.split_part(label, F.lit("-W"), F.lit(1)).try_cast("int")
    week = F.split_part(label, F.lit("-W"), F.lit(2)).try_cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - F.lit(1)) * F.lit(7))
    return iso_week_label(F.date_sub(monday, 7))
