"""Calendar helpers that behave the same in every session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.text import as_column

# Short weekday names, Sunday first, as reports show them; index 0 is Sunday.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_index(ts: Column | str) -> Column:
    """Day of the week, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(as_column(ts)) - 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", as_column(start), as_column(end))


def period_index(day: Column | str, origin: dt.date, days: int) -> Column:
    """Zero-based number of the ``days``-long period holding ``day``.

    Floors, so dates before ``origin`` give negative periods and every period
    is exactly ``days`` long.  Not a calendar or ISO week.
    """
    offset = F.datediff(as_column(day), F.lit(origin))
    return F.floor(offset / F.lit(days)).cast("bigint")


def ymd_number(ts: Column | str) -> Column:
    """Date of ``ts`` as the integer ``yyyymmdd``."""
    value = as_column(ts)
    return (F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)).cast("int")
