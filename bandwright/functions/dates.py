"""Date arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(time_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time_col), "week")


def month_start(time_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(time_col), "month")


def in_period(time_col: str, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp or date is in [`start`, `end`); None leaves that side unbounded."""
    bounds = [
        f"`{time_col}` {op} DATE '{day}'"
        for op, day in ((">=", start), ("<", end))
        if day
    ]
    return F.expr(" AND ".join([f"`{time_col}` IS NOT NULL", *bounds]))
