"""Time-axis expressions: calendar month offsets, lookback windows, hour offsets and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_MONTH = 30  # a lookback month counts as 30 days


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_offset(anchor, ts) -> Column:
    """Calendar months from ``ts`` to ``anchor``, ignoring the day of month."""
    a, t = _c(anchor), _c(ts)
    return (F.lit(12) * (F.year(a) - F.year(t)) + F.month(a) - F.month(t)).cast("int")


def in_lookback(anchor, ts, months: int) -> Column:
    """True when ``ts`` lies 30 to 30*months days before ``anchor``, both ends included.

    ``months = 0`` disables the window (every non-null pair passes).
    """
    a, t = _c(anchor), _c(ts)
    if months == 0:
        return a.isNotNull() & t.isNotNull()
    lo = F.make_dt_interval(F.lit(DAYS_PER_MONTH))
    hi = F.make_dt_interval(F.lit(DAYS_PER_MONTH * months))
    gap = a - t
    return (gap >= lo) & (gap <= hi)


def offset_to_time(start, hours) -> Column:
    """``start`` plus the hour offset rounded half to even to whole hours."""
    return F.timestamp_add("HOUR", F.bround(_c(hours), 0).cast("int"), _c(start))


def hours_to_end(ts, end, total: bool = False) -> Column:
    """Whole hours from ``ts`` to ``end``; by default only the hour component (0-23)."""
    h = F.timestamp_diff("HOUR", _c(ts), _c(end))
    return (h if total else h % 24).cast("int")


def period_bucket(hours, width: int = 6) -> Column:
    """Period number ``floor(hours / width)``; negative offsets give negative periods."""
    return F.floor(_c(hours) / F.lit(float(width))).cast("int")


def whole_hours(start, end) -> Column:
    """Elapsed whole hours between two timestamps, the partial hour dropped."""
    return F.timestamp_diff("HOUR", _c(start), _c(end)).cast("long")


def duration_periods(start, end, width: int = 6) -> Column:
    return F.floor(whole_hours(start, end) / F.lit(width)).cast("int")
