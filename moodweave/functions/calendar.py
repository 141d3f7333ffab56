"""Calendar expressions over zone-less (``timestamp_ntz``) reading times.

All parts are read as stored.  Only extracted parts and casts are used, which
ignore the session time zone; ``date_format`` and ``timestamp_diff`` convert to
it, and shift times that a clock change skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(t: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, as a long."""
    t = _c(t)
    seconds = (F.unix_date(t.cast("date")).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60)
    # The second with its fraction is a decimal with six places.
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def weekday0(t: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(t))


def day_of_week(t: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7 (not Spark's ``dayofweek``, which starts on Sunday)."""
    return F.weekday(_c(t)) + 1


def day_name(t: Column | str) -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*map(F.lit, DAY_NAMES)), day_of_week(t))


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_c(t))


def time_of_day(hour: Column | str) -> Column:
    """Hours 6-11 give 1 (morning), 12-17 give 2, 18-23 give 3, 0-5 give 4 (night)."""
    h = _c(hour)
    return (F.when(h.between(6, 11), 1).when(h.between(12, 17), 2)
            .when(h.between(18, 23), 3).when(h.between(0, 5), 4)).cast("int")


def is_weekend(dow: Column | str) -> Column:
    """1 when the Monday = 1 weekday is Saturday or Sunday, else 0."""
    return (_c(dow) >= 6).cast("int")


def whole_second(t: Column | str) -> Column:
    """The second of the minute with the fraction dropped."""
    return F.floor(F.second(_c(t))).cast("int")


def calendar_columns(t: Column | str) -> dict[str, Column]:
    """Every calendar part of a time, keyed by output column name."""
    t = _c(t)
    dow = day_of_week(t)
    return {
        "date": F.to_date(t),
        "date_key": t.cast("date").cast("string"),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": whole_second(t),
        "day_name": day_name(t),
        "weekday0": weekday0(t),
        "day_of_week": dow,
        "iso_week": iso_week(t),
        "time_of_day": time_of_day(F.hour(t)),
        "is_weekend": is_weekend(dow),
    }
