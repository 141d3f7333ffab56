"""Column expressions: calendar parts, value classes and report formatting."""

from moodweave.functions.calendar import (
    DAY_NAMES, calendar_columns, day_name, day_of_week, epoch_micros, is_weekend,
    iso_week, time_of_day, weekday0, whole_second,
)

__all__ = [
    "DAY_NAMES", "calendar_columns", "day_name", "day_of_week", "epoch_micros",
    "is_weekend", "iso_week", "time_of_day", "weekday0", "whole_second",
    
]
