"""Derive hours, weekdays and shifts from local wall-clock timestamps.

These expressions are independent of the session time zone. They avoid ``date_trunc`` and
``timestampdiff``, which would shift a timestamp that falls in a daylight-saving gap of that zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_sub,
    expr,
    get,
    lit,
    make_dt_interval,
    pmod,
    when,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# The planners' shift names, and the hours of the lunch and dinner peaks.
PEAK_LUNCH = "Peak Lunch"
PEAK_DINNER = "Peak Dinner"
SUPER_PEAK_DINNER = "Super Peak Dinner"
OFF_PEAK = "Other"
LUNCH_HOURS = (12, 13)
DINNER_HOURS = (19, 20)

# An operating day runs from 07:00 to 06:59, so work after midnight counts towards the previous day.
OPERATING_DAY_START = 7


def minutes_between(start: Column, end: Column) -> Column:
    """Return minutes from ``start`` to ``end``, both truncated to the minute (:59 to :01 is 1)."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    elapsed = (end - origin).cast("interval minute") - (start - origin).cast(
        "interval minute"
    )
    return elapsed.cast("long")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def weekday_name(day: Column) -> Column:
    """Return 'Mon' to 'Sun'. Uses a lookup because ``dayname`` builds a formatter for every row."""
    return get(lit(list(WEEKDAYS)), F.weekday(day))


def weekday_number(name: Column, sunday_first: Column) -> Column:
    """Map a weekday name to 1-7, starting on Sunday if ``sunday_first``, otherwise on Monday."""
    iso_weekday = array_position(lit(list(WEEKDAYS)), name).cast("int")
    return when(sunday_first, iso_weekday % 7 + 1).otherwise(iso_weekday)


def shift_label(hour: Column, weekday: Column, lunch_label: str = PEAK_LUNCH) -> Column:
    """Map an hour and weekday name to a shift: weekday lunch, dinner, Fri-Sun dinner or other."""
    is_dinner = hour.isin(*DINNER_HOURS)
    return (
        when(hour.isin(*LUNCH_HOURS) & ~weekday.isin("Sat", "Sun"), lunch_label)
        .when(is_dinner & weekday.isin("Fri", "Sat", "Sun"), SUPER_PEAK_DINNER)
        .when(is_dinner, PEAK_DINNER)
        .otherwise(OFF_PEAK)
    )


def operating_hour(hour: Column) -> Column:
    """Convert a clock hour to an operating-day hour, from 7 to 30."""
    return pmod(hour - OPERATING_DAY_START, 24) + OPERATING_DAY_START


def operating_date(calendar_date: Column, hour: Column) -> Column:
    """Return the operating date for ``hour`` on ``calendar_date``."""
    return date_sub(calendar_date, (hour < OPERATING_DAY_START).cast("int"))
