"""Date expressions for the chart calendar. Every chart week is dated on a Saturday."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    datediff,
    floor,
    lit,
    next_day,
    when,
    year,
)

FIRST_CHART_DATE = date(1958, 8, 2)


def floor_to_chart_week(day: Column) -> Column:
    """Return the Saturday on or before ``day``."""
    return next_day(date_sub(day, 7), "Sat")


def ceil_to_chart_week(day: Column) -> Column:
    """Return the Saturday on or after ``day``."""
    return next_day(date_sub(day, 1), "Sat")


def previous_chart_week(day: Column) -> Column:
    """Return the last Saturday strictly before ``day``."""
    return floor_to_chart_week(date_sub(day, 1))


def next_chart_week(day: Column) -> Column:
    """Return the first Saturday strictly after ``day``."""
    return next_day(day, "Sat")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the weeks from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return floor(datediff(end, start) / 7)


def parse_request_date(text: Column, today: date) -> Column:
    """Parse ``OLDEST``, ``TODAY`` or a year-month-day string; null if invalid or out of range."""
    is_well_formed = text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    parsed_date = text.try_cast("date")
    return (
        when(text == "OLDEST", lit(FIRST_CHART_DATE))
        .when(text == "TODAY", lit(today))
        .when(
            is_well_formed & parsed_date.between(FIRST_CHART_DATE, today), parsed_date
        )
    )


def decade_start(day: Column) -> Column:
    """Return the first year of the decade containing ``day``, e.g. 1950."""
    return year(day) - year(day) % 10


def decade_label(day: Column, legacy: bool = False) -> Column:
    """Return a label such as ``1950s``. Legacy mode clamps it to the range 1960s to 2020s."""
    start = decade_start(day)
    if legacy:
        start = when(start < 1960, 1960).when(start > 2020, 2020).otherwise(start)
    return concat(start.cast("string"), lit("s"))
