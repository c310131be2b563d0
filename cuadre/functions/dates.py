"""Date and time expressions. All are timezone-naive and independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    month,
    regexp_replace,
    when,
    year,
)

from cuadre.settings import Period

# Month names as they are written on the tax return.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

_DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight at the start of `day`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_period(column: str, period: Period) -> Column:
    """Check whether a date or timestamp falls within the period, including its last day.

    Uses a plain range predicate so that scans can be pruned.
    """
    end_exclusive = period.end + timedelta(days=1)
    return (col(column) >= start_of_day(period.start)) & (
        col(column) < start_of_day(end_exclusive)
    )


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def parse_day_first(column: str) -> Column:
    """Parse d/M/yyyy strictly. Return null for other formats and invalid dates."""
    iso_date = regexp_replace(column, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(col(column).rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def parse_timestamp(column: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss strictly. Return null for any other input."""
    return when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def year_month(column: Column | str) -> Column:
    """Return the year and month as a yyyymm integer."""
    return year(column) * 100 + month(column)


def month_index(column: Column | str) -> Column:
    """Return the number of months since the start of year 0, for calendar month arithmetic."""
    return year(column) * 12 + month(column) - 1


def spanish_month(column: str) -> Column:
    """Return the Spanish month name for a yyyymm integer."""
    return element_at(lit(list(SPANISH_MONTHS)), col(column) % 100)


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (col(end) - col(start)).cast("long")
