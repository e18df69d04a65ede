"""Functions for years and months stored as YYYY and YYYYMM integers, and dates stored as YYYYMMDD strings.

Registry dates are not validated against the calendar: ``00000000`` means missing, and 31 February still yields a year.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

# Registries fill unknown dates with this year or an earlier one.
PLACEHOLDER_YEAR = 1900


def parse_date_number(text: Column) -> Column:
    """Parse up to eight digits as an integer, ignoring surrounding spaces. Any other input yields null."""
    return when(text.rlike(r"\A *[0-9]{1,8} *\z"), text.try_cast("int"))


def event_date(text: Column) -> Column:
    """Parse an event date as a YYYYMMDD integer. Placeholder dates and other formats yield null."""
    date = parse_date_number(text)
    return when(date >= (PLACEHOLDER_YEAR + 1) * 10_000, date)


def year_of_date(date: Column) -> Column:
    """Convert YYYYMMDD to YYYY."""
    return floor(date / 10_000).cast("int")


def month_of_date(date: Column) -> Column:
    """Convert YYYYMMDD to YYYYMM, or null if the month is outside 01 to 12."""
    month = floor(date / 100).cast("int")
    return when((month % 100).between(1, 12), month)


def extract_year(month: Column) -> Column:
    """Convert YYYYMM to YYYY."""
    return floor(month / 100).cast("int")


def month_range(start: int, end: int) -> list[int]:
    """Return the calendar months from ``start`` to ``end`` inclusive, as YYYYMM."""
    return [month for month in range(start, end + 1) if 1 <= month % 100 <= 12]
