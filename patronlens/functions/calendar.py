"""Month arithmetic and English calendar names, independent of locale and time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_literal(value: date | None) -> Column:
    """Create a date literal that, unlike `lit`, bypasses the JVM's time zone and Julian calendar conversions."""
    return F.lit(value and value.isoformat()).cast("date")


def month_name(month_num: Column) -> Column:
    return F.element_at(F.lit(list(MONTH_NAMES)), month_num)


def month_short(month_num: Column) -> Column:
    return F.substring(month_name(month_num), 1, 3)


def day_name(date_col: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col))


def month_serial(date_col: Column) -> Column:
    """Return a sequential month index; subtracting two indices gives the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_idx: Column) -> Column:
    """Return the first day of the month for a `month_serial` index."""
    return F.make_date(
        F.floor(month_idx / 12).cast("int"), month_idx % 12 + 1, F.lit(1)
    )


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM, e.g. 2021-01."""
    return F.substring(date_col.cast("string"), 1, 7)


def month_label(date_col: Column) -> Column:
    """Format a date as MMM yyyy, e.g. Jan 2021."""
    return F.concat(
        month_short(F.month(date_col)),
        F.lit(" "),
        F.substring(date_col.cast("string"), 1, 4),
    )
