"""Strict parsers for date and amount strings. Malformed input returns null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too permissive (2022-07, 1d, NaN, tabs), so validate the format first. Year 0 is rejected.
_US_DATE_PATTERN = r"^ *\d{1,2}/\d{1,2}/(?!0000)\d{4} *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted as 3/7/2023, 03/07/2023 or 2023-03-07, ignoring leading and trailing spaces."""
    year = F.substring_index(F.rtrim(text), "/", -1)
    month_and_day = F.replace(
        F.substring_index(F.ltrim(text), "/", 2), F.lit("/"), F.lit("-")
    )
    return (
        F.when(text.rlike(_US_DATE_PATTERN), F.concat(year, F.lit("-"), month_and_day))
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. Overflow gives infinity (see `finite_or_null`)."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def is_blank(value: Column) -> Column:
    """Check whether a value is null, empty or contains only spaces."""
    return value.isNull() | (F.trim(value.cast("string")) == "")
