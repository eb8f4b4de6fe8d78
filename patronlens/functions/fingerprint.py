"""128-bit row hashes, so duplicate detection shuffles 16 bytes per row instead of entire wide rows.

The probability of any collision among a trillion distinct rows is about 1e-15.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def fingerprint(*values: Column | str) -> list[Column]:
    """Hash `values` into the two `FINGERPRINT_COLUMNS`. As in `groupBy`, null equals null and NaN equals NaN."""
    columns = [
        quoted_col(value) if isinstance(value, str) else value for value in values
    ]
    # xxhash64 skips nulls, so without null flags (null, 'a') would collide with ('a', null).
    hash_inputs = columns + [F.isnull(column) for column in columns]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
