"""Deterministic monetary sums that do not depend on row order.

Summing doubles gives slightly different totals between runs, making tie-breaking nondeterministic. Decimals avoid
this but are slow and have limited precision. Instead, each amount is split into fixed-point units of 1/10,000,
summed as integers up to a total of about 9e14, and a remainder that is zero for typical prices. Higher-precision
or larger values fall back to floating-point accuracy.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 10_000.0
_EXACT_AMOUNT_LIMIT = 2.0**53 / _FIXED_POINT_SCALE


def _split_fixed_point(amount: Column | str) -> tuple[Column, Column]:
    amount = F.col(amount) if isinstance(amount, str) else amount
    units = F.when(
        F.abs(amount) < _EXACT_AMOUNT_LIMIT, F.rint(amount * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return units, amount - units / _FIXED_POINT_SCALE


def money_sum(
    amount: Column | str, without: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum the non-null amounts in a group or `over` a window, returning 0 if there are none.

    `without` is an aggregate expression that selects one amount to exclude. Its units and remainder are subtracted
    separately, which preserves the precision of the other amounts even if it is much larger.
    """
    units, remainder = _split_fixed_point(amount)
    sums = F.try_sum(units.cast("long")), F.sum(units), F.sum(remainder)
    exact_sum, approx_sum, remainder = (
        sums if over is None else (agg.over(over) for agg in sums)
    )
    if without is not None:
        units, excluded_remainder = _split_fixed_point(without)
        exact_sum = F.try_subtract(exact_sum, units.cast("long"))
        approx_sum = approx_sum - units
        remainder = remainder - excluded_remainder
    return F.coalesce(
        F.coalesce(exact_sum.cast("double"), approx_sum) / _FIXED_POINT_SCALE
        + remainder,
        F.lit(0.0),
    )


def money_add(*amounts: Column | str) -> Column:
    """Add a few amount columns row-wise, giving the same result as `money_sum` on those values."""
    units, remainders = zip(*map(_split_fixed_point, amounts))
    return sum(units) / _FIXED_POINT_SCALE + sum(remainders)


def format_money(amount: Column) -> Column:
    """Format an amount as a chart label, e.g. $2.30M, $352K or $458.61."""
    return F.concat(
        F.lit("$"),
        F.when(
            amount >= 999_500, F.concat(F.format_number(amount / 1e6, 2), F.lit("M"))
        )
        .when(amount >= 1000, F.concat(F.format_number(amount / 1e3, 0), F.lit("K")))
        .otherwise(F.format_number(amount, 2)),
    )
