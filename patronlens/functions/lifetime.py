"""Forecast expressions for the purchase and spend models, using the columns x, t_x, age and m.

The purchase model is BG/NBD (Fader, Hardie and Lee, "Counting Your Customers the Easy Way", 2005) and the
spend model is Gamma-Gamma (Fader, Hardie and Lee, "RFM and CLV", 2005).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.models import PurchaseModel, SpendModel

FORECAST_EPSILON = 1e-12
_TERMS_PER_BLOCK = 24
_SERIES_PRECISION = 1e-15


def zero_if_negligible(forecast: Column) -> Column:
    """Replace forecasts below `FORECAST_EPSILON`, typical of long-inactive customers, with zero."""
    return F.when(forecast < FORECAST_EPSILON, 0.0).otherwise(forecast)


def prob_alive(model: PurchaseModel) -> Column:
    """Return the probability that a customer is still active, which is 1 before their first repeat purchase."""
    r, alpha, a, b = map(F.lit, model)
    x = F.col("x")
    t_x = F.col("t_x")
    age = F.col("age")
    dropout_log_odds = F.log(a / (b + (x - 1))) + (r + x) * F.log1p(
        (age - t_x) / (alpha + t_x)
    )
    return F.when(x == 0, 1.0).otherwise(1 / (1 + F.exp(dropout_log_odds)))


def expected_order_value(model: SpendModel) -> Column:
    """Return the expected spend per future purchase, or null where the model has no finite mean."""
    p, q, v = map(F.lit, model)
    x = F.col("x")
    return F.when(p * x + q > 1, p * (v + x * F.col("m")) / (p * x + q - 1))


def expected_purchases_if_alive(
    model: PurchaseModel, x: Column, horizon_weights: Sequence[Mapping[float, float]]
) -> Column:
    """Return an array of expected purchases for an active customer, or null if `x` or any coefficient is null.

    Each entry of `horizon_weights` maps horizons in days to weights and yields one weighted sum: {90: 1} gives the
    purchases in the next 90 days. The series length varies by customer, so Spark could only evaluate it term by
    term in interpreted mode. It is summed on Arrow batches instead.
    """
    horizons = sorted({horizon for weights in horizon_weights for horizon in weights})

    @F.arrow_udf("array<double>")
    def purchase_series(*columns: pa.Array) -> pa.Array:
        inputs = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
        )
        is_valid = np.isfinite(inputs).all(axis=0)
        forecasts = dict(
            zip(horizons, sum_purchase_series(*inputs[:, is_valid], horizons))
        )
        values = np.column_stack(
            [
                sum(weight * forecasts[horizon] for horizon, weight in weights.items())
                for weights in horizon_weights
            ]
        )
        offsets = np.concatenate([[0], np.cumsum(is_valid)]).astype(np.int32) * len(
            horizon_weights
        )
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_valid)
        )

    return purchase_series(x, F.col("age"), *map(F.lit, model))


def discounted_horizon_weights(
    months: int, days_per_month: int, discount_rate: float
) -> dict[int, float]:
    """Return horizon weights that sum each month's purchases, discounted at the monthly `discount_rate`."""
    factors = [(1 + discount_rate) ** -month for month in range(1, months + 1)] + [0.0]
    return {
        days_per_month * month: factors[month - 1] - factors[month]
        for month in range(1, months + 1)
    }


def sum_purchase_series(
    x: np.ndarray,
    age: np.ndarray,
    r: np.ndarray,
    alpha: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    horizons: Sequence[float],
) -> np.ndarray:
    """Compute expected purchases with one row per horizon (in days, ascending) and one column per active customer.

    Without dropout, the number of purchase opportunities n is negative binomial. A customer makes the j-th purchase
    only if they survive the previous j - 1. Summing over n is equivalent to the paper's hypergeometric formula, but
    all terms are positive, which avoids cancellation, a special case at a = 1, and overflow for daily buyers.
    """
    shape = r + x
    odds = np.divide.outer(horizons, alpha + age)
    total = np.zeros_like(odds)
    log_pmf = -shape * np.log1p(odds)
    survival = np.ones_like(x)
    purchases = np.zeros_like(x)

    # Sum the terms in blocks, each a polynomial in z scaled by the probability of the preceding `n` opportunities.
    pending, n = np.arange(len(x)), 0
    while len(pending):
        term_idx = np.arange(n, n + _TERMS_PER_BLOCK)[:, None]
        binomial_ratios = np.cumprod(
            (shape[pending] + term_idx) / (term_idx + 1), axis=0
        )
        posterior_b = b[pending] + x[pending] + term_idx
        block_survival = np.cumprod(
            np.vstack([survival[pending], posterior_b / (a[pending] + posterior_b)]),
            axis=0,
        )
        block_purchases = purchases[pending] + np.cumsum(block_survival[:-1], axis=0)

        z = odds[:, pending] / (1 + odds[:, pending])
        block_sum = np.zeros_like(z)
        for coefficient in (binomial_ratios * block_purchases)[::-1]:
            block_sum += coefficient
            block_sum *= z
        total[:, pending] += np.exp(log_pmf[:, pending]) * block_sum
        log_pmf[:, pending] += np.log(binomial_ratios[-1]) + _TERMS_PER_BLOCK * np.log(
            z
        )
        survival[pending], purchases[pending], n = (
            block_survival[-1],
            block_purchases[-1],
            n + _TERMS_PER_BLOCK,
        )

        # The longest horizon converges last; once n exceeds its mean, the terms decay geometrically.
        tail = np.exp(log_pmf[-1, pending]) * purchases[pending] / (1 - z[-1])
        pending = pending[
            (n <= shape[pending] * odds[-1, pending])
            | (tail > _SERIES_PRECISION * total[-1, pending])
        ]
    return np.maximum.accumulate(total, axis=0)
