"""Per-customer log likelihoods for the two lifetime-value models, with analytic derivatives.

Spark SQL has no log-gamma function, so these run on Arrow batches. Both return one row per customer: the log
likelihood, its gradient with respect to the coefficients, and the upper triangle of its Hessian in row-major order.
"""

import numpy as np

_STIRLING_SHIFT = 10


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Return ln Gamma(z) and its first two derivatives (digamma and trigamma), stacked, for positive z.

    Stirling's series is accurate to 1e-13 for arguments >= 10; Gamma(z + 1) = z Gamma(z) shifts the result back to z.
    """
    factors = np.add.outer(np.arange(_STIRLING_SHIFT), z)
    shifted = z + _STIRLING_SHIFT
    inverses = 1 / factors
    log_shifted, u = np.log(shifted), 1 / shifted
    w = u * u
    value = (shifted - 0.5) * log_shifted - shifted + 0.5 * np.log(2 * np.pi)
    value += u * (1 / 12 - w * (1 / 360 - w * (1 / 1260 - w * (1 / 1680 - w / 1188))))
    digamma = (
        log_shifted
        - u / 2
        - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w * (1 / 240 - w / 132))))
    )
    trigamma = (
        u
        + w / 2
        + u * w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w * (1 / 30 - w * 5 / 66))))
    )
    return np.stack(
        [
            value - np.log(factors.prod(axis=0)),
            digamma - inverses.sum(axis=0),
            trigamma + (inverses**2).sum(axis=0),
        ]
    )


def purchase_terms(
    coefficients: np.ndarray, x: np.ndarray, t_x: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Compute BG/NBD log-likelihood terms, using L = L(active at `age`) * (1 + odds of dropout at `t_x`)."""
    r, alpha, a, b = coefficients
    bases = np.stack([r, b, a + b])
    # ln(Gamma(base + x) / Gamma(base)) and its derivatives.
    log_ratio_r, log_ratio_b, log_ratio_ab = (
        log_gamma(bases + x) - log_gamma(bases)
    ).swapaxes(0, 1)

    shape = r + x
    posterior_b = b + np.maximum(x - 1, 0)
    inv_alpha_age = 1 / (alpha + age)
    inv_alpha_tx = 1 / (alpha + t_x)
    log_time_ratio = np.log1p((age - t_x) * inv_alpha_tx)
    log_odds = np.where(
        x > 0, np.log(a / posterior_b) + shape * log_time_ratio, -np.inf
    )
    log_mixture = np.logaddexp(0, log_odds)
    p_dropout = np.exp(log_odds - log_mixture)
    dropout_var = np.exp(log_odds - 2 * log_mixture)
    # The gradient of log_odds.
    d_r = log_time_ratio
    d_alpha = shape * (inv_alpha_age - inv_alpha_tx)
    d_a = 1 / a
    d_b = -1 / posterior_b

    return np.column_stack(
        [
            log_ratio_r[0]
            + log_ratio_b[0]
            - log_ratio_ab[0]
            - r * np.log1p(age / alpha)
            + x * np.log(inv_alpha_age)
            + log_mixture,
            log_ratio_r[1] - np.log1p(age / alpha) + p_dropout * d_r,
            r / alpha - shape * inv_alpha_age + p_dropout * d_alpha,
            -log_ratio_ab[1] + p_dropout * d_a,
            log_ratio_b[1] - log_ratio_ab[1] + p_dropout * d_b,
            log_ratio_r[2] + dropout_var * d_r**2,
            1 / alpha
            - inv_alpha_age
            + p_dropout * (inv_alpha_age - inv_alpha_tx)
            + dropout_var * d_r * d_alpha,
            dropout_var * d_r * d_a,
            dropout_var * d_r * d_b,
            -r / alpha**2
            + shape
            * (inv_alpha_age**2 + p_dropout * (inv_alpha_tx**2 - inv_alpha_age**2))
            + dropout_var * d_alpha**2,
            dropout_var * d_alpha * d_a,
            dropout_var * d_alpha * d_b,
            -log_ratio_ab[2] - (p_dropout * d_a) ** 2,
            -log_ratio_ab[2] + dropout_var * d_a * d_b,
            log_ratio_b[2] - log_ratio_ab[2] + (p_dropout + dropout_var) * d_b**2,
        ]
    )


def spend_terms(coefficients: np.ndarray, x: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Compute Gamma-Gamma log-likelihood terms for a mean order value `m` over `x` purchases."""
    p, q, v = coefficients
    shape, total_spend = p * x, x * m
    lgamma_sum, lgamma_shape, lgamma_q = log_gamma(
        np.stack(np.broadcast_arrays(shape + q, shape, q))
    ).swapaxes(0, 1)
    log_spend_share = -np.log1p(v / total_spend)
    log_prior_share = -np.log1p(total_spend / v)
    inv_total = 1 / (total_spend + v)
    return np.column_stack(
        [
            lgamma_sum[0]
            - lgamma_shape[0]
            - lgamma_q[0]
            - np.log(m)
            + shape * log_spend_share
            + q * log_prior_share,
            x * (lgamma_sum[1] - lgamma_shape[1] + log_spend_share),
            lgamma_sum[1] - lgamma_q[1] + log_prior_share,
            q / v - (shape + q) * inv_total,
            x**2 * (lgamma_sum[2] - lgamma_shape[2]),
            x * lgamma_sum[2],
            -x * inv_total,
            lgamma_sum[2] - lgamma_q[2],
            1 / v - inv_total,
            -q / v**2 + (shape + q) * inv_total**2,
        ]
    )
