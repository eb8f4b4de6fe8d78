"""Brute-force reference implementations of the numerical methods, sharing no code with the library."""

import math
import re
from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pandas as pd

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def parse_date(text: str) -> date | None:
    iso_text = re.sub(
        r"^(\d\d?)/(\d\d?)/(\d{4})$",
        lambda m: f"{m[3]}-{m[1]:0>2}-{m[2]:0>2}",
        text.strip(" "),
    )
    try:
        return (
            date.fromisoformat(iso_text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", iso_text)
            else None
        )
    except ValueError:
        return None


def parse_amount(text: str) -> float | None:
    return (
        float(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        else None
    )


def scaled_features(rfm: pd.DataFrame) -> np.ndarray:
    features = np.column_stack(
        [rfm.recency_days, np.log1p(rfm.order_count), np.log1p(rfm.monetary)]
    )
    return (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), 1
    )


def assign_clusters(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels, _ = assign_clusters(points, centroids)
        previous = centroids
        centroids = np.array(
            [
                points[labels == c].mean(axis=0) if c in labels else p
                for c, p in enumerate(previous)
            ]
        )
        if ((centroids - previous) ** 2).sum() <= tolerance:
            break
    return centroids, iteration


def fit_best_kmeans(points: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Return the labels and inertia of the best of ten k-means++ runs."""
    rng, runs = np.random.default_rng(1), []
    for _ in range(10):
        seeds = points[[rng.integers(len(points))]]
        while len(seeds) < k:
            sq_distances = assign_clusters(points, seeds)[1]
            seeds = np.vstack(
                [
                    seeds,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels, sq_distances = assign_clusters(
            points, run_lloyd(points, seeds, 1e-6)[0]
        )
        runs.append((labels, sq_distances.sum()))
    return min(runs, key=lambda run: run[1])


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(
            labels, np.sqrt(((points - point) ** 2).sum(axis=1))
        )
        intra = distance_sums[label] / max(sizes[label] - 1, 1)
        inter = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (inter - intra) / max(intra, inter)
            if sizes[label] > 1 and max(intra, inter) > 0
            else 0
        )
    return float(np.mean(scores))


def segment_names(customers: pd.DataFrame, decimals: int = 12) -> pd.Series:
    means = (
        customers.groupby("cluster")[["recency_days", "order_count", "monetary"]]
        .mean()
        .round(decimals)
    )
    r, f, m = (means * [1, -1, -1]).rank().to_numpy().T
    rules = {
        "Champions": (m == 1) & (r <= 2),
        "Loyal Customers": (m <= 2) & (f <= 2),
        "Recent Customers": r == 1,
        "At Risk": r >= len(means) - 1,
    }
    names = np.select(list(rules.values()), list(rules), "Needs Attention")
    return customers.cluster.map(dict(zip(means.index, names)))


def assert_good_segmentation(
    customers: pd.DataFrame, k_values: Sequence[int] | None = None, decimals: int = 12
) -> None:
    """Assert convergence, inertia and silhouette comparable to a reference fit, and correct segment names."""
    points = scaled_features(customers)
    labels = customers.cluster.to_numpy(dtype=int)
    k, k_values = labels.max() + 1, k_values or range(
        2, min(7, len(points) // 20 + 1) + 1
    )
    assert k in k_values and set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert (assign_clusters(points, centroids)[0] == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 1.05 * fit_best_kmeans(
        points, k
    )[1]
    score = silhouette(points, labels)
    assert all(
        silhouette(points, fit_best_kmeans(points, alt_k)[0]) <= score + 0.03
        for alt_k in k_values
        if alt_k != k
    )
    assert (customers.rfm_segment == segment_names(customers, decimals)).all()


def purchase_objective(
    coefficients: Sequence[float], summary: pd.DataFrame, penalizer: float = 0.01
) -> float:
    r, alpha, a, b = coefficients
    x, t_x, age = (summary[name].to_numpy(dtype=float) for name in ("x", "t_x", "age"))
    unique_x, inverse = np.unique(x, return_inverse=True)

    def log_beta(p, q):
        return _lgamma(p) + _lgamma(q) - _lgamma(p + q)

    log_alive = log_beta(a, b + unique_x)[inverse] - (r + x) * np.log(alpha + age)
    log_churned = log_beta(a + 1, b + (unique_x - 1))[inverse] - (r + x) * np.log(
        alpha + t_x
    )
    log_scale = (
        _lgamma(r + unique_x)[inverse]
        - math.lgamma(r)
        + r * math.log(alpha)
        - log_beta(a, b)
    )
    penalty = penalizer * (r**2 + (alpha / age.max()) ** 2 + a**2 + b**2)
    return penalty - (log_scale + np.logaddexp(log_alive, log_churned)).mean()


def spend_objective(
    coefficients: Sequence[float], summary: pd.DataFrame, penalizer: float = 0.001
) -> float:
    p, q, v = coefficients
    x = summary.x.to_numpy(dtype=float)
    m = summary.m.to_numpy()
    unique_x, inverse = np.unique(x, return_inverse=True)
    gamma_terms = (_lgamma(p * unique_x + q) - _lgamma(p * unique_x))[
        inverse
    ] - math.lgamma(q)
    power_terms = (
        q * math.log(v)
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(x * m + v)
    )
    return penalizer * (p**2 + q**2 + v**2) - (gamma_terms + power_terms).mean()


OBJECTIVES = {"bgnbd": purchase_objective, "gamma_gamma": spend_objective}


def minimise(
    objective: Callable[[np.ndarray], float], x0: Sequence[float]
) -> tuple[np.ndarray, float]:
    """Minimise `objective` with Nelder-Mead, searching in log space to keep the coefficients positive."""

    def evaluate(log_params: np.ndarray) -> tuple[float, np.ndarray]:
        return objective(np.exp(np.clip(log_params, -60, 30))), log_params

    simplex = [
        evaluate(np.log(x0) + step)
        for step in np.vstack([np.zeros(len(x0)), np.eye(len(x0))])
    ]
    for _ in range(3000):
        simplex.sort(key=lambda vertex: vertex[0])
        (best, best_point), (worst, worst_point) = simplex[0], simplex[-1]
        if worst - best < 1e-13:
            break
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        trial = evaluate(2 * centroid - worst_point)
        if trial[0] < best:
            trial = min(
                trial,
                evaluate(3 * centroid - 2 * worst_point),
                key=lambda vertex: vertex[0],
            )
        elif trial[0] >= simplex[-2][0]:
            trial = evaluate((centroid + worst_point) / 2)
        if trial[0] < worst:
            simplex[-1] = trial
        else:
            simplex = [evaluate((best_point + point) / 2) for _, point in simplex]
    return np.exp(np.clip(best_point, -60, 30)), best


def minimise_multistart(
    model: str, summary: pd.DataFrame, **options
) -> tuple[np.ndarray, float]:
    """Minimise the model's objective from widely spaced starting points and return the best result."""
    starts = {
        "bgnbd": [(1, summary.age.max(), 1, 1), (0.5, 30, 0.3, 3), (2, 200, 0.01, 0.1)],
        "gamma_gamma": [(1, 1, 1), (2, 3, summary.m.mean())],
    }
    results = [
        minimise(lambda params: OBJECTIVES[model](params, summary, **options), x0)
        for x0 in starts[model]
    ]
    return min(results, key=lambda result: result[1])


def prob_alive(
    coefficients: Sequence[float], x: float, t_x: float, age: float
) -> float:
    r, alpha, a, b = coefficients
    exponent = min((r + x) * math.log((alpha + age) / (alpha + t_x)), 600)
    return 1 / (1 + a / (b + (x - 1)) * math.exp(exponent)) if x else 1.0


def expected_purchases(
    coefficients: Sequence[float], x: float, t_x: float, age: float, days: float
) -> float:
    """Evaluate the published BG/NBD formula, summing its hypergeometric series term by term."""
    r, alpha, a, b = coefficients
    c = a + b + (x - 1)
    z = days / (alpha + age + days)
    series, term, j = 0.0, (1 - z) ** (r + x), 0
    while term > 1e-18 * series:
        series += term
        term *= (r + x + j) * (b + x + j) / ((c + j) * (j + 1)) * z
        j += 1
    return prob_alive(coefficients, x, t_x, age) * c / (a - 1) * (1 - series)


def lifetime_value(
    purchase_params: Sequence[float], spend_params: Sequence[float], x, t_x, age, m
) -> float:
    p, q, v = spend_params
    cumulative = [0.0] + [
        expected_purchases(purchase_params, x, t_x, age, 30 * month)
        for month in range(1, 13)
    ]
    return (
        p
        * (v + x * m)
        / (p * x + q - 1)
        * sum(np.diff(cumulative) / 1.01 ** np.arange(1, 13))
    )
