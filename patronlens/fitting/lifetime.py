"""Penalised maximum-likelihood fits of the purchase model (bgnbd) and the spend model (gamma_gamma).

The objective is the mean negative log likelihood of the repeat customers plus an L2 penalty: the penalizer times
the sum of squared coefficients, with alpha scaled by the maximum age. Coefficients are optimised in log space
to keep them positive. A single aggregation computes the value, gradient and Hessian for all
pending fits.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.execution import materialize, create_local_df
from patronlens.fitting.iteration import (
    CANDIDATE_SCHEMA,
    IterativeAlgorithm,
    fit_iteratively,
)
from patronlens.fitting.likelihoods import purchase_terms, spend_terms
from patronlens.fitting.newton import SEARCH_SCHEMA, continue_search, start_search
from patronlens.fitting.sketch import GridSketch, apply_to_sketches
from patronlens.models import LIFETIME_MODELS, PurchaseModel, SpendModel
from patronlens.operators.customers import PURCHASE_SUMMARY_COLUMNS, repeat_customers

log = logging.getLogger(__name__)

# Penalizers for each model, tried in order until a fit converges.
PENALIZERS = {
    "bgnbd": (0.01, 0.1, 0.5, 1.0, 2.0),
    "gamma_gamma": (0.001, 0.01, 0.1, 0.5),
}

SKETCH_CELLS = 1024

# Small populations can have two local minima, one with steady dropout and one with almost none,
# so the search starts from both regions. Alpha is given as a fraction of the maximum age.
_STARTS = {
    "bgnbd": ((1.0, 0.1, 1.0, 2.0), (1.0, 0.1, 0.001, 0.01)),
    "gamma_gamma": ((1.0, 1.0, 1.0),),
}
_PARTS = {"bgnbd": 0, "gamma_gamma": 1}
_MOST_TERMS = 15
# `retries` holds the remaining (attempt, starting point) index pairs to try if a candidate's search fails.
_STATE = (
    "fit int, model string, penalizers array<double>, attempt int, retries array<array<int>>, customers long, "
    f"{SEARCH_SCHEMA}, {CANDIDATE_SCHEMA}"
)
_COEFFICIENT = "model string, param string, coef double, std_error double, lower_95 double, upper_95 double"


class FitRequest(NamedTuple):
    """A model to fit and the penalizers to try, in order."""

    model: str
    penalizers: Sequence[float]


class FitResult(NamedTuple):
    """A converged fit. `hessian` is the Hessian of the objective with respect to the log coefficients."""

    model: str
    coefficients: PurchaseModel | SpendModel
    penalizer: float
    objective: float
    customers: int
    hessian: np.ndarray


def build_fallback_requests(*models: str) -> list[FitRequest]:
    """Build a fit request for each of `models` with its default sequence of fallback penalizers."""
    return [FitRequest(model, PENALIZERS[model]) for model in models]


def fit_per_group(
    summary_df: DataFrame,
    requests: Sequence[FitRequest],
    by: Sequence[str],
    allows_spend: Column | bool = True,
) -> DataFrame:
    """Fit a materialized purchase summary, returning one row per request and group with repeat customers.

    `fit` is the request index. penalizer, coefficients, objective and hessian are null if every attempt failed.
    The spend model is fitted only where `allows_spend` is true.
    """

    def init_states(sketches: dict[int, GridSketch]) -> list[dict]:
        return [
            state | {"fit": request_idx, "candidate": candidate_idx}
            for request_idx, request in enumerate(requests)
            if _PARTS[request.model] in sketches
            for candidate_idx, state in enumerate(
                _init_candidates(request, sketches[_PARTS[request.model]])
            )
        ]

    model_inputs = F.inline(
        F.array(
            *map(
                _build_sketch_coordinates,
                sorted({request.model for request in requests}),
            )
        )
    )
    points_df = repeat_customers(summary_df).select(
        *by, F.lit(allows_spend).alias("allowed"), model_inputs
    )
    points_df = points_df.where(F.col("allowed") | (F.col("part") == _PARTS["bgnbd"]))
    axes = [F.col(name) for name in points_df.columns[-3:]]
    states_df = apply_to_sketches(
        points_df, by, F.col("part"), axes, SKETCH_CELLS, init_states, _STATE
    )
    # Deduplicate model inputs so each is evaluated once; for the purchase model, the date range bounds the row count.
    weighted_df = materialize(
        points_df.groupBy(*by, "part", *PURCHASE_SUMMARY_COLUMNS).agg(
            F.count("*").alias("weight")
        )
    )
    result_columns = {
        "penalizer": F.get("penalizers", "attempt"),
        "coefficients": F.transform("point", lambda value: F.exp(value)),
        "objective": F.col("objective"),
        "hessian": F.col("hessian"),
    }
    return fit_iteratively(
        weighted_df,
        states_df,
        IterativeAlgorithm(
            "fit", ("model", "trial"), _aggregate_likelihood_terms, _take_newton_step
        ),
        by,
    ).select(
        *by,
        "fit",
        "model",
        "customers",
        *(
            F.when(F.col("converged"), value).alias(name)
            for name, value in result_columns.items()
        ),
    )


def fit_models(
    summary_df: DataFrame, requests: Sequence[FitRequest]
) -> list[FitResult | None]:
    """Fit a single population. A request's result is None if it has no repeat customers or all attempts failed."""
    fits = [None] * len(requests)
    for row in fit_per_group(summary_df, requests, by=()).collect():
        penalizers = list(requests[row.fit].penalizers)
        for penalizer in (
            penalizers
            if row.coefficients is None
            else penalizers[: penalizers.index(row.penalizer)]
        ):
            log.warning(
                "The %s fit did not converge with penalizer %s.", row.model, penalizer
            )
        if row.coefficients is not None:
            coefficients = LIFETIME_MODELS[row.model](*row.coefficients)
            hessian = np.reshape(row.hessian, (len(coefficients), -1))
            fits[row.fit] = FitResult(
                row.model,
                coefficients,
                row.penalizer,
                row.objective,
                row.customers,
                hessian,
            )
            log.info(
                "Fitted %s to %d customers with penalizer %s.",
                coefficients,
                row.customers,
                row.penalizer,
            )
    return fits


def coefficient_summary(
    spark: SparkSession, fits: Sequence[FitResult | None]
) -> DataFrame:
    """Return each fitted coefficient with its delta-method standard error and 95% confidence interval.

    These are unreliable if any coefficient of the fit is near 0, and are null if the Hessian is singular.
    """
    return create_local_df(
        spark,
        [row for fit in fits if fit for row in _coefficient_rows(fit._asdict())],
        _COEFFICIENT,
    )


def coefficients_per_group(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `coefficient_summary` for each group in the output of `fit_per_group`."""
    schema = StructType([*fits.select(*by).schema, *StructType.fromDDL(_COEFFICIENT)])
    arrow_schema = to_arrow_schema(schema)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                fit | row for fit in batch.to_pylist() for row in _coefficient_rows(fit)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return fits.dropna(subset="coefficients").mapInArrow(summarise_batches, schema)


def _coefficient_rows(fit: dict) -> Iterator[dict]:
    params = LIFETIME_MODELS[fit["model"]]._fields
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(fit["hessian"], (len(params), -1))
    )
    variances = (
        (eigenvectors**2 / eigenvalues).sum(axis=1)
        if eigenvalues.min() > 0
        else np.zeros(len(params))
    )
    for param, coef, variance in zip(params, fit["coefficients"], variances):
        std_error = coef * float(np.sqrt(variance / fit["customers"]))
        uncertainty = {
            "std_error": std_error,
            "lower_95": coef - 1.96 * std_error,
            "upper_95": coef + 1.96 * std_error,
        }
        yield {"model": fit["model"], "param": param, "coef": coef} | (
            uncertainty if variance > 0 else {}
        )


def sweep_penalizers(summary_df: DataFrame) -> DataFrame:
    """Fit both models with every penalizer, sharing passes over the data, to show the effect of a fallback."""
    rows = [
        {"model": model, "attempt": attempt, "penalizer": penalizer}
        for model, penalizers in PENALIZERS.items()
        for attempt, penalizer in enumerate(penalizers, start=1)
    ]
    for row, fit in zip(
        rows,
        fit_models(
            summary_df, [FitRequest(row["model"], [row["penalizer"]]) for row in rows]
        ),
    ):
        if fit:
            row |= {"objective": fit.objective, "coefficients": list(fit.coefficients)}
    schema = "model string, attempt int, penalizer double, objective double, coefficients array<double>"
    return create_local_df(summary_df.sparkSession, rows, schema)


def _aggregate_likelihood_terms(paired: DataFrame, keys: list[str]) -> DataFrame:
    """Average the per-customer likelihood terms at the trial point of each pending fit."""

    @F.arrow_udf("array<double>")
    def likelihood_terms(trial: pa.Array, *measures: pa.Array) -> pa.Array:
        x, t_x, age, m = (column.to_numpy().astype(float) for column in measures)
        terms = np.zeros((len(trial), _MOST_TERMS))
        # Identify each row's model by its number of coefficients.
        for num_params, terms_fn, inputs in (
            (4, purchase_terms, (x, t_x, age)),
            (3, spend_terms, (x, m)),
        ):
            mask = pc.list_value_length(trial).to_numpy() == num_params
            if mask.any():
                coefficients = np.exp(
                    trial.filter(mask).flatten().to_numpy().reshape(-1, num_params).T
                )
                with np.errstate(all="ignore"):
                    model_terms = terms_fn(
                        coefficients, *(values[mask] for values in inputs)
                    )
                terms[mask, : model_terms.shape[1]] = model_terms
        return pa.ListArray.from_arrays(
            np.arange(len(trial) + 1, dtype=np.int32) * _MOST_TERMS, terms.ravel()
        )

    means_sql = ", ".join(
        f"sum(weight * terms[{i}]) / sum(weight)" for i in range(_MOST_TERMS)
    )
    matched_df = paired.where(
        (F.col("part") == _PARTS["bgnbd"]) == (F.col("model") == "bgnbd")
    )
    return (
        matched_df.withColumn(
            "terms", likelihood_terms("trial", *PURCHASE_SUMMARY_COLUMNS)
        )
        .groupBy(keys)
        .agg(
            F.sum("weight").alias("customers"),
            F.max("age").alias("largest_age"),
            F.expr(f"array({means_sql}) AS means"),
        )
    )


def _get_penalty_scales(model: str, largest_age: float) -> np.ndarray:
    """Return the scale that each coefficient is divided by in the L2 penalty."""
    return np.array([1.0, largest_age, 1.0, 1.0]) if model == "bgnbd" else np.ones(3)


def _take_newton_step(state: dict, totals: list[dict]) -> dict:
    """Take a Newton step on the penalised objective, restarting with the next retry if the search fails."""
    (stats,) = totals
    coefficients = np.exp(state["trial"])
    scales = _get_penalty_scales(state["model"], stats["largest_age"])
    num_params = len(coefficients)
    means = np.asarray(stats["means"], dtype=float)
    upper_idx = np.triu_indices(num_params)
    loglik_hessian = np.zeros((num_params, num_params))
    loglik_hessian[upper_idx] = loglik_hessian.T[upper_idx] = means[1 + num_params :][
        : len(upper_idx[0])
    ]

    with np.errstate(all="ignore"):
        penalty = state["penalizers"][state["attempt"]] * (coefficients / scales) ** 2
        loglik_gradient = coefficients * means[1 : 1 + num_params]
        hessian = (
            np.diag(4 * penalty - loglik_gradient)
            - np.outer(coefficients, coefficients) * loglik_hessian
        )
        state = continue_search(
            state, penalty.sum() - means[0], 2 * penalty - loglik_gradient, hessian
        )

    if state["done"] and not state["converged"] and state["retries"]:
        (attempt, start_idx), *retries = state["retries"]
        state |= start_search(np.log(scales * _STARTS[state["model"]][start_idx]))
        state |= {"attempt": attempt, "retries": retries}
    # Rank by penalizer order, then by objective. Round so that floating-point noise cannot break ties.
    loss = (
        [float(state["attempt"]), round(state["objective"], 9)]
        if state["converged"]
        else [np.inf]
    )
    return state | {"customers": stats["customers"], "loss": loss}


def _build_sketch_coordinates(model: str) -> Column:
    """Build a struct of a model's inputs and sketch coordinates, transformed so the model varies evenly along them."""
    x, age = F.col("x"), F.col("age")
    if model == "bgnbd":
        missed_purchases = (x + 1) * F.log(F.try_divide(age, "t_x"))
        input_names, axes = ("x", "t_x", "age"), [
            2 * F.log(x),
            F.log1p(missed_purchases),
            F.log(age),
        ]
    else:
        input_names, axes = ("x", "m"), [F.log(x), F.log("m"), F.lit(0.0)]
    measures = [
        (F.col(name) if name in input_names else F.lit(0)).cast("double").alias(name)
        for name in PURCHASE_SUMMARY_COLUMNS
    ]
    axis_columns = [
        F.coalesce(axis, F.lit(0.0)).alias(f"axis_{i}") for i, axis in enumerate(axes)
    ]
    return F.struct(F.lit(_PARTS[model]).alias("part"), *measures, *axis_columns)


def _init_candidates(request: FitRequest, sketch: GridSketch) -> list[dict]:
    """Create a search per starting point with the first penalizer, warm-started at the sketch's optimum if found.

    Starting points that reach the same optimum are deduplicated into one candidate, which retries each on failure.
    """
    first_attempt = {
        "model": request.model,
        "penalizers": list(map(float, request.penalizers)),
        "attempt": 0,
    }
    scales = _get_penalty_scales(request.model, np.exp(sketch.means[:, 2].max()))
    candidates = []
    for start_idx, start in enumerate(_STARTS[request.model]):
        cold_start = (
            first_attempt | start_search(np.log(scales * start)) | {"retries": []}
        )
        sketch_fit = _search_sketch(cold_start, sketch)
        candidate = (
            cold_start | start_search(sketch_fit["point"])
            if sketch_fit["converged"]
            else cold_start
        )
        duplicates = [
            other
            for other in candidates
            if np.allclose(
                np.exp(other["trial"]), np.exp(candidate["trial"]), atol=1e-6
            )
        ]
        if not duplicates:
            candidates.append(candidate)
        state = (duplicates or [candidate])[0]
        remaining_attempts = range(
            0 if sketch_fit["converged"] else 1, len(request.penalizers)
        )
        state["retries"] = sorted(
            state["retries"] + [[attempt, start_idx] for attempt in remaining_attempts]
        )
    return candidates


def _search_sketch(state: dict, sketch: GridSketch) -> dict:
    """Run a search to completion on a sketch's cell centroids, recovering the model inputs from their coordinates."""
    axis_0, axis_1, axis_2 = sketch.means.T
    age = np.exp(axis_2)
    if state["model"] == "bgnbd":
        x = np.exp(axis_0 / 2)
        terms_fn = purchase_terms
        inputs = (x, age * np.exp(-np.expm1(axis_1) / (x + 1)), age)
    else:
        terms_fn = spend_terms
        inputs = (np.exp(axis_0), np.exp(axis_1))
    normalised_weights = sketch.weights / sketch.weights.sum()
    stats = {"customers": int(sketch.weights.sum()), "largest_age": age.max()}
    while not state["done"]:
        with np.errstate(all="ignore"):
            means = normalised_weights @ terms_fn(
                np.exp(state["trial"])[:, None], *inputs
            )
        state = _take_newton_step(state, [stats | {"means": means}])
    return state
