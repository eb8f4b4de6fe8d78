"""Damped Newton's method for objectives where each evaluation requires a full pass over the customers.

The search state is a plain dictionary so it can be stored in a DataFrame row between passes. It holds the next
`trial` point to evaluate and the best `point` so far, with its `objective` and `hessian`.
"""

import numpy as np

SEARCH_SCHEMA = "trial array<double>, point array<double>, objective double, hessian array<double>, steps int, converged boolean"

MOST_STEPS = 200
# Converged when a full step's predicted improvement is below this. Also covers minima approached only at infinity.
GAIN_TOLERANCE = 1e-11

_MAX_STEP_SIZE = 2.0
# Each step costs a full pass over the customers, so stop the search once any coordinate exceeds this.
_DIVERGENCE_THRESHOLD = 25.0
_NOISE_TOLERANCE = 1e-13


def start_search(initial_point: np.ndarray) -> dict:
    empty_state = dict.fromkeys(("point", "objective", "hessian"))
    return empty_state | {
        "trial": np.asarray(initial_point).tolist(),
        "steps": 0,
        "converged": False,
        "done": False,
    }


def continue_search(
    state: dict, objective: float, gradient: np.ndarray, hessian: np.ndarray
) -> dict:
    """Return the next search state, given the objective, gradient and Hessian at the trial point."""
    trial = np.array(state["trial"])
    steps = state["steps"] + 1
    state = state | {
        "steps": steps,
        "done": bool(steps >= MOST_STEPS or trial.max() > _DIVERGENCE_THRESHOLD),
    }
    is_finite = np.isfinite([objective, *gradient, *hessian.ravel()]).all()
    if state["point"] is None and not is_finite:
        return state | {"done": True}
    if state["point"] is not None and not (
        is_finite and objective <= state["objective"] + GAIN_TOLERANCE
    ):
        return state | {
            "trial": (state["point"] + (trial - state["point"]) / 4).tolist()
        }

    # Take a clipped Newton step along each eigenvector, or a descent step of at least 1 if curvature is negative.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    slopes = gradient @ eigenvectors
    is_concave = eigenvalues < -_NOISE_TOLERANCE
    step_sizes = np.clip(
        np.abs(slopes) / np.maximum(np.abs(eigenvalues), _NOISE_TOLERANCE),
        is_concave,
        _MAX_STEP_SIZE,
    )
    next_trial = (trial - eigenvectors @ np.copysign(step_sizes, slopes)).tolist()
    state |= {
        "objective": float(objective),
        "hessian": hessian.ravel().tolist(),
        "trial": next_trial,
    }
    if np.abs(slopes) @ step_sizes < GAIN_TOLERANCE and not is_concave.any():
        return state | {"point": next_trial, "converged": True, "done": True}
    return state | {"point": trial.tolist()}
