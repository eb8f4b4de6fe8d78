"""NumPy forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays have shape [step, feature, window], so each time step is vectorized across windows. Both directions are
computed together along a leading axis of size 2; the second processes its windows in reverse.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Per-window logits from a forward pass, plus the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. `input`, `recurrent` and `bias` stack the reset, update and candidate gates by row."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "key": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> ForwardCache:
    """Run the forward pass, attending only to steps where `attention_mask` (shape [step, window]) is true."""
    hidden_size = weights["recurrent"].shape[-1]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[-1]), inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
    step_caches = []
    for step, step_input in enumerate(inputs):
        input_proj = weights["input"] @ step_input + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if training:
            step_caches.append(
                (state, reset, update, candidate, hidden_proj[:, -hidden_size:])
            )
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(attention_mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, states)
    return ForwardCache(
        weights["output"] @ pooled + weights["output_bias"],
        inputs,
        step_caches,
        states,
        keys,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the weight and input gradients. `cache` must come from a training pass."""
    hidden_size = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * ((cache.states - cache.pooled) * d_pooled).sum(axis=1)
    d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_input_proj, d_hidden_proj = np.empty(
        (2, len(d_states), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
    )
    d_state = 0
    for step in reversed(range(len(d_states))):
        prev_state, reset, update, candidate, hidden_proj = cache.steps[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_candidate * hidden_proj * reset * (1 - reset),
            d_state * (prev_state - candidate) * update * (1 - update),
        ]
        d_input_proj[step] = np.concatenate([*d_gates, d_candidate], axis=1)
        d_hidden_proj[step] = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]

    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (
            d_hidden_proj @ np.stack([prev_state for prev_state, *_ in cache.steps]).mT
        ).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("sw,sfw->f", d_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means, self._squares = ({name: 0.0 for name in weights} for _ in range(2))
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * gradient**2
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-6)
