"""A NumPy implementation of a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window). Both directions are computed in the same vectorized
operations, with the time steps reversed for the backward direction. See Cho et al. (2014) and
Yang et al. (2016).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Per-window ``logits`` and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    live: np.ndarray
    fed: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the model weights.

    The rows of ``input`` and ``recurrent`` are ordered as reset gate, update gate, candidate state.
    """

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "query": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run the forward pass to compute one logit per window.

    ``mask`` has shape (step, window) and is true for words and false for padding. Each window must
    contain at least one word.
    """
    inputs, step_mask = _stack_directions(inputs), _stack_directions(
        mask[:, None].astype(inputs.dtype)
    )
    x_proj = weights["input"] @ inputs
    x_proj += weights["bias"]
    states = np.zeros(
        (len(x_proj) + 1, 2, x_proj.shape[2] // 3, x_proj.shape[3]), x_proj.dtype
    )
    for step, state in enumerate(states[:-1]):
        _, update, candidate, _ = _compute_gates(weights, x_proj[step], state)
        states[step + 1] = state + update * step_mask[step] * (candidate - state)

    outputs = _concat_directions(states)
    scores = np.where(mask, weights["query"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", attention, outputs)
    logits = weights["output"] @ pooled + weights["offset"]
    return ForwardPass(logits, inputs, step_mask, x_proj, states, attention, pooled)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    outputs = _concat_directions(cache.states)
    hidden_size = cache.states.shape[2]
    d_pooled = weights["output"][:, None] * d_logits
    d_scores = cache.attention * np.einsum(
        "thn,hn->tn", outputs - cache.pooled, d_pooled
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["query"][:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    prev_states = cache.states[:-1]
    reset, update, candidate, candidate_h_proj = _compute_gates(
        weights, cache.fed, prev_states
    )
    candidate_deriv = update * cache.live * (1 - candidate**2)
    update_deriv = (candidate - prev_states) * cache.live * update * (1 - update)
    reset_deriv = candidate_deriv * candidate_h_proj * reset * (1 - reset)
    x_proj_deriv = np.concatenate([reset_deriv, update_deriv, candidate_deriv], axis=2)
    h_proj_deriv = np.concatenate(
        [reset_deriv, update_deriv, candidate_deriv * reset], axis=2
    )
    carry_gate = 1 - update * cache.live
    recurrent_weights_t = weights["recurrent"].mT
    for step in range(len(d_states) - 1, 0, -1):
        d_states_tiled = np.concatenate([d_states[step]] * 3, axis=1)
        d_via_gates = recurrent_weights_t @ (d_states_tiled * h_proj_deriv[step])
        d_states[step - 1] += d_states[step] * carry_gate[step] + d_via_gates

    d_states_tiled = np.concatenate([d_states] * 3, axis=2)
    d_x_proj = d_states_tiled * x_proj_deriv
    gradients = {
        "input": (d_x_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": ((d_states_tiled * h_proj_deriv) @ prev_states.mT).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "query": np.einsum("tn,thn->h", d_scores, outputs),
        "output": cache.pooled @ d_logits,
        "offset": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_x_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates ``weights`` in place (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY, _FLOOR = 0.9, 0.99, 1e-6

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self._MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self._SQUARE_DECAY) * (gradient**2 - second_moment)
            self._weights[name] -= (
                lr * first_moment / (np.sqrt(second_moment) + self._FLOOR)
            )


def _compute_gates(
    weights: Weights, x_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the reset gate, update gate, candidate state and the candidate's recurrent term."""
    hidden_size = state.shape[-2]
    h_proj = weights["recurrent"] @ state
    gates = sigmoid(
        x_proj[..., : 2 * hidden_size, :] + h_proj[..., : 2 * hidden_size, :]
    )
    reset = gates[..., :hidden_size, :]
    candidate_h_proj = h_proj[..., 2 * hidden_size :, :]
    candidate = np.tanh(x_proj[..., 2 * hidden_size :, :] + reset * candidate_h_proj)
    return reset, gates[..., hidden_size:, :], candidate, candidate_h_proj


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states at each step, in input order."""
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
