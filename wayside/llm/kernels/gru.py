"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window), so each time step is a single matrix product over a batch of windows.
"""

from collections.abc import Callable

import numpy as np

from wayside.llm.kernels.learning import Weights, init_weight_matrix, sigmoid, tanh

DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Matrices are stacked by direction, with rows ordered reset gate, update gate, candidate."""
    return {
        "input": init_weight_matrix(rng, 2, 3 * n_hidden, n_inputs),
        "recurrent": init_weight_matrix(rng, 2, 3 * n_hidden, n_hidden) / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": init_weight_matrix(rng, 2 * n_hidden),
        "output": init_weight_matrix(rng, 2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def window_logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit of each window. `mask` has shape (step, window) and is false at padded positions."""
    states = [
        _forward_pass(weights, direction, inputs[order])[order]
        for direction, order in enumerate(DIRECTIONS)
    ]
    return _attention_pool(weights, np.concatenate(states, axis=1), mask)[0]


def window_logits_with_gradient(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a backward function that maps logit gradients to weight and input gradients."""
    tapes = [], []
    states = np.concatenate(
        [
            _forward_pass(weights, direction, inputs[order], tapes[direction])[order]
            for direction, order in enumerate(DIRECTIONS)
        ],
        axis=1,
    )
    logits, attention, step_logits = _attention_pool(weights, states, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - logits)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        }
        d_inputs = sum(
            _unwind(
                weights,
                direction,
                inputs[order],
                tapes[direction],
                d_direction_states[order],
                grads,
            )[order]
            for direction, (order, d_direction_states) in enumerate(
                zip(DIRECTIONS, np.split(d_states, 2, axis=1))
            )
        )
        grads["attention"] = np.einsum("tfw,tw->f", states, d_scores)
        grads["output"] = np.einsum("tfw,tw->f", states, d_step_logits)
        grads["offset"] = d_logits.sum(keepdims=True)
        return grads, d_inputs

    return logits, backward


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pool per-step logits with attention. The output layer is linear, so it is applied first and only scalars are pooled."""
    scores = np.where(mask, weights["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states + weights["offset"]
    return (attention * step_logits).sum(axis=0), attention, step_logits


def _forward_pass(
    weights: Weights, direction: int, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states for one direction. `tape`, if given, records the activations needed by `_unwind`."""
    n_hidden = weights["recurrent"].shape[-1]
    states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[-1]), inputs.dtype)
    for step, step_input in enumerate(inputs):
        input_proj = weights["input"][direction] @ step_input
        hidden_proj = weights["recurrent"][direction] @ states[step]
        input_proj += weights["bias"][direction]
        gates = sigmoid(input_proj[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden])
        reset = gates[:n_hidden]
        update = gates[n_hidden:]
        candidate_hidden_proj = hidden_proj[2 * n_hidden :]
        candidate = tanh(input_proj[2 * n_hidden :] + reset * candidate_hidden_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if tape is not None:
            tape.append((states[step], reset, update, candidate_hidden_proj, candidate))
    return states[1:]


def _unwind(
    weights: Weights,
    direction: int,
    inputs: np.ndarray,
    tape: list,
    d_states: np.ndarray,
    grads: Weights,
) -> np.ndarray:
    """Backpropagate through time for one direction. Accumulates into `grads` and returns the input gradients."""
    d_inputs = np.empty_like(inputs)
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(len(inputs))):
        prev_state, reset, update, candidate_hidden_proj, candidate = tape[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate])
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
        grads["input"][direction] += d_input_proj @ inputs[step].T
        grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
        grads["bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
        d_inputs[step] = weights["input"][direction].T @ d_input_proj
        d_state = d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
    return d_inputs
