"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Both directions are computed in the same loop, using arrays of shape (direction, unit, window).
"""

from dataclasses import dataclass

import numpy as np

from cardsieve.llm.learning import Weights, random_weights, sigmoid


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    return {
        "from_input": random_weights(
            rng, input_size**-0.5, 2, 3 * hidden_size, input_size
        ),
        "from_state": random_weights(
            rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(rng, 0.1, 2 * hidden_size),
        "output": random_weights(rng, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class ForwardPass:
    """The ``logits`` for a batch of windows, plus the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def forward(
    weights: Weights,
    vectors: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> ForwardPass:
    """Run the network on ``vectors`` of shape (position, window, input), attending where ``attention_mask`` is true."""
    seq_len, batch_size, _ = vectors.shape
    hidden_size = weights["from_state"].shape[2]
    inputs = np.stack([vectors, vectors[::-1]], axis=1)
    state = np.zeros((2, hidden_size, batch_size), vectors.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), vectors.dtype)
    steps = []
    for position, step_input in enumerate(inputs):
        input_proj = weights["from_input"] @ step_input.mT + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * state_proj[:, :hidden_size]
        )
        if training:
            steps.append((state, state_proj[:, :hidden_size], reset, update, candidate))
        state = candidate + update * (state - candidate)
        states[position, :hidden_size], states[-1 - position, hidden_size:] = state

    scores = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, inputs, steps, states, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute gradients for the weights and the input vectors by backpropagation through time."""
    hidden_size = weights["from_state"].shape[2]
    d_values = cache.attention * d_logits
    d_scores = d_values * (
        weights["output"] @ cache.states + weights["output_bias"] - cache.logits
    )
    gradients = {
        "attention": np.einsum("tw,tuw->u", d_scores, cache.states),
        "output": np.einsum("tw,tuw->u", d_values, cache.states),
        "output_bias": d_logits.sum(keepdims=True),
        **{
            name: np.zeros_like(weights[name])
            for name in ("from_input", "from_state", "gate_bias")
        },
    }
    d_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states_by_step = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )
    d_inputs = np.empty_like(cache.inputs)
    d_state = 0
    for position, (prev_state, state_proj, reset, update, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states_by_step[position]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_candidate * state_proj * reset * (1 - reset),
            d_state * (prev_state - candidate) * update * (1 - update),
        ]
        d_input_proj = np.concatenate([d_candidate, *d_gates], axis=1)
        d_state_proj = np.concatenate([d_candidate * reset, *d_gates], axis=1)
        gradients["from_input"] += d_input_proj @ cache.inputs[position]
        gradients["from_state"] += d_state_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[position] = d_input_proj.mT @ weights["from_input"]
        d_state = d_state * update + weights["from_state"].mT @ d_state_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
