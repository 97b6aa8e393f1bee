"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Sequences are arrays of shape (steps, features, batch), so that each time step operates on contiguous rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initialize_weights(
    inputs: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Create initial weights. The GRU arrays stack both directions, each as reset gate, update gate and candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, inputs),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (1, 2 * hidden_size),
        "output": (1, 2 * hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch, producing one logit per sequence."""

    def __init__(self, weights: Weights, inputs: np.ndarray, remember: bool = False):
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        size = self._size = weights["recurrent"].shape[-1]
        self._states = np.empty((len(inputs), 2 * size, inputs.shape[-1]), inputs.dtype)
        state = np.zeros((2, size, inputs.shape[-1]), inputs.dtype)
        for step, step_inputs in enumerate(self._inputs):
            input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
            candidate = np.tanh(
                input_proj[:, 2 * size :] + gates[:, :size] * hidden_proj[:, 2 * size :]
            )
            if remember:
                self._steps.append(
                    (state, gates, candidate, hidden_proj[:, 2 * size :])
                )
            state = state + gates[:, size:] * (candidate - state)
            self._states[step, :size], self._states[-1 - step, size:] = state

        attention_scores = weights["attention"] @ self._states
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled_vote = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled_vote[0] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient `d_logits` to the weights and the inputs. Requires `remember=True`."""
        weights, size = self._weights, self._size
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (self._votes - self._pooled_vote)
        d_states = (
            weights["output"].T * d_step_logits
            + weights["attention"].T * d_attention_scores
        )
        d_states = np.stack([d_states[:, :size], d_states[::-1, size:]], axis=1)

        d_input_proj, d_hidden_proj, d_state = [], [], 0
        for (prev_state, gates, candidate, hidden_proj), d_step_output in zip(
            self._steps[::-1], d_states[::-1]
        ):
            d_state = d_state + d_step_output
            d_candidate = d_state * gates[:, size:] * (1 - candidate * candidate)
            d_gates = np.concatenate(
                [d_candidate * hidden_proj, d_state * (candidate - prev_state)], axis=1
            )
            d_gates *= gates * (1 - gates)
            d_input_proj.append(np.concatenate([d_gates, d_candidate], axis=1))
            d_hidden_proj.append(
                np.concatenate([d_gates, d_candidate * gates[:, :size]], axis=1)
            )
            d_state = (
                d_state * (1 - gates[:, size:])
                + weights["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.array(d_input_proj[::-1])
        d_hidden_proj = np.array(d_hidden_proj[::-1])
        d_inputs = weights["input"].mT @ d_input_proj
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (
                d_hidden_proj @ np.array([step[0] for step in self._steps]).mT
            ).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": (d_attention_scores @ self._states.mT).sum(axis=0),
            "output": (d_step_logits @ self._states.mT).sum(axis=0),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._count = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._count += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._count)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._count) / denominator
            )
