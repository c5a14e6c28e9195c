"""A small bidirectional LSTM for binary sequence labelling.

Sequences are passed as consecutive rows of one matrix, along with their lengths, so a long sequence
adds no padding to the others. Each label is predicted from the hidden states of both directions and
from that timestep's input features.
"""

from collections.abc import Iterator

import numpy as np

from starsift.llm.batches import lengths_to_offsets
from starsift.llm.fitting import sigmoid
from starsift.models.tensors import Tensors

DIRECTIONS = ("forward", "backward")


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Tensors:
    shapes = {"bias": (1,), "direct_input": (input_size,)}
    for direction in DIRECTIONS:
        shapes[f"{direction}_input"] = (input_size, 4 * units)
        shapes[f"{direction}_recurrent"] = (units, 4 * units)
        shapes[f"{direction}_bias"] = (4 * units,)
        shapes[f"{direction}_output"] = (units,)
    return {
        name: rng.normal(0, 0.05, shape).astype("f4") for name, shape in shapes.items()
    }


def probabilities(
    weights: Tensors, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each row's positive-class probability, given its whole sequence."""
    states = {
        direction: _forward_pass(weights, direction, inputs, lengths)
        for direction in DIRECTIONS
    }
    return _output_layer(weights, inputs, states)


def gradients(
    weights: Tensors, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Tensors:
    """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
    tapes = {direction: [] for direction in DIRECTIONS}
    states = {
        name: _forward_pass(weights, name, inputs, lengths, tape)
        for name, tape in tapes.items()
    }
    d_logits = (_output_layer(weights, inputs, states) - labels) / len(labels)
    grads = {"bias": d_logits.sum(keepdims=True), "direct_input": d_logits @ inputs}
    for direction, tape in tapes.items():
        d_states = np.outer(d_logits, weights[f"{direction}_output"])
        d_gates, prev_hidden = _backward_pass(
            tape, d_states, weights[f"{direction}_recurrent"]
        )
        grads[f"{direction}_input"] = inputs.T @ d_gates
        grads[f"{direction}_recurrent"] = prev_hidden.T @ d_gates
        grads[f"{direction}_bias"] = d_gates.sum(axis=0)
        grads[f"{direction}_output"] = d_logits @ states[direction]
    return grads


def _output_layer(weights: Tensors, inputs: np.ndarray, states: Tensors) -> np.ndarray:
    logits = sum(
        states[direction] @ weights[f"{direction}_output"] for direction in DIRECTIONS
    )
    return sigmoid(logits + inputs @ weights["direct_input"] + weights["bias"])


def _iter_timesteps(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield row indices per timestep, longest sequence first so finished ones can be sliced off."""
    order = np.argsort(-lengths)
    offsets = lengths_to_offsets(lengths)
    start_rows, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, batch_size in enumerate(batch_sizes):
        yield start_rows[:batch_size] + stride * step


def _forward_pass(
    weights: Tensors,
    direction: str,
    inputs: np.ndarray,
    lengths: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return each row's hidden state. If given, ``tape`` records activations for backpropagation."""
    recurrent_weights = weights[f"{direction}_recurrent"]
    units = len(recurrent_weights)
    input_projection = (
        inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
    )
    states = np.empty((len(inputs), units), input_projection.dtype)
    hidden = cell = np.zeros((len(lengths), units), input_projection.dtype)
    for rows in _iter_timesteps(lengths, direction):
        hidden = hidden[: len(rows)]
        cell = cell[: len(rows)]
        gates = (
            (input_projection[rows] + hidden @ recurrent_weights)
            .reshape(-1, 4, units)
            .swapaxes(0, 1)
        )
        (input_gate, forget_gate, output_gate), candidate = sigmoid(gates[:3]), np.tanh(
            gates[3]
        )
        new_cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(new_cell)
        if tape is not None:
            tape.append(
                (
                    rows,
                    hidden,
                    cell,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    cell_tanh,
                )
            )
        hidden, cell = output_gate * cell_tanh, new_cell
        states[rows] = hidden
    return states


def _backward_pass(
    tape: list, d_states: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning each row's gate gradients and previous hidden state."""
    d_gates = np.empty((len(d_states), recurrent_weights.shape[1]), d_states.dtype)
    prev_hidden, d_hidden_next, d_cell_next = (
        np.zeros_like(d_states) for _ in range(3)
    )
    for (
        rows,
        hidden,
        cell,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        cell_tanh,
    ) in reversed(tape):
        d_hidden = d_states[rows] + d_hidden_next[: len(rows)]
        d_cell = d_hidden * output_gate * (1 - cell_tanh**2) + d_cell_next[: len(rows)]
        d_gates[rows] = np.hstack(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * cell * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
        )
        prev_hidden[rows] = hidden
        d_hidden_next[: len(rows)], d_cell_next[: len(rows)] = (
            d_gates[rows] @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return d_gates, prev_hidden
