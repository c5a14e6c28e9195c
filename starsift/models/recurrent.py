"""Batch inference for a saved network with two bidirectional LSTM layers and a softmax layer.

Gates are saved in the order input, forget, candidate, output and use the hard sigmoid. Arrays are
laid out as (step, feature, direction, review), so both directions advance in one matrix product
and each gate is a contiguous block. Steps run in place, on arrays that fit in the CPU cache.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.functions.arrays import SEQUENCE_LENGTH
from starsift.functions.ratings import RATINGS
from starsift.models.linear import EMBEDDING
from starsift.models.tensors import Tensors

DIRECTIONS = ("forward", "backward")
PARTS = ("kernel", "recurrent", "bias")
GATE_SLOPE = 0.2
# State layout: input, forget and output gates, candidate, previous cell, tanh of the new cell.
STATE_BLOCKS, CELL = 6, 4
# Use 0-d arrays because NumPy would convert Python scalars on every call.
ZERO, ONE = np.zeros(()), np.ones(())

_SCORING_BYTES = 256 << 20
_SCORING_ROWS = 256


def recurrent_shapes(width: int, units: int) -> dict[str, tuple[int, int]]:
    shapes = {
        "dense_kernel": (2 * units, len(RATINGS)),
        "dense_bias": (1, len(RATINGS)),
    }
    for layer, n_inputs in (("lstm1", width), ("lstm2", 2 * units)):
        for direction in DIRECTIONS:
            for part, n_rows in zip(PARTS, (n_inputs, units, 1)):
                shapes[f"{layer}_{direction}_{part}"] = (n_rows, 4 * units)
    return shapes


class State:
    """The state buffer (``blocks``) for one time step, with named views reused across steps."""

    def __init__(self, units: int, *batch_shape: int):
        self.blocks = np.zeros((STATE_BLOCKS, units, *batch_shape))
        # Each gate is stored three blocks before the value it multiplies.
        self.gates, self.gated = self.blocks[:3], self.blocks[3:]
        self.entry, self.forget, self.emit = self.gates
        self.candidate, self.old_cell, self.squashed_cell = self.gated
        self.driven = self.blocks[:4].reshape(-1, *batch_shape).swapaxes(0, 1)


class Layer(NamedTuple):
    """An LSTM layer with one fused matrix per direction for the unclipped gates and candidate.

    The matrix is applied to the concatenated inputs, previous hidden state and a constant 1 for
    the bias. The slope and offset of the hard sigmoid are folded into the matrix.
    """

    matrix: np.ndarray

    @classmethod
    def named(cls, weights: Tensors, name: str) -> "Layer":
        params = (
            [weights[f"{name}_{direction}_{part}"] for part in PARTS]
            for direction in DIRECTIONS
        )
        w_in, w_forget, w_cell, w_out = np.split(
            np.stack(list(map(np.vstack, params))).mT, 4, 1
        )
        gates = GATE_SLOPE * np.hstack([w_in, w_forget, w_out], dtype=np.float64)
        gates[..., -1] += 0.5
        return cls(np.ascontiguousarray(np.hstack([gates, w_cell])))

    @property
    def units(self) -> int:
        return self.matrix.shape[1] // 4

    @property
    def n_inputs(self) -> int:
        return self.matrix.shape[2] - self.units - 1

    def on_padding(self, padding: np.ndarray) -> tuple["Layer", "Layer"]:
        """Return an input-free layer per direction, with ``padding`` folded into the bias."""
        kernel, recurrent_and_bias = np.dsplit(self.matrix.copy(), [self.n_inputs])
        recurrent_and_bias[..., -1] += kernel @ padding
        return Layer(recurrent_and_bias[:1].copy()), Layer(
            recurrent_and_bias[1:].copy()
        )

    def advance(
        self, inputs: np.ndarray, state: State, cell: np.ndarray, output: np.ndarray
    ) -> None:
        """Step from the previous cell in ``state``, updating ``state``, ``cell`` and ``output``."""
        np.matmul(self.matrix, inputs.swapaxes(0, 1), out=state.driven)
        state.gates.clip(ZERO, ONE, out=state.gates)
        np.multiply(
            state.entry, np.tanh(state.candidate, out=state.candidate), out=output
        )
        np.multiply(state.forget, state.old_cell, out=cell)
        cell += output
        np.multiply(state.emit, np.tanh(cell, out=state.squashed_cell), out=output)


class _LayerPass:
    """One layer's pass over a batch of reviews. Each step overwrites the previous step's state."""

    def __init__(self, layer: Layer, n_rows: int):
        self._layer = layer
        batch_shape = (len(layer.matrix), n_rows)
        self._read = np.zeros((layer.matrix.shape[2], *batch_shape))
        self._state = State(layer.units, *batch_shape)
        self._read[-1] = 1
        self.output, self.cell = self._read[layer.n_inputs : -1], self._state.old_cell

    def step(self, *inputs_by_direction: np.ndarray) -> np.ndarray:
        """Run one time step on the given inputs, if any, and return each direction's output."""
        for direction, inputs in enumerate(inputs_by_direction):
            self._read[: len(inputs), direction] = inputs
        self._layer.advance(self._read, self._state, self.cell, self.output)
        return self.output.swapaxes(0, 1)


def blocks_by_length(
    ids: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket zero-padded sequences into batches of similar length, longest first.

    Yields each batch's row indices and its time-major ids, trimmed to its longest sequence.
    """
    lengths = np.max(
        (ids != 0) * np.arange(1, ids.shape[1] + 1, dtype=np.int32), axis=1, initial=1
    )
    order = np.argsort(-lengths, kind="stable")
    for indices in np.split(order, range(batch_size, len(ids), batch_size)):
        yield indices, np.ascontiguousarray(
            ids[indices, : lengths[indices[0]]].T, np.intp
        )


@dataclass(frozen=True)
class RecurrentNetwork:
    """Scores zero-padded sequences of embedding indices over ``length`` steps, padding included.

    In the first layer, the backward states over the padding are identical for every review, so
    they are computed once. The forward states differ by review, but need no inputs.
    """

    length: int = SEQUENCE_LENGTH

    def scores(self, weights: Tensors, sequences: np.ndarray) -> np.ndarray:
        lstm1 = Layer.named(weights, "lstm1")
        lstm2 = Layer.named(weights, "lstm2")
        features = np.empty((len(sequences), 2 * lstm2.units))
        for indices, lower_outputs in self._lower_outputs(
            lstm1, weights[EMBEDDING], sequences
        ):
            upper_pass = _LayerPass(lstm2, len(indices))
            for inputs in zip(lower_outputs, lower_outputs[::-1]):
                last_output = upper_pass.step(*inputs)
            features[indices] = np.concatenate(last_output).T
        return features @ weights["dense_kernel"] + weights["dense_bias"]

    def _lower_outputs(
        self, layer: Layer, embeddings: np.ndarray, sequences: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and bidirectional outputs per batch. The output buffer is reused."""
        row_size = self.length * 2 * layer.units
        batch_size = max(
            1, min(len(sequences), _SCORING_ROWS, _SCORING_BYTES // (8 * row_size))
        )
        fwd_layer, bwd_layer = layer.on_padding(embeddings[0])
        pad_pass = _LayerPass(bwd_layer, 1)
        pad_states = np.zeros((self.length, 2, layer.units, 1, 1))
        for pad_state in pad_states[1:]:
            pad_pass.step()
            pad_state[0], pad_state[1] = pad_pass.output, pad_pass.cell
        buffer = np.empty(row_size * batch_size)
        for indices, token_ids in blocks_by_length(sequences, batch_size):
            (end, n_rows), n_padded = token_ids.shape, self.length - len(token_ids)
            outputs = buffer[: row_size * n_rows].reshape(self.length, -1, n_rows)
            forward, backward = np.hsplit(outputs, 2)
            token_pass = _LayerPass(layer, n_rows)
            tail_pass = _LayerPass(fwd_layer, n_rows)
            backward[end:] = pad_states[n_padded:0:-1, 0, :, 0]
            token_pass.output[:, 1:], token_pass.cell[:, 1:] = pad_states[n_padded]
            for step, ids_by_direction in enumerate(zip(token_ids, token_ids[::-1])):
                inputs = (embeddings.take(ids, axis=0).T for ids in ids_by_direction)
                forward[step], backward[end - 1 - step] = token_pass.step(*inputs)
            tail_pass.output[...], tail_pass.cell[...] = (
                token_pass.output[:, :1],
                token_pass.cell[:, :1],
            )
            for step in range(end, self.length):
                (forward[step],) = tail_pass.step()
            yield indices, outputs
