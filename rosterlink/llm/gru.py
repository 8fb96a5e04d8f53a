"""A bidirectional GRU that labels every byte of a text (Cho et al., 2014).

The input is a stream of symbols: the bytes of any number of texts, separated by `BOUNDARY_SYMBOL`.
That symbol closes all gates, so both directions start each text with a zero hidden state and
propagate the state to the end of the text.

To vectorize across positions, the stream is split into lanes that are processed in parallel, each
from a guessed initial state. Each lane is then recomputed from the previous lane's final state
until it converges with its earlier pass. Once no lane starts from a stale state, the result matches
sequential byte-by-byte processing.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rosterlink.llm.training import softmax

BOUNDARY_SYMBOL = 256

# Sized so that the arrays for one time step fit in the CPU cache.
_LANES = 1024
# Per direction. Longer lanes reduce the fraction of steps that are recomputed.
_LOGITS_AT_ONCE = 18 * 1024 * 1024
_READOUT_BATCH_SIZE = 16
_CLOSED_GATE_LOGIT = -50
# Differences below this tolerance are mostly floating-point rounding error.
_STATE_TOLERANCE = 2e-6
_STEPS_PER_COMPARISON = 32


class _Step(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def _states_differ(states: np.ndarray, other_states: np.ndarray) -> np.ndarray:
    return (abs(states - other_states) > _STATE_TOLERANCE).any(axis=1)


class _Direction(NamedTuple):
    """Weights for one direction. Gate order is reset, update (`keep`), candidate (`proposal`)."""

    inputs: np.ndarray  # Shape: (gate, symbol, unit)
    recurrent: np.ndarray  # Shape: (gate, unit, unit)
    outputs: np.ndarray  # Shape: (label, unit)

    def step(self, symbols: np.ndarray, state: np.ndarray) -> _Step:
        x_proj = self.inputs.take(symbols, axis=1, mode="clip")
        h_proj = state @ self.recurrent
        gates = np.add(x_proj[:2], h_proj[:2], out=x_proj[:2])
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        reset, update = np.divide(1, gates, out=gates)
        x_proj[2] += np.multiply(reset, h_proj[2], out=h_proj[0])
        candidate = np.tanh(x_proj[2], out=x_proj[2])
        next_state = np.subtract(state, candidate, out=h_proj[0])
        next_state *= update
        next_state += candidate
        return _Step(state, reset, update, h_proj[2], candidate, next_state)

    def steps(self, lanes: np.ndarray, state: np.ndarray) -> Iterator[_Step]:
        for symbols in lanes:
            yield (step := self.step(symbols, state))
            state = step.state

    def sweep(
        self, lanes: np.ndarray, start: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this direction's (step, lane, label) logits and the last lane's final state."""
        num_steps, num_lanes = lanes.shape
        logits = np.empty((num_steps, num_lanes, len(self.outputs)), self.outputs.dtype)
        output_weights = self.outputs.T.copy()
        chunk_starts = range(0, num_steps, _STEPS_PER_COMPARISON)
        # Each lane's hidden state at the start of every chunk, followed by its final state.
        checkpoints = np.full(
            (len(chunk_starts) + 1, num_lanes, self.outputs.shape[1]),
            np.inf,
            logits.dtype,
        )
        active_lanes = np.arange(num_lanes)
        state = np.zeros_like(checkpoints[0])
        state[0] = start
        while len(active_lanes):
            checkpoints[0, active_lanes] = state
            for checkpoint_idx, chunk_start in enumerate(chunk_starts, start=1):
                lane_indexer = (
                    active_lanes if len(active_lanes) < num_lanes else slice(None)
                )
                for t in range(
                    chunk_start, min(chunk_start + _STEPS_PER_COMPARISON, num_steps)
                ):
                    state = self.step(lanes[t, lane_indexer], state).state
                    logits[t, lane_indexer] = state @ output_weights
                has_changed = _states_differ(
                    state, checkpoints[checkpoint_idx, lane_indexer]
                )
                checkpoints[checkpoint_idx, lane_indexer] = state
                active_lanes = active_lanes[has_changed]
                state = state[has_changed]
                if not len(active_lanes):
                    break
            active_lanes = 1 + np.flatnonzero(
                _states_differ(checkpoints[-1, :-1], checkpoints[0, 1:])
            )
            state = checkpoints[-1, active_lanes - 1]
        return logits, checkpoints[-1, -1]

    def gradients(
        self, lanes: np.ndarray, steps: list[_Step], errors: np.ndarray
    ) -> "_Direction":
        """Backpropagate through time from `errors`, the (step, lane, label) logit gradients."""
        grad_x_proj = np.empty((3, *lanes.shape, self.inputs.shape[-1]), errors.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_outputs = np.zeros_like(self.outputs)
        recurrent_transposed = self.recurrent.swapaxes(1, 2).copy()
        grad_from_next = 0
        for t in reversed(range(len(steps))):
            prev_state, reset, update, h_proj, candidate, state = steps[t]
            grad_outputs += errors[t].T @ state
            grad_state = errors[t] @ self.outputs + grad_from_next
            grad_candidate = grad_state * (1 - update)
            grad_x_proj[2, t] = grad_pre_tanh = grad_candidate * (
                1 - candidate * candidate
            )
            grad_x_proj[1, t] = grad_candidate * update * (prev_state - candidate)
            grad_x_proj[0, t] = grad_pre_tanh * h_proj * reset * (1 - reset)
            grad_h_proj = grad_x_proj[:, t].copy()
            grad_h_proj[2] *= reset
            grad_recurrent += prev_state.T @ grad_h_proj
            grad_from_next = grad_state * update + (
                grad_h_proj @ recurrent_transposed
            ).sum(axis=0)

        grad_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, grad_x_proj.shape[-1]):
            sums = np.bincount(
                lanes.ravel(), grad_x_proj[gate, ..., unit].ravel(), BOUNDARY_SYMBOL
            )
            grad_inputs[gate, :BOUNDARY_SYMBOL, unit] = sums[:BOUNDARY_SYMBOL]
        return _Direction(grad_inputs, grad_recurrent, grad_outputs)


class Network(NamedTuple):
    """Stacked forward and backward `_Direction` weights, plus a bias for each label."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "Network":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 2, 3, BOUNDARY_SYMBOL + 1, units)
        inputs[
            :, 1
        ] += 1.5  # Bias the update gate to retain state and limit vanishing gradients.
        inputs[:, :, BOUNDARY_SYMBOL] = [
            [_CLOSED_GATE_LOGIT],
            [_CLOSED_GATE_LOGIT],
            [0],
        ]
        recurrent = sample_normal(0.5 / units**0.5, 2, 3, units, units)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, num_labels, units),
            np.zeros(num_labels, np.float32),
        )

    def _directions(self) -> Iterator[_Direction]:
        return map(_Direction, self.inputs, self.recurrent, self.outputs)

    def probabilities(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (label, position) probabilities for consecutive chunks of a non-empty stream."""
        max_steps = max(
            _LOGITS_AT_ONCE // (_LANES * len(self.bias)), _STEPS_PER_COMPARISON
        )

        def split_into_lanes(block: np.ndarray) -> np.ndarray:
            """Reshape a block to (step, lane). Only the stream's last block may need padding."""
            num_steps = min(
                max(-(-len(block) // _LANES), math.isqrt(len(block))), max_steps
            )
            padded = np.pad(
                block, (0, -len(block) % num_steps), constant_values=BOUNDARY_SYMBOL
            )
            return np.ascontiguousarray(padded.reshape(-1, num_steps).T)

        forward, backward = self._directions()
        blocks = np.split(
            stream, range(_LANES * max_steps, len(stream), _LANES * max_steps)
        )
        fwd_state, bwd_states = 0, [0]
        for block in reversed(blocks[1:]):
            bwd_states.append(
                backward.sweep(np.flip(split_into_lanes(block)), bwd_states[-1])[
                    1
                ].copy()
            )
        for block in blocks:
            fwd_logits, fwd_state = forward.sweep(
                lanes := split_into_lanes(block), fwd_state
            )
            bwd_logits = backward.sweep(np.flip(lanes), bwd_states.pop())[0][::-1, ::-1]
            for first_lane in range(0, lanes.shape[1], _READOUT_BATCH_SIZE):
                lane_slice = slice(first_lane, first_lane + _READOUT_BATCH_SIZE)
                logits = (
                    fwd_logits[:, lane_slice].T.copy()
                    + bwd_logits[:, lane_slice].T.copy()
                )
                flat_logits = logits.reshape(len(self.bias), -1)[
                    :, : len(block) - first_lane * len(lanes)
                ]
                yield softmax(flat_logits + self.bias[:, None])

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "Network":
        """Return gradients of the mean per-byte cross-entropy for (position, sequence) inputs."""
        zero_state = np.zeros(
            (sequences.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        passes = [
            (direction, stride, list(direction.steps(sequences[::stride], zero_state)))
            for direction, stride in zip(self._directions(), (1, -1))
        ]
        logits = self.bias + sum(
            np.stack([step.state for step in steps[::stride]]) @ direction.outputs.T
            for direction, stride, steps in passes
        )
        is_byte = sequences != BOUNDARY_SYMBOL
        errors = softmax(logits.T.copy()).T - (
            labels[..., None] == np.arange(len(self.bias))
        )
        errors = np.ascontiguousarray(
            errors * (is_byte / is_byte.sum())[..., None], zero_state.dtype
        )
        grads = [
            direction.gradients(sequences[::stride], steps, errors[::stride])
            for direction, stride, steps in passes
        ]
        return Network(*map(np.stack, zip(*grads)), errors.sum(axis=(0, 1)))
