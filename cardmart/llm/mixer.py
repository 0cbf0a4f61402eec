"""Vectorised logistic context mixing (Mahoney, 2005) on arrays of byte windows.

A window is an integer with the target byte in its lowest bits and the preceding bytes above it.
Each byte is predicted bit by bit, most significant first, in four stages:

1. Each order hashes that many preceding bytes and the current bit prefix to a pair of counters.
2. The counters' log odds are combined in a weighted sum, using the weight set selected by a gate.
3. An adaptive probability map calibrates the sum against the outcomes of similar past predictions.
4. A final per-text mixer combines that result with the per-order predictions, updating its weights online.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardmart.llm.arrays import fixed_size_slices, expand_ranges, from_bytes
from cardmart.llm.texts import add_prefix_and_suffix, split_words

MAX_ORDER = 7
_END_OF_TEXT = b"\n"
_BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.int32)
_COUNT_PRIOR = 0.4
# Thresholds the gate uses to bucket the observation count of the longest context.
_EVIDENCE_LEVELS = (1, 3, 10, 50)
_WEIGHT_PRIOR, _LONGEST_STEP = 20.0, 0.2
# For each bit prefix, the probability map has a knot at every integer log odds up to this limit.
_MAX_LOG_ODDS = 12
_KNOTS = np.arange(-_MAX_LOG_ODDS, _MAX_LOG_ODDS + 2)
_MAP_PRIOR = 50.0

STEP_BYTES = 128
# These batch sizes keep the working set in the CPU cache and bound memory use even for high-entropy text.
_WINDOWS_AT_ONCE, _STEPS_AT_ONCE = 2048, 48
_WINDOWS_PER_LOOKUP = 400_000
_STEPS_PER_LOOKUP = 24_000


class ModelShape(NamedTuple):
    """The context lengths in bytes, ascending, and the size of their shared counter table."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 22

    @property
    def gates(self) -> int:
        return 8 * (len(self.orders) + len(_EVIDENCE_LEVELS))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmasked 8-byte sliding windows, and each text's start offset and length in bytes.

        Each text is normalised to its words, with A-Z lowercased and a space after each, then an end-of-text marker.
        """
        words = split_words(texts)
        normalized = from_bytes(words.data, words.word_offsets[words.text_offsets])
        data, offsets = add_prefix_and_suffix(
            normalized, _END_OF_TEXT * MAX_ORDER, _END_OF_TEXT
        )
        sliding_windows = np.ndarray(len(data) - MAX_ORDER, ">u8", data, strides=1)
        return sliding_windows, offsets[:-1], np.diff(offsets) - MAX_ORDER

    def masked(self, windows: np.ndarray) -> np.ndarray:
        """Mask out the bytes beyond the longest context."""
        return (windows & np.uint64(256 ** (self.orders[-1] + 1) - 1)).view(np.int64)

    def slots(self, windows: np.ndarray) -> np.ndarray:
        """Return the counter pair index for each order, window and bit. A context's slots are close in memory."""
        orders = np.array(self.orders, np.uint64)[:, None]
        contexts = windows.view(np.uint64) >> 8 & (1 << 8 * orders) - 1
        hashed = (splitmix64(contexts << 8 | orders) >> 64 - self.table_bits).astype(
            np.intp
        )
        return hashed[:, :, None] ^ _bit_prefixes(windows)


class Mixer(NamedTuple):
    """The mixing and calibration parameters learned on top of the counters."""

    weights: np.ndarray
    """A weight per order and gate."""
    refinement: np.ndarray
    """The log odds at each knot of the probability map."""


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, using the SplitMix64 constants."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)


def count_bits(shape: ModelShape, windows: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Build the table of interleaved zero and one counts, weighting each window by its frequency in `times`."""
    counters = np.zeros(2 << shape.table_bits)
    for batch in fixed_size_slices(len(windows), _WINDOWS_AT_ONCE):
        indices = 2 * shape.slots(windows[batch]) + _unpack_bits(windows[batch])
        np.add.at(
            counters,
            indices.ravel(),
            np.broadcast_to(times[batch, None].astype(float), indices.shape).ravel(),
        )
    return counters


def mixer_stats_size(shape: ModelShape) -> int:
    return shape.gates * len(shape.orders) * (len(shape.orders) + 1) + 2 * 256 * len(
        _KNOTS
    )


def learn_online(
    shape: ModelShape, counters: np.ndarray, windows: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Train the weights and probability map on a stream of windows in mini-batches, and return the statistics.

    Predictions are leave-one-out: a window's own occurrence is excluded from the counters to avoid overfitting
    rare contexts. The weights use online Newton steps, which stay stable when a window occurs millions of times.
    Statistics from different streams are additive; `build_mixer` builds a mixer from their sum.
    """
    n_orders = len(shape.orders)
    weights = np.full((shape.gates, n_orders), 1 / n_orders)
    hessian = np.zeros((shape.gates, n_orders, n_orders))
    bit_counts = np.zeros(2 * 256 * len(_KNOTS))
    for batch in fixed_size_slices(len(windows), _WINDOWS_AT_ONCE // 4):
        bits, counts = _unpack_bits(windows[batch]), times[batch, None]
        inputs, gates = _predictions(shape, counters, windows[batch], leave_out=bits)
        log_odds = (inputs * weights.T[:, gates]).sum(axis=0)
        prob = _sigmoid(log_odds)

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(gates.ravel(), row.ravel(), shape.gates)
                    for row in values
                ],
                axis=-1,
            )

        hessian += np.stack(
            [
                sum_by_gate(inputs * (row * counts * prob * (1 - prob)))
                for row in inputs
            ],
            axis=-1,
        )
        gradient = sum_by_gate(inputs * (counts * (bits - prob)))
        step = np.linalg.solve(
            hessian + _WEIGHT_PRIOR * np.eye(n_orders), gradient[..., None]
        )[..., 0]
        weights += step / np.maximum(
            1, np.abs(step).max(axis=1, keepdims=True) / _LONGEST_STEP
        )

        knot, fraction = _nearest_knots(windows[batch], log_odds)
        np.add.at(
            bit_counts, (2 * knot + bits).ravel(), (counts * (1 - fraction)).ravel()
        )
        np.add.at(
            bit_counts, (2 * knot + 2 + bits).ravel(), (counts * fraction).ravel()
        )
    return np.concatenate(
        [hessian.ravel(), (hessian @ weights[..., None]).ravel(), bit_counts]
    )


def build_mixer(shape: ModelShape, stats: np.ndarray) -> Mixer:
    """Build a mixer from the precision-weighted mean of the streams' weights. All-zero `stats` give equal weights."""
    n_orders = len(shape.orders)
    hessian, weighted_sum, bit_counts = np.split(
        stats, np.array([n_orders, n_orders + 1]) * n_orders * shape.gates
    )
    weights = np.linalg.solve(
        hessian.reshape(-1, n_orders, n_orders) + _WEIGHT_PRIOR * np.eye(n_orders),
        weighted_sum.reshape(-1, n_orders, 1) + _WEIGHT_PRIOR / n_orders,
    )
    prior_prob = np.tile(_sigmoid(_KNOTS), 256)
    odds = (bit_counts[1::2] + _MAP_PRIOR * prior_prob) / (
        bit_counts[::2] + _MAP_PRIOR * (1 - prior_prob)
    )
    return Mixer(
        np.ascontiguousarray(weights[..., 0].T, np.float32),
        np.log(odds).astype(np.float32),
    )


def code_lengths(
    shape: ModelShape,
    counters: np.ndarray,
    mixer: Mixer,
    texts: pa.Array,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits and its normalised length in bytes.

    Each text has its own weights per bit position. They start with all weight on the calibrated prediction
    and take a gradient step every `STEP_BYTES` bytes. All texts are processed in lockstep.
    """
    windows, starts, lengths = shape.windows(texts)
    text_indices, step_indices = expand_ranges(
        np.zeros_like(lengths), -(-lengths // STEP_BYTES)
    )
    step_order = np.argsort(step_indices, kind="stable")
    n_inputs = 1 + len(shape.orders)
    weights = np.zeros((len(texts), 8 * n_inputs), np.float32)
    weights[:, ::n_inputs] = 1
    bits = np.zeros(len(texts))

    pending = [
        step_order[part]
        for part in fixed_size_slices(len(text_indices), _STEPS_PER_LOOKUP)
    ]
    while pending:
        lookup_batch = pending.pop(0)
        text_idx = text_indices[lookup_batch]
        step = step_indices[lookup_batch]
        remaining_bytes = lengths[text_idx] - step * STEP_BYTES
        in_bounds = np.arange(STEP_BYTES) < remaining_bytes[:, None]
        positions = (starts[text_idx] + step * STEP_BYTES)[:, None] + np.arange(
            STEP_BYTES
        )
        # The trained stages depend only on the window, so evaluate them once per distinct window.
        encoded = pc.dictionary_encode(
            pa.array(shape.masked(windows[positions[in_bounds]]))
        )
        if len(encoded.dictionary) > _WINDOWS_PER_LOOKUP:
            pending[:0] = np.array_split(lookup_batch, 2)
            continue
        input_table = _mixer_inputs(
            shape, counters, mixer, encoded.dictionary.to_numpy()
        )
        codes = np.full(in_bounds.shape, len(input_table) - 1, np.int32)
        codes[in_bounds] = encoded.indices.to_numpy()

        bounds = np.union1d(
            np.flatnonzero(np.diff(step)) + 1,
            [*range(0, len(step), _STEPS_AT_ONCE), len(step)],
        )
        for batch in map(slice, bounds, bounds[1:]):
            inputs = input_table.reshape(-1, 8 * n_inputs).take(codes[batch], axis=0)
            loss, gradient = _mix(inputs, weights[text_idx[batch]])
            # Padding positions have zero log odds, so each padding bit adds exactly one bit of loss.
            padding_bits = 8 * np.maximum(STEP_BYTES - remaining_bytes[batch], 0)
            bits[text_idx[batch]] += loss - padding_bits
            weights[text_idx[batch]] += learning_rate * gradient
    return bits, lengths


def _mix(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's code length in bits and the log-likelihood gradient with respect to its weights.

    Each bit's weights fill one column of a zero matrix, as one dense product is faster than eight strided ones.
    """
    rows = np.arange(weights.shape[1])
    columns = rows * 8 // len(rows)
    matrix = np.zeros((*weights.shape, 8), np.float32)
    matrix[:, rows, columns] = -weights
    odds_against = np.exp(np.clip(inputs @ matrix, -30, 30))
    inverse_prob = 1 + odds_against
    gradients = inputs.swapaxes(1, 2) @ (odds_against / inverse_prob)
    # Take one logarithm per 16 bits; a product of 16 terms still fits in a double.
    products = inverse_prob.reshape(len(inputs), 16, -1).prod(axis=1, dtype=float)
    return np.log2(products).sum(axis=1), gradients[:, rows, columns]


def _mixer_inputs(
    shape: ModelShape, counters: np.ndarray, mixer: Mixer, windows: np.ndarray
) -> np.ndarray:
    """Return the calibrated and per-order log odds of each window's observed bits, then a zero row for padding."""
    input_table = np.zeros((len(windows) + 1, 8, 1 + len(shape.orders)), np.float32)
    for batch in fixed_size_slices(len(windows), _WINDOWS_AT_ONCE):
        inputs, gates = _predictions(shape, counters, windows[batch])
        knot, fraction = _nearest_knots(
            windows[batch], (inputs * mixer.weights.take(gates, axis=1)).sum(axis=0)
        )
        calibrated = (
            mixer.refinement.take(knot) * (1 - fraction)
            + mixer.refinement.take(knot + 1) * fraction
        )
        sign = (2 * _unpack_bits(windows[batch]) - 1).astype(np.float32)
        for i, log_odds in enumerate([calibrated, *inputs]):
            input_table[batch, :, i] = sign * log_odds
    return input_table


def _predictions(
    shape: ModelShape,
    counters: np.ndarray,
    windows: np.ndarray,
    leave_out: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each order's log odds of a 1 bit, and the gate index derived from bit position and context counts."""
    pairs = counters.reshape(-1, 2).take(shape.slots(windows), axis=0)
    zeros, ones = pairs[..., 0], pairs[..., 1]
    if leave_out is not None:
        zeros = zeros - (1 - leave_out)
        ones = ones - leave_out
    totals = zeros + ones
    confidence = sum(totals[:-1] > 0) + sum(
        totals[-1] >= level for level in _EVIDENCE_LEVELS
    )
    return (
        np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR)),
        8 * confidence + _BIT_SHIFTS,
    )


def _nearest_knots(
    windows: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prediction's lower knot in the probability map and its interpolation fraction towards the next."""
    position = np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
    lower = np.floor(position)
    return (
        _bit_prefixes(windows) * len(_KNOTS) + lower.astype(np.intp),
        position - lower,
    )


def _unpack_bits(windows: np.ndarray) -> np.ndarray:
    return windows[:, None] >> _BIT_SHIFTS & 1


def _bit_prefixes(windows: np.ndarray) -> np.ndarray:
    """Encode the bits preceding each bit of the target byte, after a leading 1, as an integer from 1 to 255."""
    return (windows & 255 | 256)[:, None] >> _BIT_SHIFTS + 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
