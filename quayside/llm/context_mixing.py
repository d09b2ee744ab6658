"""Bit-level text prediction using logistic context mixing.

Based on Mahoney, "Adaptive weighing of context models for lossless data compression", 2005. Each
predictor looks up how often a 0 and a 1 followed its context. A mixer computes a weighted sum of
their logits, with a gate selecting the weight set from the predictors' confidence levels. Weights
are corrected for the current byte's bit prefix, and for each logit's magnitude and agreement with
the mean. An adaptive probability map (APM) then refines the mixed logit. The weights and the APM
are trained online.

These stages depend only on an n-gram: an integer packing the target byte above the five preceding
bytes. Repeated n-grams are therefore evaluated once. A final per-text mixer starts with all its
weight on the refined logit and learns online which predictors suit that text.

Contexts never share a counter. A prediction table has one row per observed (context, next byte)
pair, so it grows with the corpus. N-grams with the same :func:`context_group_hash` hold all the
counts for their long contexts.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    run_starts,
    mix64,
    sum_by_key,
)
from quayside.llm.words import WordSpans, sliding_uint64_view, text_bytes

_MAX_CONTEXT_BYTES = 5
_MAX_CONTEXT_BITS = 8 * _MAX_CONTEXT_BYTES
# Start-of-text padding and end-of-text marker. Neither byte can occur inside a word.
_BEFORE, _END = b"\t", b"\n"

# The contexts are the last 0 to 5 bytes and the current word. The last four select the gate.
_NUM_PREDICTORS = _MAX_CONTEXT_BYTES + 2
_NUM_GATING_PREDICTORS = 4
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_GATES = 4**_NUM_GATING_PREDICTORS
_LOGIT_SCALE = 256
# Each predictor has a weight correction per bit prefix and per (logit magnitude, agreement) bin.
_NUM_CORRECTIONS = 256 + 32 * 16

# Contexts of at least this many bytes count as long. Their keys sort after all others.
_CONTEXT_GROUP_BYTES = 3
MIN_LONG_CONTEXT_KEY = 1 << 56
TABLE_ROW_DTYPE = np.dtype([("key", "u8"), ("opinions", "i2", 8)])
OPINIONS_SHAPE = (_NUM_PREDICTORS, 8)
VOTES_SHAPE = (8, _NUM_PREDICTORS + 1)

# For each bit prefix, the APM has a knot at every integer logit up to this magnitude.
_APM_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _APM_MAX_LOGIT + 2

_GRAMS_PER_STEP = 512
_GRAMS_PER_BLOCK = 2048
_LEARNING_RATE = 0.05

# The per-text mixer takes an AdaGrad step after this many bytes. Texts are processed in batches.
_BYTES_PER_STEP = 128
_TEXTS_PER_STEP = 24
_TEXT_LEARNING_RATE = 0.02
_TEXT_INERTIA = 1e5

# Logits take 128 bytes per n-gram, so batches with more distinct n-grams are split in half.
_MAX_PREDICTION_NGRAMS = 1 << 20


def extract_ngrams(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts and the n-gram count per text.

    Each text is read as its words joined by single spaces, followed by an end marker.
    """
    padding, end, separator = pa.array(
        [_BEFORE * _MAX_CONTEXT_BYTES, _END, b""], pa.large_binary()
    )
    data, offsets = text_bytes(
        pc.binary_join_element_wise(padding, words.joined(), end, separator)
    )
    is_target = np.frombuffer(data, np.uint8)[_MAX_CONTEXT_BYTES:] != ord(_BEFORE)
    ngrams = sliding_uint64_view(data)[: len(is_target)][is_target]
    ngrams &= (1 << _MAX_CONTEXT_BITS + 8) - 1
    return ngrams, np.diff(offsets) - _MAX_CONTEXT_BYTES


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by context, and the inverse indices."""
    candidates, approx_inverse = _approx_deduplicate(ngrams)
    shift = 64 - _MAX_CONTEXT_BITS
    rotated, inverse = np.unique(
        candidates << shift | candidates >> _MAX_CONTEXT_BITS, return_inverse=True
    )
    return (
        rotated >> shift | rotated << _MAX_CONTEXT_BITS,
        inverse.astype(np.int32)[approx_inverse],
    )


def context_group_hash(ngrams: np.ndarray) -> np.ndarray:
    """Return a hash that is equal for any two n-grams that share a long context."""
    return mix64(
        (ngrams & (1 << _MAX_CONTEXT_BITS) - 1)
        >> _MAX_CONTEXT_BITS - 8 * _CONTEXT_GROUP_BYTES
    )


def count_contexts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (context, next byte) keys and their occurrence counts."""
    return sum_by_key(_keys(ngrams).ravel(), np.tile(counts, _NUM_PREDICTORS))


def build_prediction_table(
    keys: np.ndarray, counts: np.ndarray, holdout_count: int = 0
) -> np.ndarray:
    """Build a table of packed predictions for the eight bits of each key's target byte.

    All keys of a context must be passed together. Each row excludes ``holdout_count`` of its own
    occurrences.
    """
    table = np.empty(len(keys), TABLE_ROW_DTYPE)
    branch_counts = counts
    table["key"] = keys
    for shift in range(8):
        starts = run_starts(keys >> shift + 1)
        totals = np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(keys))
        )
        matching = (branch_counts - holdout_count).astype(np.float32)
        opposite = (totals - branch_counts).astype(np.float32)
        bit = (keys >> shift & 1).astype(bool)
        zeros = np.where(bit, opposite, matching)
        ones = np.where(bit, matching, opposite)
        table["opinions"][:, 7 - shift], branch_counts = opinions(zeros, ones), totals
    return table


def lookup_predictions(table: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the packed prediction per predictor, n-gram and bit, or zero for unseen contexts.

    A byte never seen after a context uses the nearest seen byte for their shared bit prefix.
    """
    if not len(table):
        return np.zeros((_NUM_PREDICTORS, len(ngrams), 8), np.int16)
    keys, table_keys = _keys(ngrams), table["key"]
    pos = np.searchsorted(table_keys, keys).clip(max=len(table) - 1)
    nearest = table.take(pos - (table_keys[pos - 1] ^ keys < table_keys[pos] ^ keys))
    xor_distance = np.minimum(nearest["key"] ^ keys, 256).astype(np.int16)
    return nearest["opinions"] * (
        xor_distance[..., None] < 256 >> np.arange(8, dtype=np.int16)
    )


def opinions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Convert bit counts to 16-bit predictions: a scaled logit above a 2-bit confidence level."""
    logits = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))).clip(-30, 30)
    packed = np.rint(logits * _LOGIT_SCALE).astype(np.int16) << 2
    for threshold in _CONFIDENCE_THRESHOLDS:
        packed += zeros + ones >= threshold
    return packed


class _Prediction(NamedTuple):
    odds: np.ndarray
    gates: np.ndarray
    trims: tuple[np.ndarray, np.ndarray]
    mixed: np.ndarray
    knots: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray


def _initial_parameters() -> np.ndarray:
    weights = np.full(_NUM_PREDICTORS * _NUM_GATES, 1 / _NUM_PREDICTORS)
    knots = np.zeros(256 * _NUM_KNOTS)
    corrections = np.zeros(_NUM_PREDICTORS * _NUM_CORRECTIONS)
    return np.concatenate([weights, knots, corrections], dtype=np.float32)


@dataclass(frozen=True)
class Mixer:
    """Gated weights, APM knots and weight corrections, in one vector so mixers can be averaged."""

    parameters: np.ndarray = field(default_factory=_initial_parameters)

    def learn(
        self, holdout_predictions: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Train for one epoch of mini-batch AdaGrad on n-grams weighted by their counts.

        ``holdout_predictions`` is the leave-one-out result of :func:`lookup_predictions`, which
        treats each occurrence as unseen.
        """
        num_params = len(self.parameters)
        sum_sq_grads = np.ones(num_params)
        for start in range(0, len(ngrams), _GRAMS_PER_STEP):
            batch = slice(start, start + _GRAMS_PER_STEP)
            prefixes, bits = _bit_contexts_and_targets(ngrams[batch])
            pred = self._predict(
                holdout_predictions[:, batch].reshape(_NUM_PREDICTORS, -1), prefixes
            )

            sample_weights = np.repeat(counts[batch], 8)
            mixer_error = sample_weights * (_sigmoid(pred.mixed) - bits)
            apm_error = sample_weights * (_sigmoid(pred.refined) - bits)
            weight_indices = (
                np.arange(_NUM_PREDICTORS)[:, None] * _NUM_GATES + pred.gates
            )
            grads = np.bincount(
                weight_indices.ravel(), (mixer_error * pred.odds).ravel(), num_params
            )
            for correction_indices in pred.trims:
                grads += np.bincount(
                    correction_indices.ravel(),
                    (mixer_error * pred.odds).ravel(),
                    num_params,
                )
            grads += np.bincount(
                pred.knots, apm_error * (1 - pred.beyond_knot), num_params
            )
            grads += np.bincount(
                pred.knots + 1, apm_error * pred.beyond_knot, num_params
            )
            sum_sq_grads += grads**2
            self.parameters[:] -= _LEARNING_RATE * grads / np.sqrt(sum_sq_grads)

    def votes(self, table: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the scaled logit of the true bit for each n-gram, bit position and model.

        The models are the predictors, looked up in ``table``, followed by this mixer.
        """
        target_logits = np.empty((len(ngrams), *VOTES_SHAPE), np.int16)
        for start in range(0, len(ngrams), _GRAMS_PER_BLOCK):
            batch = slice(start, start + _GRAMS_PER_BLOCK)
            prefixes, bits = _bit_contexts_and_targets(ngrams[batch])
            packed = lookup_predictions(table, ngrams[batch]).reshape(
                _NUM_PREDICTORS, -1
            )
            refined = (
                self._predict(packed, prefixes).refined.clip(-30, 30) * _LOGIT_SCALE
            )
            logits = np.vstack([packed >> 2, np.rint(refined).astype(np.int16)])
            logits *= 2 * bits.astype(np.int16) - 1
            target_logits[batch] = logits.T.reshape(-1, 8, len(logits))
        return target_logits

    def text_bits(
        self, table: np.ndarray, ngrams: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each text's code length in bits, given the output of :func:`extract_ngrams`."""
        unique_ngrams, ngram_indices = deduplicate_ngrams(ngrams)
        if len(unique_ngrams) <= _MAX_PREDICTION_NGRAMS or len(sizes) == 1:
            return compute_code_lengths(
                self.votes(table, unique_ngrams), ngram_indices, sizes
            )
        del unique_ngrams, ngram_indices
        mid = len(sizes) // 2
        halves = zip(np.split(ngrams, [sizes[:mid].sum()]), np.split(sizes, [mid]))
        return np.concatenate([self.text_bits(table, *half) for half in halves])

    def _predict(self, packed: np.ndarray, prefixes: np.ndarray) -> _Prediction:
        logits = (packed >> 2) * np.float32(1 / _LOGIT_SCALE)
        gates = np.zeros(packed.shape[1], np.int16)
        for confidence in packed[-_NUM_GATING_PREDICTORS:] & 3:
            gates = gates << 2 | confidence
        weights = self.parameters[: _NUM_PREDICTORS * _NUM_GATES].reshape(
            _NUM_PREDICTORS, _NUM_GATES
        )
        offsets = (
            weights.size
            + 256 * _NUM_KNOTS
            + _NUM_CORRECTIONS * np.arange(_NUM_PREDICTORS, dtype=np.int16)
        )
        agreement = ((logits.mean(axis=0) * np.sign(logits)).clip(-8, 7) + 8).astype(
            np.int16
        )
        logit_bins = agreement << 5 | np.abs(packed >> 2) // _LOGIT_SCALE
        correction_indices = (
            offsets[:, None] + prefixes,
            offsets[:, None] + 256 + logit_bins,
        )
        corrected_weights = sum(
            map(self.parameters.take, correction_indices), weights.take(gates, axis=1)
        )
        mixed = (corrected_weights * logits).sum(axis=0)

        pos = mixed.clip(-_APM_MAX_LOGIT, _APM_MAX_LOGIT) + _APM_MAX_LOGIT
        floor_pos = np.floor(pos)
        knots = weights.size + prefixes * _NUM_KNOTS + floor_pos.astype(np.int64)
        fraction = pos - floor_pos
        lower = self.parameters.take(knots)
        upper = self.parameters.take(knots + 1)
        refined = mixed + lower + fraction * (upper - lower)
        return _Prediction(
            logits, gates, correction_indices, mixed, knots, fraction, refined
        )


def compute_code_lengths(
    logits: np.ndarray, ngram_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits. ``ngram_indices`` maps bytes to ``logits`` rows."""
    bits = np.zeros(len(sizes))
    starts = lengths_to_offsets(sizes)
    longest_first = np.argsort(-sizes)
    for batch_start in range(0, len(sizes), _TEXTS_PER_STEP):
        batch = longest_first[batch_start : batch_start + _TEXTS_PER_STEP]
        bits[batch] = _adaptive_code_lengths(
            logits, ngram_indices, starts[batch], sizes[batch]
        )
    return bits


def _adaptive_code_lengths(
    logits: np.ndarray, ngram_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute code lengths with an online mixer per text. Texts must be sorted longest first."""
    weights = np.zeros((len(sizes), _NUM_PREDICTORS + 1, 1), np.float32)
    weights[:, -1] = 1
    sum_sq_grads = np.full_like(weights, _TEXT_INERTIA)
    nats = np.zeros(len(sizes))
    for offset in range(0, sizes[0], _BYTES_PER_STEP):
        active = slice(np.count_nonzero(sizes > offset))
        positions = offset + np.arange(min(_BYTES_PER_STEP, sizes[0] - offset))
        inputs = logits.take(
            ngram_indices.take(starts[active, None] + positions, mode="clip"), axis=0
        )
        inputs = inputs.reshape(len(inputs), -1, _NUM_PREDICTORS + 1).astype(np.float32)
        error_odds = np.exp((inputs @ (weights[active] / -_LOGIT_SCALE)).clip(-30, 30))
        error_odds.reshape(len(inputs), -1, 8)[positions >= sizes[active, None]] = 0
        nats[active] += np.log1p(error_odds).sum(axis=(1, 2))

        grads = inputs.swapaxes(1, 2) @ (error_odds / (1 + error_odds)) / _LOGIT_SCALE
        sum_sq_grads[active] += grads**2
        weights[active] += _TEXT_LEARNING_RATE * grads / np.sqrt(sum_sq_grads[active])
    return nats / np.log(2)


def _approx_deduplicate(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with nearly all duplicates removed, and the inverse indices.

    Sorting hashes with the positions in their low bits is several times faster than ``np.unique``.
    """
    index_mask = (1 << len(ngrams).bit_length()) - 1
    sort_keys = ngrams * GOLDEN_RATIO | index_mask
    sort_keys -= np.arange(len(ngrams), dtype=np.uint64)
    sort_keys.sort()
    order = np.invert(sort_keys, out=sort_keys).view(np.int64)
    order &= index_mask
    starts = run_starts(ngrams[order])
    inverse = np.empty(len(ngrams), np.int32)
    inverse[order] = np.arange(len(starts), dtype=np.int32).repeat(
        np.diff(starts, append=len(ngrams))
    )
    return ngrams[order[starts]], inverse


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Pack the predictor ID, full context and target byte into one key per predictor and n-gram."""
    history = ngrams & (1 << _MAX_CONTEXT_BITS) - 1
    contexts = [
        history >> _MAX_CONTEXT_BITS - 8 * order
        for order in range(_MAX_CONTEXT_BYTES + 1)
    ]
    word = history
    for context in contexts[:0:-1]:
        word = np.where(context & 0xFF <= ord(" "), context >> 8, word)
    predictors = (
        np.arange(_NUM_PREDICTORS, dtype=np.uint64)[:, None] << _MAX_CONTEXT_BITS
    )
    keys = (predictors | np.stack([*contexts, word])) << 8 | ngrams >> _MAX_CONTEXT_BITS
    keys[_CONTEXT_GROUP_BYTES:-1] |= MIN_LONG_CONTEXT_KEY
    keys[-1, word >> 8 * (_CONTEXT_GROUP_BYTES - 1) > 0] |= MIN_LONG_CONTEXT_KEY
    return keys


def _bit_contexts_and_targets(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefix and bit value at each of the eight positions in every target byte."""
    with_sentinel = (ngrams >> _MAX_CONTEXT_BITS).view(np.int64)[:, None] | 256
    prefix_and_bit = with_sentinel >> np.arange(7, -1, -1)
    return (prefix_and_bit >> 1).ravel(), (prefix_and_bit & 1).astype(bool).ravel()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
