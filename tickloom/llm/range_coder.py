"""Compress blocks of token ids with an adaptive context-mixing range coder.

An id's probability mixes three predictions: the frequency of each id so far (order 0), the id that
usually follows the previous one (order 1), and the id that usually follows the previous two (order
2). The mixing weights are learned online, separately for each confidence state.

To vectorise with NumPy, a block is split into lanes of consecutive ids. Each lane has its own range
coder; all lanes advance in lockstep and share one model, which is reset for every block.

Block layout (little-endian): the header below, a 16-bit digit count per lane, the 24-bit digits of
each lane in turn, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAX_VOCABULARY = 2**19

# Header fields: magic bytes, id count, vocabulary size (max id + 1), and a CRC-32 of the ids.
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"TLR1"

_IDS_PER_LANE = 512
_DIGIT_BITS = 24
_DIGIT_MASK = 2**_DIGIT_BITS - 1

# The range stays between 2**28 and 2**52, where doubles divide exactly, and the total frequency
# stays below 2**24. One digit per id is therefore always enough to renormalise the range.
_INITIAL_RANGE = 2**48
_MIN_RANGE = 2**28
_ORDER_0_MASS = 2**19
_MAX_WEIGHT = 14 * _ORDER_0_MASS

_ORDER_2_BITS = 18
_ORDER_2_FACTOR = 40_507

_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_CONFIDENCE_PER_HIT = 6
_NUM_STATES = 2 * 4**_CONFIDENCE_BITS
_STEPS_PER_MIX = 4


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids below `MAX_VOCABULARY` into an independently decodable block."""
    ids = np.ascontiguousarray(ids, "<u4")
    vocab_size = int(ids.max(initial=0)) + 1
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
    lanes, steps = _lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T.astype("i4", "C")
    )
    model = _ContextMixer(vocab_size, lanes)
    encoder = _LaneEncoders(lanes, steps)
    for step_ids in grid:
        encoder.narrow(model.predict(), *model.observe(step_ids))
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), vocab_size, zlib.crc32(ids))
    digit_counts, digits = encoder.finish()
    digit_bytes = digits.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    body = header + digit_counts.astype("<u2").tobytes() + digit_bytes.tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raise `CorruptBlockError` if an integrity check fails."""
    checksum = int.from_bytes(block[-4:], "little")
    if block[:4] != _MAGIC or zlib.crc32(memoryview(block)[:-4]) != checksum:
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, n_ids, vocab_size, ids_checksum = struct.unpack_from(_HEADER_FORMAT, block)
    lanes, steps = _lane_shape(n_ids)
    digit_counts = np.frombuffer(block, "<u2", lanes, _HEADER_BYTES).astype(np.int64)
    digits = (
        np.ndarray(digit_counts.sum(), "<i4", block, _HEADER_BYTES + 2 * lanes, (3,))
        & _DIGIT_MASK
    )
    model = _ContextMixer(vocab_size, lanes)
    decoder = _LaneDecoders(digit_counts, digits)
    grid = np.empty((steps, lanes), np.int32)
    for step_ids in grid:
        step_ids[:] = model.id_at(decoder.target(model.predict()))
        decoder.narrow(*model.observe(step_ids))
    ids = grid.T.astype("<u4", "C").ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The block's ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    lanes = max(-(-n_ids // _IDS_PER_LANE), 1)
    return lanes, -(-n_ids // lanes)


class _ContextMixer:
    """Adaptive model that assigns frequency intervals in id order and widens those of predicted ids."""

    def __init__(self, vocab_size: int, lanes: int):
        self._vocabulary, self._steps = vocab_size, 0
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        # A predicted id and its confidence per context: order-2 contexts first, then order-1.
        self._guess_table = np.zeros(2**_ORDER_2_BITS + vocab_size, np.int32)
        self._contexts = np.zeros((2, lanes), np.int64)
        # Accumulated mixture responsibilities of orders 1, 2 and 0 in each state.
        self._credit = np.repeat([[0.1], [0.1], [1.0]], _NUM_STATES, axis=1)
        self._rescale()
        self._remix()

    def predict(self) -> np.ndarray:
        """Compute the predictions for the next step and return each lane's total frequency."""
        self._entries = self._guess_table.take(self._contexts)
        self._guesses = self._entries >> _CONFIDENCE_BITS
        self._confidence = self._entries & _MAX_CONFIDENCE
        state = (self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]) << 1
        self._state = (state | (self._guesses[0] == self._guesses[1])).astype(np.int64)
        self._boosts = self._weights.take(self._state, axis=1)
        return self._boosts[0] + self._boosts[1] + self._mass

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`, subtracting the boosts before the lookup."""
        if self._id_table is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._id_table = np.repeat(ids, self._sizes)
        starts = self._starts.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += self._boosts[1] * ~in_order
        starts[1] += self._boosts[0] * in_order
        boosts_below = np.minimum(np.maximum(targets, starts) - starts, self._boosts)
        return self._id_table.take(targets - boosts_below[0] - boosts_below[1])

    def observe(self, observed_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each observed id's interval, and update the model."""
        index = observed_ids.astype(np.int64)
        is_hit = self._guesses == observed_ids
        boosts_below = self._boosts * (self._guesses < observed_ids)
        hit_boosts = self._boosts * is_hit
        base_freq = self._sizes.take(index)
        start = self._starts.take(index) + boosts_below[0] + boosts_below[1]
        size = base_freq + hit_boosts[0] + hit_boosts[1]

        self._update_guesses(observed_ids, is_hit)
        self._contexts[1] = (self._contexts[0] * _ORDER_2_FACTOR + index) & (
            2**_ORDER_2_BITS - 1
        )
        self._contexts[0] = index + 2**_ORDER_2_BITS
        self._uncounted.append(observed_ids)
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), None, self._vocabulary
            )
            self._uncounted = []
            self._rescale()
        if self._steps % _STEPS_PER_MIX == 0:
            for responsibility, freq in zip(self._credit, (*hit_boosts, base_freq)):
                responsibility += np.bincount(self._state, freq / size, _NUM_STATES)
            self._remix()
        return start, size

    def _update_guesses(self, observed_ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Increase confidence on a hit, decrement it on a miss, and replace predictions below zero."""
        delta = is_hit * np.int32(_CONFIDENCE_PER_HIT + 1) - 1
        confidence = np.minimum(self._confidence + delta, _MAX_CONFIDENCE)
        entries = self._entries - self._confidence + confidence
        entries += (confidence >> 31) & ((observed_ids << _CONFIDENCE_BITS) - entries)
        self._guess_table[self._contexts.ravel()] = entries.ravel()

    def _rescale(self) -> None:
        """Rebuild the order-0 frequencies, keeping them near uniform while counts are low."""
        total_count = int(self._counts.sum())
        scale = min(_ORDER_0_MASS / max(total_count, 1), self._vocabulary / 64)
        self._sizes = (self._counts * scale).astype(np.int32) + 1
        ends = np.cumsum(self._sizes, dtype=np.int32)
        self._starts, self._mass, self._id_table = ends - self._sizes, ends[-1], None

    def _remix(self) -> None:
        """Update the mixing weights from the responsibilities (one expectation-maximisation step)."""
        weights = self._credit[:2] / self._credit[2] * self._mass
        self._weights = np.minimum(weights, _MAX_WEIGHT).astype(np.int32)


class _LaneEncoders:
    """One range encoder per lane. Digits may overflow; carries are propagated in `finish`."""

    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.int64)
        self._range = np.full(lanes, _INITIAL_RANGE)
        self._room = steps + 1
        self._digits = np.zeros(lanes * self._room, np.int32)
        self._next = np.arange(lanes) * self._room

    def narrow(
        self, total_freq: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> None:
        unit = (self._range / total_freq).astype(np.int64)
        self._low += unit * start
        self._range = unit * size
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        low = self._low[lanes]
        positions = self._next[lanes]
        self._digits[positions] = low >> _DIGIT_BITS
        self._next[lanes] = positions + 1
        self._low[lanes] = (low & _DIGIT_MASK) << _DIGIT_BITS
        self._range[lanes] <<= _DIGIT_BITS

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return the per-lane digit counts and the digits. Trailing data does not affect decoding."""
        self._digits[self._next] = (self._low + _DIGIT_MASK) >> _DIGIT_BITS
        digit_counts = self._next % self._room + 1
        digits = self._digits[(np.arange(self._room) < digit_counts[:, None]).ravel()]
        while (carries := digits >> _DIGIT_BITS).any():
            digits &= _DIGIT_MASK
            digits[:-1] += carries[1:]
        return digit_counts, digits


class _LaneDecoders:
    """One range decoder per lane, tracking the code value's offset from the range's lower bound."""

    def __init__(self, digit_counts: np.ndarray, digits: np.ndarray):
        self._digits = np.pad(digits, (0, 1))
        lane_starts = np.cumsum(digit_counts) - digit_counts
        self._value = (
            digits[lane_starts].astype(np.int64) << _DIGIT_BITS
            | self._digits[lane_starts + 1]
        )
        self._range = np.full(len(digit_counts), _INITIAL_RANGE)
        self._next = lane_starts + 2

    def target(self, total_freq: np.ndarray) -> np.ndarray:
        self._unit = (self._range / total_freq).astype(np.int64)
        return (self._value / self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._value -= self._unit * start
        self._range = self._unit * size
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        positions = self._next[lanes]
        self._value[lanes] = self._value[lanes] << _DIGIT_BITS | self._digits[positions]
        self._next[lanes] = positions + 1
        self._range[lanes] <<= _DIGIT_BITS
