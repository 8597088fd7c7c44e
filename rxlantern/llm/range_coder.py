"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions:

- order 0: the frequency of each id in the block so far;
- order 1: the most frequent recent successor of the previous id;
- order 2: the most frequent recent successor of the previous two ids.

The mixing weights are also learned, separately for each confidence state of the order-1 and order-2
predictions. Blocks are independent and no model is stored: the decoder rebuilds the same model.

A block is split into lanes of consecutive ids. Each lane has its own coder and context, but all
lanes share the model and advance in lockstep, so one NumPy operation codes thousands of ids.
"""

import struct
import zlib

import numpy as np

MAX_ID = (1 << 19) - 1

_IDS_PER_LANE = 512
_ORDER_2_BITS = 18
_WEIGHT_BITS = 10
_VOTE_BITS = 4
_MAX_VOTES = (1 << _VOTE_BITS) - 1
_VOTES_PER_HIT = 4
_STEPS_PER_REFRESH = 128

# The coder state is 62 bits wide. It renormalizes and emits a word once the range fits in 30 bits.
_WORD_BITS = 32
_OPEN_BITS = 30

# Header fields: number of ids, compressed alphabet size in bytes.
_HEADER = struct.Struct("<II")


class _ContextModel:
    """Mixture distribution over each lane's next symbol, as integer frequencies out of ``2**bits``."""

    def __init__(self, symbols: int, n_lanes: int):
        self._scale_bits = min(symbols.bit_length() + 4, _OPEN_BITS - _WEIGHT_BITS)
        self.bits = self._scale_bits + _WEIGHT_BITS
        self._counts = np.zeros(symbols, np.int64)
        # Predicted symbol and vote count per context: order-1 entries first, then order-2 entries.
        self._contexts = np.zeros(symbols + (1 << _ORDER_2_BITS), np.int32)
        self._slots = np.repeat([[0], [symbols]], n_lanes, axis=1)
        # Hit counts per confidence state: neither prediction, order 1 only, order 2 only, or both.
        self._outcomes = np.zeros((2 << 2 * _VOTE_BITS, 4), np.int64)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``.

        Subtracts the frequency added for the predicted symbols, then looks up the order-0 table.
        """
        bonus_starts = self._base * self._starts.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        bonus_starts[0] += self._bonuses[1] * second_is_lower
        bonus_starts[1] += self._bonuses[0] * ~second_is_lower
        bonus_below = np.minimum(np.maximum(targets - bonus_starts, 0), self._bonuses)
        return self._owners.take(
            (targets - bonus_below[0] - bonus_below[1]) // self._base
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model."""
        indices = symbols.astype(np.intp)
        hits = (self._guesses == symbols).astype(np.int32)
        bonus_below = self._bonuses * (self._guesses < symbols)
        hit_bonus = self._bonuses * hits
        start = (
            self._base * self._starts.take(indices) + bonus_below[0] + bonus_below[1]
        )
        size = self._base * self._sizes.take(indices) + hit_bonus[0] + hit_bonus[1]
        self._learn(symbols, hits)
        context_hash = (self._slots[0] * 0x9E3779B1 + indices * 0x85EBCA6B) >> 12
        self._slots[1] = (context_hash & ((1 << _ORDER_2_BITS) - 1)) + len(self._counts)
        self._slots[0] = indices
        self._predict()
        return start, size

    def _predict(self) -> None:
        entries = self._contexts.take(self._slots)
        self._guesses, self._votes = entries >> _VOTE_BITS, entries & _MAX_VOTES
        orders_agree = self._guesses[0] == self._guesses[1]
        self._states = (
            self._votes[0] << _VOTE_BITS | self._votes[1]
        ) << 1 | orders_agree
        weights = self._weights.take(self._states, axis=1)
        self._base, self._bonuses = weights[0], weights[1:]

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Update the context table and statistics with the observed symbols.

        A miss decrements the prediction's vote count, or replaces the prediction if it is already
        zero. When lanes share a context, the last write wins in both the encoder and the decoder.
        """
        votes = np.minimum(self._votes + (_VOTES_PER_HIT + 1) * hits - 1, _MAX_VOTES)
        entries = (self._guesses << _VOTE_BITS) + votes
        replacement_delta = ((symbols << _VOTE_BITS) - entries) & (votes >> 31)
        self._contexts[self._slots.ravel()] = (entries + replacement_delta).ravel()
        self._unlearned.append((symbols, self._states << 2 | hits[1] << 1 | hits[0]))
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            observed, outcomes = map(np.concatenate, zip(*self._unlearned, strict=True))
            self._counts += np.bincount(observed, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearned.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Recompute order-0 intervals from the counts and mixing weights from the outcomes."""
        scale = 1 << self._scale_bits
        smoothed = 4 * self._counts + 1
        sizes = 1 + smoothed * (scale - len(smoothed)) // smoothed.sum()
        sizes[sizes.argmax()] += scale - sizes.sum()
        self._sizes = sizes.astype(np.int32)
        self._starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self._owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        _, order1_hits, order2_hits, both_hits = self._outcomes.T
        hit_scores = np.stack(
            [2 * order1_hits + both_hits, 2 * order2_hits + both_hits]
        )
        total_weight = 1 << _WEIGHT_BITS
        order_weights = (
            hit_scores * (total_weight - 1) // (2 * self._outcomes.sum(axis=1) + 2)
        )
        weights = np.vstack(
            [
                total_weight - order_weights.sum(axis=0),
                order_weights << self._scale_bits,
            ]
        )
        self._weights = weights.astype(np.int32)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``n_ids`` ids."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def encode(ids: np.ndarray) -> bytes:
    """Compress a non-empty id array into a header, the alphabet, lane lengths and lane words."""
    if ids.max() > MAX_ID:
        raise ValueError(f"Token ids must not exceed {MAX_ID}")
    alphabet_mask = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(alphabet_mask, dtype=np.int32) - 1).take(ids)
    model = _ContextModel(int(alphabet_mask.sum()), n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _OPEN_BITS + _WORD_BITS, np.int64)
    words = np.zeros((n_steps + 1, n_lanes), np.int64)
    lengths = np.zeros(n_lanes, np.intp)
    for step_symbols in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        start, size = model.advance(step_symbols)
        width >>= model.bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _OPEN_BITS)
        renorm_low = low[renorm_lanes]
        words[lengths[renorm_lanes], renorm_lanes] = renorm_low >> _OPEN_BITS
        lengths[renorm_lanes] += 1
        low[renorm_lanes] = (renorm_low & ((1 << _OPEN_BITS) - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[lengths, np.arange(n_lanes)] = -(-low >> _OPEN_BITS)
    lengths += 1
    max_length = lengths.max()
    stream = _propagate_carries(
        words[:max_length].T[np.arange(max_length) < lengths[:, None]]
    )
    alphabet = zlib.compress(np.packbits(alphabet_mask).tobytes())
    header = _HEADER.pack(len(ids), len(alphabet))
    return (
        header
        + alphabet
        + lengths.astype("<u2").tobytes()
        + stream.astype("<u4").tobytes()
    )


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the previous word. A lane's first word never overflows."""
    while (carries := words >> _WORD_BITS).any():
        words -= carries << _WORD_BITS
        words[:-1] += carries[1:]
    return words


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` back into token ids."""
    n_ids, alphabet_size = _HEADER.unpack_from(data)
    n_lanes, n_steps = _lane_shape(n_ids)
    lengths_offset = _HEADER.size + alphabet_size
    alphabet_bitmap = np.frombuffer(
        zlib.decompress(data[_HEADER.size : lengths_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(alphabet_bitmap)).astype("<u4")
    lengths = np.frombuffer(data, "<u2", n_lanes, lengths_offset)
    words = np.zeros((n_lanes, int(lengths.max()) + 2), np.int64)
    stream = np.frombuffer(data, "<u4", offset=lengths_offset + lengths.nbytes)
    words[np.arange(words.shape[1]) < lengths[:, None]] = stream
    # The coder state is two bits narrower than two words, so shift the input words by two bits.
    shift = _WORD_BITS - _OPEN_BITS
    windows = words[:, :-1] << _OPEN_BITS | words[:, 1:] >> shift
    offset = windows[:, 0].copy()
    input_words = windows.astype(np.uint32).ravel()
    cursors = np.arange(n_lanes) * windows.shape[1] + 1
    width = np.full(n_lanes, 1 << _OPEN_BITS + _WORD_BITS, np.int64)
    model = _ContextModel(len(alphabet), n_lanes)
    ids = np.empty((n_steps, n_lanes), alphabet.dtype)
    for step in range(n_steps):
        width >>= model.bits
        symbols = model.symbols_at((offset // width).astype(np.int32))
        ids[step] = alphabet.take(symbols)
        start, size = model.advance(symbols)
        offset -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << _OPEN_BITS)
        offset[renorm_lanes] = (
            offset[renorm_lanes] << _WORD_BITS | input_words[cursors[renorm_lanes]]
        )
        cursors[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
    return ids.T.ravel()[:n_ids]
