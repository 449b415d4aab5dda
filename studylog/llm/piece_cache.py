"""Cache the token ids of text pieces, such as words, to avoid re-encoding every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from studylog.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# A key is a piece's zero-padded bytes, with its length in the last byte. Longer pieces are not cached.
_KEY_BYTES = 24

EncodePieces = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """A fixed-size hash table mapping short pieces to token ids, with vectorized lookups.

    Each piece hashes to two slots. The primary slot keeps the first piece seen, usually a frequent
    one, and the secondary slot keeps the most recent. Token ids are stored in a shared pool, and
    the cache is cleared when the pool is full.
    """

    def __init__(self, encode: EncodePieces, slot_bits: int = 21) -> None:
        """``encode`` takes binary pieces and returns their concatenated token ids and offsets."""
        self._encode = encode
        self._slot_mask = (1 << slot_bits) - 1
        self._pool_size = 4 << slot_bits
        prefix_masks = np.arange(_KEY_BYTES) < np.arange(_KEY_BYTES + 1)[:, None]
        self._key_masks = (prefix_masks * np.uint8(0xFF)).view(np.uint64)
        self._clear()

    def token_ids(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-slice offsets for non-empty byte slices."""
        if self._used > self._pool_size:
            self._clear()
        keys = self._keys(data, starts, lengths)
        hashes = mix64(
            (keys[:, 2] * GOLDEN_GAMMA + keys[:, 1]) * GOLDEN_GAMMA + keys[:, 0]
        ).view(np.int64)
        primary_slots = hashes & self._slot_mask
        secondary_slots = hashes >> 32 & self._slot_mask

        pool_refs = self._probe(primary_slots, keys)
        misses = np.flatnonzero(pool_refs == 0)
        pool_refs[misses] = self._probe(secondary_slots[misses], keys[misses])
        if len(misses := misses[pool_refs[misses] == 0]):
            pool_refs[misses] = self._add_to_pool(data, starts[misses], lengths[misses])
            cacheable = misses[lengths[misses] < _KEY_BYTES]
            slots = np.where(
                self._table[primary_slots[cacheable], -1] == 0,
                primary_slots[cacheable],
                secondary_slots[cacheable],
            )
            self._table[slots] = np.column_stack(
                [keys[cacheable], pool_refs[cacheable]]
            )

        counts = (pool_refs & 0xFFFFFFFF).view(np.int64)
        return self._pool[
            concat_ranges((pool_refs >> 32).view(np.int64), counts)
        ], lengths_to_offsets(counts)

    def _clear(self) -> None:
        # A slot holds a key and a pool reference, packed as `start << 32 | count` (0 if empty).
        self._table = np.zeros((self._slot_mask + 1, _KEY_BYTES // 8 + 1), np.uint64)
        self._pool, self._used = np.zeros(2 * self._pool_size, np.int32), 1

    def _keys(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        sliding_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
        lengths = np.minimum(lengths, _KEY_BYTES)
        keys = sliding_windows[starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
        keys &= self._key_masks.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def _probe(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(slots, axis=0)
        is_hit = (
            (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        return entries[:, -1] * is_hit

    def _add_to_pool(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        pieces = to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        ids, offsets = self._encode(pieces.dictionary)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        pool_refs = (offsets[:-1] + start) << 32 | np.diff(offsets)
        return pool_refs[pieces.indices.to_numpy()].view(np.uint64)
