"""The merge step of byte-level BPE: repeatedly merge the adjacent pair with the lowest rank."""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studylog.llm.arrays import (
    to_bytes_and_offsets,
    differs_from_previous,
    lengths_to_offsets,
    offsets_to_row_indices,
)

_NO_MERGE = np.iinfo(np.int32).max

# Each vectorized pass applies one merge per piece, so the cost is quadratic in the piece length.
_MAX_VECTORIZED_LENGTH = 48


class PairMerger:
    """Encodes byte pieces as token ids using BPE merge ranks. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(ranks, pa.binary())
        self._token_ids = np.array([*ranks.values()])
        self._id_of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        pairs = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        sentinel = (np.iinfo(np.int64).max, _NO_MERGE)
        self._pairs, self._pair_ranks = np.array([*sorted(pairs), sentinel]).T.copy()

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each piece's offsets into them.

        A piece already in the vocabulary maps directly to its id. On ties, the leftmost pair
        merges first.
        """
        vocab_idx = pc.fill_null(pc.index_in(pieces, self._tokens), -1).to_numpy()
        is_short = pc.binary_length(pieces).to_numpy() <= _MAX_VECTORIZED_LENGTH
        in_vocab_rows = np.flatnonzero(vocab_idx >= 0)
        short_rows = np.flatnonzero((vocab_idx < 0) & is_short)
        parts = [(in_vocab_rows, self._token_ids[vocab_idx[in_vocab_rows]])]
        parts += [
            (short_rows[piece_indices], ids)
            for piece_indices, ids in self._merge_together(pieces.take(short_rows))
        ]
        for piece_idx in np.flatnonzero((vocab_idx < 0) & ~is_short):
            ids = self._merge_alone(pieces[piece_idx].as_py())
            parts.append((np.full(len(ids), piece_idx), ids))
        piece_indices, ids = map(np.concatenate, zip(*parts, strict=True))
        return ids[np.argsort(piece_indices, kind="stable")], lengths_to_offsets(
            np.bincount(piece_indices)
        )

    def _merge_together(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces in vectorized passes, yielding piece indices and token ids as they finish."""
        data, offsets = to_bytes_and_offsets(pieces)
        ids = self._id_of_byte[data]
        piece_indices = offsets_to_row_indices(offsets)
        ranks = self._ranks_at(ids, piece_indices, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(differs_from_previous(piece_indices))
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            yield piece_indices[~active], ids[~active]

            positions = best_pairs[can_merge] & 0xFFFFFFFF
            changed = np.zeros(len(ids), bool)
            (
                ids[positions],
                active[positions + 1],
                changed[positions],
                changed[positions - 1],
            ) = (ranks[positions], False, True, True)
            ids = ids[active]
            piece_indices = piece_indices[active]
            ranks = ranks[active]
            positions = np.flatnonzero(changed[active])
            ranks[positions] = self._ranks_at(ids, piece_indices, positions)

    def _ranks_at(
        self, ids: np.ndarray, piece_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the token at each position and the next one in the same piece."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions] << 32 | ids[next_positions]
        pair_idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (piece_indices[next_positions] == piece_indices[positions])
            & (next_positions > positions)
        )
        return np.where(can_merge, self._pair_ranks[pair_idx], _NO_MERGE)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge a single piece of any length using a min-heap of candidate pairs."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_pair(prev_starts[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
