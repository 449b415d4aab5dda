"""A file format for token ids, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian, with the least significant bit first::

    blocks          up to ``block_tokens`` ids of ``bits`` bits each, padded to a byte boundary
    block offsets   int64 byte offset per block, plus the end offset
    token offsets   int64 token offset per document, plus the end offset
    document ids    int64 per document
    null flags      one byte per document, 1 if its id is null
    trailer         bits, block_tokens, block and document counts as int64, and the magic "TOKPACK1"

Readers load the index from the end of the file, then fetch only the blocks they need.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from studylog.llm.arrays import bounded_slices, lengths_to_offsets

BLOCK_TOKENS = 1 << 16

_MAGIC = b"TOKPACK1"
_TRAILER_FORMAT = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_INT = np.dtype("<i8")

# Groups of eight ids are byte-aligned at any bit width, so every eighth id has the same bit shift.
_LANES = 8


def required_bit_width(vocab_size: int) -> int:
    """Return the number of bits needed to store ids from 0 to ``vocab_size - 1``."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids contiguously, at a width of up to 32 bits."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"A token id does not fit in {bits} bits.")
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` token ids from the output of `pack`."""
    n_rows = -(-count // _LANES)
    padded = data + bytes(bits + 8)
    ids = np.empty((n_rows, _LANES), np.uint32)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_rows, "<u8", padded, first_byte, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of token ids."""

    def __init__(
        self, sink: pa.NativeFile, bits: int, block_tokens: int = BLOCK_TOKENS
    ) -> None:
        self._sink = sink
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.empty(0, np.int32)
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given as flattened token ids and per-document offsets."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(np.diff(offsets))
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block and write the index. At least one document must have been added."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        for section in (
            lengths_to_offsets(self._block_sizes),
            lengths_to_offsets(lengths),
            doc_ids.fill_null(0),
        ):
            self._sink.write(np.asarray(section, _INT).tobytes())
        self._sink.write(np.asarray(doc_ids.is_null()).tobytes())
        counts = (len(self._block_sizes), self.n_documents)
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT, self._bits, self._block_tokens, *counts, _MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_sizes.append(self._sink.write(pack(block, self._bits)))


class ShardReader:
    """Random-access reader for a shard, such as one opened with ``pyarrow.memory_map``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        index_end = source.size() - _TRAILER_BYTES
        if index_end < 0 or not (
            trailer := source.read_at(_TRAILER_BYTES, index_end)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        self.bits, self._block_tokens, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_ints = n_blocks + 2 * n_docs + 2
        index_size = n_ints * _INT.itemsize + n_docs
        index = source.read_at(index_size, index_end - index_size)
        self._block_offsets, self.token_offsets, doc_ids = np.split(
            np.frombuffer(index, _INT, n_ints), [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, n_docs, index_size - n_docs)
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, which may span documents."""
        n_tokens = self.token_offsets[-1]
        block_tokens = self._block_tokens
        if not 0 <= start <= stop <= n_tokens:
            raise IndexError(
                f"Positions {start} to {stop} are not within the shard's {n_tokens} ids."
            )
        parts = [np.empty(0, np.uint32)]
        for block in range(start // block_tokens, -(-stop // block_tokens)):
            byte_start, byte_end = self._block_offsets[block : block + 2]
            data = self._source.read_at(byte_end - byte_start, byte_start)
            parts.append(
                unpack(data, self.bits, min(block_tokens, stop - block * block_tokens))
            )
        return np.concatenate(parts)[start % block_tokens :]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.tokens(self.token_offsets[index], self.token_offsets[index + 1])

    def runs(
        self, max_tokens: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of document ids, token ids and shard-relative offsets."""
        for row_slice in bounded_slices(np.diff(self.token_offsets), max_tokens):
            offsets = self.token_offsets[row_slice.start : row_slice.stop + 1]
            yield self.doc_ids[row_slice], self.tokens(offsets[0], offsets[-1]), offsets
