"""Find the top-level field boundaries of an export without decoding the fields.

Protobuf messages have no sync markers, so boundaries are only certain when scanning from the first
byte. To scan in parallel, each *span* (byte range) of a file guesses a boundary near its start and
another near its end, using the same heuristic as adjacent spans, and scans between them. The first
span starts at a true boundary, so if every scan stops exactly at its end boundary, all guesses are
correct by induction.
"""

import re
from collections.abc import Iterator

import pyarrow as pa

from studylog.schemas import TABLES
from studylog.session import pickle_module_by_value
from studylog.sources.files import MAX_PAYLOAD_BYTES

pickle_module_by_value(__name__)

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT = 0
_LENGTH_PREFIXED = 2
_GROUP_START = 3
_GROUP_END = 4
_FIXED_BYTES = {1: 8, 5: 4}
_MAX_VARINT_BYTES = 10

_LIST_TAGS = [number << 3 | _LENGTH_PREFIXED for number in range(1, len(TABLES) + 1)]
_ROLLOVER_TAG = len(TABLES) + 1 << 3 | _VARINT

_SHORT_ENTRY_PATTERN = re.compile(
    b"[" + re.escape(bytes(_LIST_TAGS)) + rb"](?=[\x00-\x7f])"
)
_RUN_ENTRIES = 16
_SEARCH_WINDOW_BYTES = 16 << 10


class MalformedMessageError(ValueError):
    """Raised when the bytes are not a sequence of complete protobuf fields."""


def split_span(
    file: pa.NativeFile,
    chunk_size: int,
    span_start: int = 0,
    span_end: int | None = None,
) -> list[dict]:
    """Split an approximate byte range, by default the whole file, into field-aligned chunks.

    Each chunk ends at the first field boundary at or after ``chunk_size`` bytes. It records its
    ``start``, ``length``, entry count per list (``entries``) and last ``rollover`` value, if any.
    All spans of a file except the last must have the same length. A span with no detectable
    boundary is covered by the preceding span.

    Raises:
        MalformedMessageError: The file is corrupt, or a guessed boundary was wrong.
    """
    start = guess_boundary(file, span_start) if span_start else 0
    if start is None:
        return []
    next_offsets = (
        range(span_end, file.size(), span_end - span_start) if span_end else ()
    )
    end = next(
        filter(None, (guess_boundary(file, pos) for pos in next_offsets)), file.size()
    )
    if start > end:
        raise MalformedMessageError
    return (
        []
        if span_start and start == end
        else list(_FieldScanner().pieces(file, chunk_size, start, end))
    )


def guess_boundary(file: pa.NativeFile, offset: int) -> int | None:
    """Guess a field boundary after ``offset``, or return None if the search window has none.

    The guess is the end of the first run of apparent list entries. A run that starts inside an
    entry either stops matching or resynchronises with the true fields, so its end is much more
    reliable than its start.
    """
    if offset >= file.size():
        return None
    block = file.read_at(min(_SEARCH_WINDOW_BYTES, file.size() - offset), offset)
    for candidate in _SHORT_ENTRY_PATTERN.finditer(block):
        pos, n_entries = candidate.start(), 0
        while n_entries < _RUN_ENTRIES and _SHORT_ENTRY_PATTERN.match(block, pos):
            pos = pos + block[pos + 1] + 2
            n_entries = n_entries + 1
        if n_entries == _RUN_ENTRIES and pos < len(block):
            return offset + pos
    return None


class _FieldScanner:
    """Scans top-level fields and counts the entries in each list."""

    def __init__(self) -> None:
        self._open_groups = 0
        self._begin_piece()

    def pieces(
        self, file: pa.NativeFile, chunk_size: int, start: int, end: int
    ) -> Iterator[dict]:
        """Yield metadata for each chunk between two field boundaries."""
        pos = start
        while True:
            block = file.read_at(
                min(chunk_size + 2 * _MAX_VARINT_BYTES, end - pos), pos
            )
            pos += self._pass_fields(block, min(chunk_size, len(block)))
            if pos > end or pos - start > MAX_PAYLOAD_BYTES:
                raise MalformedMessageError
            if not self._open_groups:
                counts = list(self._counts.values())
                yield dict(
                    start=start,
                    length=pos - start,
                    entries=counts,
                    rollover=self._rollover,
                )
                start = pos
                self._begin_piece()
            if pos == end:
                if self._open_groups:
                    raise MalformedMessageError
                return

    def _begin_piece(self) -> None:
        self._counts, self._rollover = dict.fromkeys(_LIST_TAGS, 0), None

    def _pass_fields(self, block: bytes, limit: int) -> int:
        """Scan fields starting before ``limit``. Return the end offset, possibly past the block."""
        pos = 0
        counts = self._counts
        last_index = len(block) - 1
        while pos < limit:
            tag = block[pos]
            is_entry = tag in counts and not self._open_groups
            if is_entry and pos < last_index and (length := block[pos + 1]) < 128:
                counts[tag] += 1
                pos += length + 2
            else:
                pos = self._pass_field(block, pos)
        return pos

    def _pass_field(self, block: bytes, pos: int) -> int:
        tag, pos = _read_varint(block, pos)
        wire_type = tag & 7
        if wire_type in (_GROUP_START, _GROUP_END):
            self._open_groups += 1 if wire_type == _GROUP_START else -1
            return pos
        if wire_type in _FIXED_BYTES:
            return pos + _FIXED_BYTES[wire_type]
        if wire_type not in (_VARINT, _LENGTH_PREFIXED):
            raise MalformedMessageError
        value, pos = _read_varint(block, pos)
        if tag == _ROLLOVER_TAG and not self._open_groups:
            self._rollover = (value + 2**63) % 2**64 - 2**63
        elif tag in self._counts and not self._open_groups:
            self._counts[tag] += 1
        return pos if wire_type == _VARINT else pos + value


def _read_varint(block: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(block[pos : pos + _MAX_VARINT_BYTES]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, pos + i + 1
    raise MalformedMessageError
