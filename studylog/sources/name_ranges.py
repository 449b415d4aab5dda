"""Range-partition the listing of a flat folder across tasks by file name prefix.

On a local or mounted file system, iterating over names is cheap, but each file's size and
modification time require a stat call. Each task therefore scans all names and stats only those in
its range. Other file systems return names and metadata together, and only for a whole folder, so
they use a single range.
"""

import os
import posixpath
import stat
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

from pyarrow import fs

from studylog.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Boundaries are chosen from the first N names. The sample affects range balance, never coverage.
_SAMPLED_NAMES = 50_000
_MIN_NAMES_PER_RANGE = 32

NamePredicate = Callable[[str], bool]


class NameRange(NamedTuple):
    """Half-open range of name prefixes, ``[low, high)``. Unbounded above if ``high`` is None."""

    low: bytes = b""
    high: bytes | None = None

    def holds(self, name: bytes) -> bool:
        """Return whether the range contains ``name``."""
        return self.low <= name and (self.high is None or name < self.high)


class FileEntry(NamedTuple):
    """File or folder metadata. ``modified_at`` is in epoch microseconds; folders have no size."""

    file_path: str
    is_file: bool
    n_bytes: int | None
    modified_at: int | None


def supports_prefix_listing(store: fs.SubTreeFileSystem) -> bool:
    """Return whether listing a name range is cheaper than listing the whole folder."""
    return isinstance(store.base_fs, fs.LocalFileSystem)


def plan_ranges(
    store: fs.SubTreeFileSystem,
    folder: str,
    max_ranges: int,
    wanted: NamePredicate = lambda name: True,
) -> list[NameRange]:
    """Return up to ``max_ranges`` disjoint ranges that cover all possible names.

    Each range contains roughly the same number of names matching ``wanted``.
    """
    if not supports_prefix_listing(store):
        return [NameRange()]
    names = (
        entry.name for entry in _scan(store, folder) if wanted(_decode_name(entry.name))
    )
    names = sorted(islice(names, _SAMPLED_NAMES))
    n_ranges = min(max_ranges, len(names) // _MIN_NAMES_PER_RANGE)
    split_indices = (len(names) * i // n_ranges for i in range(1, n_ranges))
    boundaries = [
        names[i][: len(os.path.commonprefix(names[i - 1 : i + 1])) + 1]
        for i in split_indices
    ]
    return [NameRange(*bounds) for bounds in pairwise([b"", *boundaries, None])]


def list_range(
    store: fs.SubTreeFileSystem,
    folder: str,
    names: NameRange,
    wanted: NamePredicate = lambda name: True,
) -> Iterator[FileEntry]:
    """Yield a folder's direct children whose names are in the range and match ``wanted``.

    A missing folder is treated as empty.
    """
    if not supports_prefix_listing(store):
        for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            name = posixpath.basename((entry := entry_of(info)).file_path)
            if names.holds(name.encode()) and wanted(name):
                yield entry
        return
    for dir_entry in _scan(store, folder):
        if names.holds(dir_entry.name) and wanted(name := _decode_name(dir_entry.name)):
            path = posixpath.join(folder, name)
            try:
                stat_result = dir_entry.stat()
            except FileNotFoundError:
                continue
            is_file = stat.S_ISREG(stat_result.st_mode)
            n_bytes = stat_result.st_size if is_file else None
            yield FileEntry(path, is_file, n_bytes, stat_result.st_mtime_ns // 1000)


def entry_of(info: fs.FileInfo) -> FileEntry:
    """Convert an Arrow ``FileInfo`` to a `FileEntry`, backslash-escaping non-UTF-8 path bytes."""
    try:
        path = info.path
    except UnicodeDecodeError as error:
        path = _decode_name(error.object)
    return FileEntry(
        path, info.is_file, info.size, info.mtime_ns and info.mtime_ns // 1000
    )


def _decode_name(name: bytes) -> str:
    return name.decode(errors="backslashreplace")


def _scan(store: fs.SubTreeFileSystem, folder: str) -> Iterator[os.DirEntry]:
    try:
        entries = os.scandir(os.fsencode(posixpath.join(store.base_path, folder)))
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        yield from entries
