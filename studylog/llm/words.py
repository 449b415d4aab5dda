"""Vectorised word splitting and 64-bit word hashing for batches of text."""

import numpy as np
import pyarrow as pa

from studylog.llm.arrays import GOLDEN_GAMMA, differs_from_previous, mix64
from studylog.llm.characters import to_code_points, case_folding_table


def find_run_starts(char_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each run of one nonzero character class. Runs never span texts."""
    is_start = np.append(differs_from_previous(char_classes), False)
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1] & (char_classes != 0))


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a polynomial hash of the codes from each start to the next, ignoring trailing zeros."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(codes)))
    sums = np.add.reduceat(powers * codes, starts)
    # Divide by the power at each run's start to make the hash position-independent.
    last_power_inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64(sums * powers[len(codes) - 1 - starts] * last_power_inverse)


class WordHasher:
    """Hashes case-folded words, defined as runs of Unicode letters, marks and digits."""

    def __init__(self) -> None:
        self._folded = case_folding_table("LMN")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and the per-text offsets into it."""
        code_points, offsets = to_code_points(texts)
        case_folded = self._folded.take(code_points)
        word_starts = find_run_starts(case_folded != 0, offsets)
        return hash_runs(case_folded, word_starts), np.searchsorted(
            word_starts, offsets
        )
