"""Convert texts to code point arrays and classify code points by Unicode category."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studylog.llm.arrays import to_bytes_and_offsets, lengths_to_offsets

N_CODE_POINTS = sys.maxunicode + 1

# All other planes are unassigned or reserved for private use.
_ASSIGNED_RANGES = (range(0x40000), range(0xE0000, 0xE1000))

# The code points with Unicode's White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"

# Letters and numbers added in Unicode 15.1 and 16.0, which are missing from older Python versions.
_RECENT_UNICODE_RANGES = {
    "L": """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
        11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
        16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


def character_categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category, or W for whitespace."""
    categories = np.full(N_CODE_POINTS, b"C")
    for code_points in _ASSIGNED_RANGES:
        initials = "".join(map(unicodedata.category, map(chr, code_points)))[::2]
        categories[code_points.start : code_points.stop] = np.frombuffer(
            initials.encode(), "S1"
        )
    for category, spans in {**_RECENT_UNICODE_RANGES, "W": _WHITE_SPACE}.items():
        for span in spans.split():
            first, _, last = span.partition("-")
            categories[int(first, 16) : int(last or first, 16) + 1] = category
    return categories


def case_folding_table(categories: str) -> np.ndarray:
    """Build a table mapping code points in ``categories`` to lowercase and all others to 0."""
    code_points = np.flatnonzero(
        np.isin(character_categories(), np.array(list(categories), "S1"))
    )
    table = np.zeros(N_CODE_POINTS, np.uint32)
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return texts


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of code points and row offsets."""
    texts = sanitize_utf8(texts)
    utf32_bytes = str(to_bytes_and_offsets(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
