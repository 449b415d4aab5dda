r"""Pre-tokenize texts into pieces for byte-level BPE, without using a regular expression.

The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

They are found by a small finite automaton over character classes. Each character is a state
transition function, and function composition is associative, so a prefix scan computes the state
at every position in a few vectorized passes. A lookup table then marks where each piece starts.
"""

from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa

from studylog.llm.arrays import to_bytes_and_offsets
from studylog.llm.characters import character_categories, to_code_points, sanitize_utf8

# Letters used in contractions get their own classes. END is the end-of-text sentinel.
Char = IntEnum("Char", "OTHER QUOTE NUMBER SPACE WHITE LETTER STMD RV E L END", start=0)

# The type of the piece being read. A complete contraction resets the state to START.
State = IntEnum(
    "State", "START LETTERS NUMBER OTHER SPACE WHITE QUOTE QUOTE_RV QUOTE_L", start=0
)

_LETTERS = (Char.LETTER, Char.STMD, Char.RV, Char.E, Char.L)
_WHITESPACE = (Char.SPACE, Char.WHITE)


def _next_state(state: State, char: Char) -> State:
    if char in _LETTERS:
        contraction_transitions = {
            (State.QUOTE, Char.STMD): State.START,
            (State.QUOTE, Char.RV): State.QUOTE_RV,
            (State.QUOTE, Char.L): State.QUOTE_L,
            (State.QUOTE_RV, Char.E): State.START,
            (State.QUOTE_L, Char.L): State.START,
        }
        return contraction_transitions.get((state, char), State.LETTERS)
    if char == Char.QUOTE and state not in (State.SPACE, State.OTHER, State.QUOTE):
        return State.QUOTE
    state_by_char = {
        Char.NUMBER: State.NUMBER,
        Char.SPACE: State.SPACE,
        Char.WHITE: State.WHITE,
    }
    return state_by_char.get(char, State.OTHER)


def _begins_piece(state: State, char: Char, next_char: Char) -> bool:
    if char in _WHITESPACE:
        # The last whitespace character before a word starts a new piece, alone or with the word.
        return state not in (State.SPACE, State.WHITE) or next_char not in (
            *_WHITESPACE,
            Char.END,
        )
    if state == State.SPACE:
        return False
    if char in _LETTERS and state == State.QUOTE:
        return char != Char.STMD and (char, next_char) not in (
            (Char.RV, Char.E),
            (Char.L, Char.L),
        )
    if char in _LETTERS:
        return state not in (State.LETTERS, State.QUOTE_RV, State.QUOTE_L)
    if char == Char.NUMBER:
        return state != State.NUMBER
    return state not in (State.OTHER, State.QUOTE)


class Pretokenizer:
    """Splits texts into pieces using precomputed transition tables and a prefix scan."""

    def __init__(self) -> None:
        categories = character_categories()
        class_by_category = {b"L": Char.LETTER, b"N": Char.NUMBER, b"W": Char.WHITE}
        self._class_of = np.full(len(categories), Char.OTHER, np.uint8)
        for category, char in class_by_category.items():
            self._class_of[categories == category] = char
        special_classes = {
            " ": Char.SPACE,
            "'": Char.QUOTE,
            "stmd": Char.STMD,
            "rv": Char.RV,
        }
        for members, char in {**special_classes, "e": Char.E, "l": Char.L}.items():
            self._class_of[list(members.encode())] = char

        # Transitions are indexed so that the constant function returning state n has index n.
        char_transitions = [
            tuple(_next_state(state, char) for state in State) for char in Char
        ]
        transitions = _composition_closure(
            [(state,) * len(State) for state in State] + char_transitions
        )
        transition_ids = {transition: n for n, transition in enumerate(transitions)}
        self._step_of = np.array(
            [transition_ids[transition] for transition in char_transitions], np.uint8
        )
        self._composed = np.array(
            [
                [transition_ids[_compose(first, second)] for second in transitions]
                for first in transitions
            ],
            np.uint8,
        )
        self._begins = np.array(
            [_begins_piece(*args) for args in product(State, Char, Char)]
        )

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the UTF-8 bytes, the pieces' byte offsets, and the texts' piece offsets."""
        texts = sanitize_utf8(texts)
        code_points, offsets = to_code_points(texts)
        classes = self._class_of.take(code_points)
        non_empty = np.diff(offsets) > 0
        first_positions = offsets[:-1][non_empty]
        last_positions = offsets[1:][non_empty] - 1

        prev_states = np.roll(self._states(classes, first_positions), 1)
        next_classes = np.roll(classes, -1)
        prev_states[first_positions], next_classes[last_positions] = (
            State.START,
            Char.END,
        )
        lookup_idx = (prev_states.astype(np.uint16) * len(Char) + classes) * len(
            Char
        ) + next_classes
        piece_starts = np.flatnonzero(self._begins.take(lookup_idx))

        data, _ = to_bytes_and_offsets(texts)
        char_byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        return (
            data,
            np.append(char_byte_offsets[piece_starts], len(data)),
            np.searchsorted(piece_starts, offsets),
        )

    def _states(self, classes: np.ndarray, first_positions: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a prefix scan whose stride doubles each pass.

        A position is resolved once its transition is constant, as it is at a text's first character.
        """
        transitions = self._step_of.take(classes)
        transitions[first_positions] = self._composed[
            State.START, transitions[first_positions]
        ]
        pending = np.flatnonzero(transitions >= len(State))
        stride = 1
        while len(pending):
            transitions[pending] = self._composed[
                transitions[pending - stride], transitions[pending]
            ]
            pending = pending[transitions[pending] >= len(State)]
            stride = 2 * stride
        return transitions


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: list[tuple]) -> list[tuple]:
    """Return the closure of the transitions under composition, with the inputs listed first."""
    closure = dict.fromkeys(transitions)
    while (
        new_transitions := {
            _compose(first, second) for first in closure for second in closure
        }
        - closure.keys()
    ):
        closure |= dict.fromkeys(sorted(new_transitions))
    return list(closure)
