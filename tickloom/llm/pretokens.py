r"""Vectorized pre-tokenization for byte-level BPE: finds pre-token boundaries in a batch of texts without a regex.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each character is assigned a class that also encodes the pattern's limited lookahead. Each class defines a transition
function of a small finite-state machine. Function composition is associative, so a prefix scan computes the state
before every character in a logarithmic number of array operations.
"""

from __future__ import annotations

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import (
    arrow_to_numpy,
    to_binary_array,
    get_binary_buffers,
    code_points,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *b"\t\n\v\f\r \x85\xa0",
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# ``WHITE`` is whitespace followed by more whitespace or the end of the text. Any other whitespace is ``LEADING_BLANK``
# if it is a space and ``LONE_WHITE`` otherwise. ``QUOTE_n`` is an apostrophe that starts an n-letter contraction suffix.
Kind = IntEnum(
    "Kind",
    "LETTER NUMBER OTHER WHITE LEADING_BLANK LONE_WHITE QUOTE_1 QUOTE_2",
    start=0,
)

# States: inside a run, after a leading space, between pre-tokens, or expecting n more contraction letters (``OWES_n``).
State = IntEnum(
    "State", "LETTERS NUMBERS OTHERS WHITES AFTER_BLANK BETWEEN OWES_1 OWES_2", start=0
)


def transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the state after consuming a character, and whether that character starts a pre-token."""
    if kind == Kind.LETTER and state in (State.OWES_1, State.OWES_2):
        return (State.BETWEEN if state == State.OWES_1 else State.OWES_1), False
    if kind in (Kind.QUOTE_1, Kind.QUOTE_2) and state in (
        State.OTHERS,
        State.AFTER_BLANK,
    ):
        return State.OTHERS, False
    # Otherwise each kind transitions to the state with the same enum value.
    next_state = State(kind)
    extends_run = kind <= Kind.WHITE and state == next_state
    joins_leading_space = kind <= Kind.OTHER and state == State.AFTER_BLANK
    return next_state, not (extends_run or joins_leading_space)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``Kind``, ignoring context.

    Uses Arrow because its Unicode data covers newer letters than Python's.
    """
    codepoints = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    encoded = np.frombuffer(
        codepoints.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = to_binary_array(
        encoded, np.append(_character_starts(encoded), len(encoded))
    ).cast(pa.string())
    kinds = np.full(sys.maxunicode + 1, Kind.OTHER, np.uint8)
    kinds[codepoints[arrow_to_numpy(pc.utf8_is_alpha(characters))]] = Kind.LETTER
    kinds[codepoints[arrow_to_numpy(pc.utf8_is_numeric(characters))]] = Kind.NUMBER
    kinds[_WHITE_SPACE] = Kind.WHITE
    return kinds


class PreTokenizer:
    """Finds pre-token boundaries. Every reachable transition function has an id, so composition is a table lookup."""

    def __init__(self, kinds: np.ndarray):
        self._kinds = kinds
        # The first character of a text gets a separate class that transitions from BETWEEN regardless of the prior state.
        transitions = [[transition(state, kind) for state in State] for kind in Kind]
        transitions += [[transition(State.BETWEEN, kind)] * len(State) for kind in Kind]
        base_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(base_functions))
        for function in functions:
            functions += [
                composed
                for composed in dict.fromkeys(
                    _compose_transitions(function, g) for g in base_functions
                )
                if composed not in functions
            ]
        function_ids = {function: i for i, function in enumerate(functions)}
        pair_dtype = np.min_scalar_type(len(functions) ** 2)
        self._function_of = np.array(
            [function_ids[base_function] for base_function in base_functions],
            pair_dtype,
        )
        self._composed = np.array(
            [
                [function_ids[_compose_transitions(f, g)] for g in functions]
                for f in functions
            ],
            pair_dtype,
        )
        self._state_after = np.array(
            [function[State.BETWEEN] for function in functions], np.uint8
        )
        self._begins = np.array(
            [[starts_pretoken for _, starts_pretoken in row] for row in transitions]
        )

    def piece_bounds(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offset of each pre-token in the concatenated texts, followed by the total byte length."""
        data, text_offsets = get_binary_buffers(texts)
        char_offsets = _character_starts(data)
        is_text_start = np.zeros(len(char_offsets) + 2, bool)
        is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
        classes = self._classes(code_points(data.tobytes().decode()), is_text_start)
        states = self._state_after.take(self._scan(self._function_of.take(classes)))
        starts_pretoken = self._begins.ravel().take(
            classes * len(State) + np.roll(states, 1)
        )
        return np.append(char_offsets[starts_pretoken], len(data))

    def _classes(self, codepoints: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(codepoints)
        is_whitespace = kinds == Kind.WHITE
        whitespace_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
        )
        kinds[whitespace_ends] = np.where(
            codepoints[whitespace_ends] == ord(" "), Kind.LEADING_BLANK, Kind.LONE_WHITE
        )
        quote_positions = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTIONS:
            starts = quote_positions
            for offset, letter in enumerate(suffix, 1):
                starts = starts[
                    ~is_text_start[starts + offset]
                    & (codepoints.take(starts + offset, mode="clip") == ord(letter))
                ]
            kinds[starts] = Kind.QUOTE_1 if len(suffix) == 1 else Kind.QUOTE_2
        kinds[is_text_start[:-2]] += len(Kind)
        return kinds

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill the even positions."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            self._compose(function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], function_ids[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.ravel().take(first * len(self._composed) + second)


def _character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero((utf8 & 0xC0) != 0x80)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
