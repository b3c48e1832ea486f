r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

The resulting slices (pre-tokens) are the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character maps to a class, and each class defines a transition function of a small finite
automaton. Function composition is associative, so one prefix scan gives the state at every
character.
"""

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitwright.llm.texts import pack_binary

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SURROGATES = range(0xD800, 0xE000)
_INFORMATION_SEPARATORS = range(0x1C, 0x20)


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3
    LAST_BLANK = 4  # U+0020 before a non-whitespace character, part of that character's pre-token
    LAST_SPACE = 5  # other whitespace before a non-whitespace character
    SHORT_QUOTE = 6  # apostrophe before a one-letter contraction suffix
    LONG_QUOTE = 7  # apostrophe before a two-letter contraction suffix
    END = 8  # end-of-text sentinel


class _State(IntEnum):
    CLOSED = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_SPACES = 4
    AFTER_BLANK = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if char_class == _CharClass.LETTER and state in (
        _State.ONE_TO_GO,
        _State.TWO_TO_GO,
    ):
        return _State.CLOSED if state == _State.ONE_TO_GO else _State.ONE_TO_GO, False
    if char_class in (_CharClass.END, _CharClass.LAST_SPACE):
        return _State.CLOSED, True
    if char_class == _CharClass.LAST_BLANK:
        return _State.AFTER_BLANK, True
    if char_class == _CharClass.SPACE:
        return _State.IN_SPACES, state != _State.IN_SPACES
    run_states = {
        _CharClass.LETTER: _State.IN_LETTERS,
        _CharClass.NUMBER: _State.IN_NUMBERS,
    }
    run_state = run_states.get(char_class, _State.IN_OTHERS)
    if state in (run_state, _State.AFTER_BLANK):
        return run_state, False
    contraction_states = {
        _CharClass.SHORT_QUOTE: _State.ONE_TO_GO,
        _CharClass.LONG_QUOTE: _State.TWO_TO_GO,
    }
    return contraction_states.get(char_class, run_state), True


class Pretokenizer:
    """Pre-tokenizer with lookup tables for code point classes and composed automaton transitions."""

    def __init__(self) -> None:
        self._classes = _code_point_classes()
        # Functions are indexed in discovery order, so a class's value is the index of its function.
        functions = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in _CharClass
        ]
        for first in functions:
            composed = (
                _compose_transitions(first, second)
                for second in functions[: len(_CharClass)]
            )
            functions += [
                func for func in dict.fromkeys(composed) if func not in functions
            ]
        self._composed = np.zeros((256, 256), np.uint8)
        self._starts_slice = np.zeros((256, 256), bool)
        for i, first in enumerate(functions):
            composed_ids = [
                functions.index(_compose_transitions(first, second))
                for second in functions
            ]
            self._composed[i, : len(functions)] = composed_ids
            state = first[_State.CLOSED]
            self._starts_slice[i, : len(_CharClass)] = [
                _transition(state, char_class)[1] for char_class in _CharClass
            ]

    def slice_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token in the UTF-8 texts delimited by ``bounds``."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_bounds = np.searchsorted(char_offsets, bounds)
        sentinel_indices = char_bounds + np.arange(len(char_bounds))
        classes = self._classify(
            np.insert(code_points, char_bounds, 0), sentinel_indices
        )
        prefixes = self._scan(classes)
        is_start = np.append(
            True, _lookup_cells(self._starts_slice, prefixes[:-1], classes[1:])
        )
        return char_offsets[np.delete(is_start, sentinel_indices)]

    def _classify(
        self, code_points: np.ndarray, sentinel_indices: np.ndarray
    ) -> np.ndarray:
        classes = self._classes.take(code_points)
        classes[sentinel_indices] = _CharClass.END
        spaces = np.flatnonzero(classes == _CharClass.SPACE.value)
        last_spaces = spaces[
            ~np.isin(classes[spaces + 1], (_CharClass.SPACE, _CharClass.END))
        ]
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "),
            _CharClass.LAST_BLANK,
            _CharClass.LAST_SPACE,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = (
                _CharClass.SHORT_QUOTE if len(suffix) == 1 else _CharClass.LONG_QUOTE
            )
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the prefix scan: compose adjacent pairs, recurse, then fill in the even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(
            _lookup_cells(self._composed, functions[:-1:2], functions[1::2])
        )
        prefixes[2::2] = _lookup_cells(
            self._composed, prefixes[1:-1:2], functions[2::2]
        )
        return prefixes


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


def _code_point_classes() -> np.ndarray:
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = pack_binary(data, bounds).cast(pa.string())
    classes = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _CharClass.LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _CharClass.NUMBER
    classes[code_points[np.asarray(pc.utf8_is_space(characters))]] = _CharClass.SPACE
    # Arrow treats these as whitespace, but Unicode's White_Space property does not.
    classes[_INFORMATION_SEPARATORS] = _CharClass.OTHER
    return classes
