r"""Vectorized pre-tokenization for byte-level BPE.

The splits match those of the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class maps to a transition function of a
small finite automaton. Function composition is associative, so a prefix scan computes the state at
every position at once. The state and class then determine whether a pre-token starts there.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from gatebook.llm.batches import to_binary_array
from gatebook.llm.characters import CharacterBatch, CharacterTable

# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Character class of a code point. The last four classes require lookahead."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    SPACE_BEFORE_TEXT = 4
    BLANK_BEFORE_TEXT = 5
    APOSTROPHE_AND_ONE = 6
    APOSTROPHE_AND_TWO = 7


class _State(IntEnum):
    LETTERS = CharClass.LETTER
    NUMBERS = CharClass.NUMBER
    OTHERS = CharClass.OTHER
    BLANKS = CharClass.BLANK
    AFTER_SPACE = 4
    CLOSED = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


@dataclass(frozen=True)
class Pretokens:
    """The ordered pre-tokens of a batch of texts, with each text's offset into them."""

    slices: pa.BinaryArray
    offsets: np.ndarray


def pretokenize(texts: pa.Array, class_table: CharacterTable) -> Pretokens:
    """Pre-tokenize non-null ``texts``. ``class_table`` maps to the first four ``CharClass`` values."""
    chars = CharacterBatch.of(texts)
    classes = _with_lookahead(class_table(chars.points), chars.points, chars.is_first)
    prev_states = _scan_states(classes, np.flatnonzero(chars.is_first[:-1]))
    starts = np.flatnonzero(
        _build_automaton().starts.take(classes * np.uint8(len(_State)) + prev_states)
    )
    slices = to_binary_array(chars.data, chars.places[np.append(starts, len(classes))])
    return Pretokens(slices, np.searchsorted(starts, chars.offsets))


def _transition(state: _State, char_class: CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the code point starts a pre-token."""
    if char_class is CharClass.LETTER and state is _State.TWO_LETTERS_DUE:
        return _State.ONE_LETTER_DUE, False
    if char_class is CharClass.LETTER and state is _State.ONE_LETTER_DUE:
        return _State.CLOSED, False
    if char_class is CharClass.SPACE_BEFORE_TEXT:
        return _State.AFTER_SPACE, True
    if char_class is CharClass.BLANK_BEFORE_TEXT:
        return _State.CLOSED, True
    if char_class in (CharClass.APOSTROPHE_AND_ONE, CharClass.APOSTROPHE_AND_TWO):
        if state in (_State.OTHERS, _State.AFTER_SPACE):
            return _State.OTHERS, False
        is_one_letter = char_class is CharClass.APOSTROPHE_AND_ONE
        return _State.ONE_LETTER_DUE if is_one_letter else _State.TWO_LETTERS_DUE, True
    return _State(char_class), state not in (_State(char_class), _State.AFTER_SPACE)


def _with_lookahead(
    classes: np.ndarray, code_points: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Reclassify the last whitespace before text and apostrophes that may start a contraction."""
    is_whitespace = classes == CharClass.BLANK.value
    run_ends = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~is_first[1:-1])
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "),
        CharClass.SPACE_BEFORE_TEXT,
        CharClass.BLANK_BEFORE_TEXT,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_first[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            CharClass.APOSTROPHE_AND_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_AND_TWO
        )
    return classes


def _scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the automaton state before each code point, resetting at ``text_starts``.

    Each pass doubles the span of composed transition functions. The scan stops once all of them
    are constant, since earlier positions can no longer affect the result.
    """
    automaton = _build_automaton()
    func_ids = classes.astype(np.uint16)
    func_ids[text_starts] = automaton.opening[classes[text_starts]]
    n_funcs = np.uint16(len(automaton.then))
    stride = 1
    while (states := automaton.result.take(func_ids)).max(initial=0) == len(_State):
        func_ids[stride:] = automaton.then.take(
            func_ids[:-stride] * n_funcs + func_ids[stride:]
        )
        stride *= 2
    prev_states = np.roll(states, 1)
    prev_states[text_starts] = _State.CLOSED
    return prev_states


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables over all transition functions. Per-class functions have the lowest ids."""

    then: np.ndarray
    opening: np.ndarray
    result: np.ndarray
    starts: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    class_funcs = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in CharClass
    ]
    initial_funcs = [
        compose((_State.CLOSED,) * len(_State), func) for func in class_funcs
    ]
    funcs = list(dict.fromkeys([*class_funcs, *initial_funcs]))
    for prefix in funcs:
        funcs.extend(
            sorted({compose(prefix, step) for step in class_funcs} - set(funcs))
        )
    func_to_id = {func: index for index, func in enumerate(funcs)}
    return _Automaton(
        then=np.array(
            [[func_to_id[compose(a, b)] for b in funcs] for a in funcs], np.uint16
        ),
        opening=np.array([func_to_id[func] for func in initial_funcs], np.uint16),
        result=np.array(
            [f[0] if len(set(f)) == 1 else len(_State) for f in funcs], np.uint8
        ),
        starts=np.array(
            [
                _transition(state, char_class)[1]
                for char_class in CharClass
                for state in _State
            ]
        ),
    )
