"""Normalize leetspeak, inserted separators and repeated letters with a noisy-channel model.

The channel models look-alike substitution (``1d10t``), separator insertion (``i d i o t``,
``id iot``) and letter repetition (``idioot``). Each suspicious span is expanded into a lattice of
candidates, and Viterbi decoding selects the most likely one under the channel model and a character
n-gram model fitted on the whole corpus. All other text skips decoding.

Double letters and separators are common, so they are flagged only where the model finds them unlikely.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    lengths_to_offsets,
    sum_segments,
    sanitize_text,
)
from gatebook.llm.characters import CharacterBatch, CharacterTable

# Maps each look-alike character to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# These are look-alikes only before a letter or digit, and punctuation elsewhere.
_AMBIGUOUS_PUNCTUATION = "!|+*"
_SPACERS = " .-_/~\N{MIDDLE DOT}\N{ZERO WIDTH SPACE}"
_MIN_SPACED_LETTERS = 3

# Channel log-probabilities, relative to leaving a character unchanged.
_SWAP = -1.5
_STRETCH = -2.0
_EACH_REPEAT = -0.5
_SPACE_OUT = -0.7

# The model's alphabet: the word boundary, a to z, four classes of other letters, and any digit.
_BOUNDARY = 0
_FIRST_OTHER_LETTER = 27
_DIGIT = 31
_SYMBOLS = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)
# Log-probability of a symbol under a uniform distribution. Anything lower counts as unlikely.
_UNIFORM_LOG_PROB = -math.log(_SYMBOLS)

_PLAIN, _SPACER, _WEAK_SIGN, _SIGN, _NUMERAL, _LETTER = range(6)

Lattice = Iterable[list[tuple[str, float]]]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model on ``text`` and return its log-probabilities.

    The table has a fixed size. Rare contexts are smoothed with shorter ones (Witten and Bell, 1991).
    """

    def count_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
        for chunk in split_batches_by_size(batches, "text"):
            totals += np.bincount(
                _grams(chunk["text"], _get_symbol_table()), minlength=len(totals)
            )
        yield pa.record_batch({"gram": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")), count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER)

    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_dropped in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped)))
        backoff_weight = np.count_nonzero(ngram_counts, axis=-1, keepdims=True) + 1
        total = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + backoff_weight * probabilities) / (
            total + backoff_weight
        )
    return np.log(probabilities).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using a fitted character model."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._log_probability = memoryview(character_model)
        self._decode = lru_cache(maxsize=1 << 16)(
            lambda span: self.viterbi(build_lattice(span))
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, in lower case."""
        characters = CharacterBatch.of(pc.utf8_lower(texts))
        starts, ends = _find_suspicious_spans(characters, self._model)
        span_offsets = np.searchsorted(starts, characters.offsets).tolist()
        spans = list(zip(starts.tolist(), ends.tolist()))
        text = characters.text
        restored = []
        for row in range(len(texts)):
            position, parts = characters.offsets[row], []
            for start, end in spans[span_offsets[row] : span_offsets[row + 1]]:
                parts += (text[position:start], self._decode(text[start:end]))
                position = end
            restored.append(
                "".join([*parts, text[position : characters.offsets[row + 1]]])
            )
        return pa.array(restored, pa.string())

    def viterbi(self, lattice: Lattice) -> str:
        """Return the most likely path between two word boundaries, keeping the best per context."""
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in (*lattice, [(" ", 0.0)]):
            previous, best = best, {}
            for context, (score, backpointer) in previous.items():
                for candidate, channel_log_prob in candidates:
                    next_context, model_log_prob = self.follow(context, candidate)
                    total = score + channel_log_prob + model_log_prob
                    if next_context not in best or total > best[next_context][0]:
                        best[next_context] = total, (candidate, backpointer)
        path, (_, backpointer) = [], best[0][1]
        while backpointer:
            candidate, backpointer = backpointer
            path.append(candidate)
        return "".join(reversed(path))

    def follow(self, context: int, text: str) -> tuple[int, float]:
        """Return the context after ``text`` and the log-probability of ``text`` given ``context``."""
        total = 0.0
        for symbol in map(_get_symbol, text):
            ngram = context * _SYMBOLS + symbol
            if ngram:
                total += self._log_probability[ngram]
            context = ngram % _NUM_CONTEXTS if symbol else 0
        return context, total


def build_lattice(span: str) -> Lattice:
    """Yield candidate decodings and their channel log-probabilities for each run of one character."""
    for character, run in groupby(span):
        length = sum(1 for _ in run)
        if character in _SPACERS:
            yield [(character, 0.0), ("", _SPACE_OUT)]
            continue
        letters = {
            character: 0.0,
            **dict.fromkeys(LOOK_ALIKES.get(character, ""), _SWAP),
        }
        shortened = {
            n: _STRETCH + _EACH_REPEAT * (length - n) for n in (1, 2) if n < length
        }
        yield [
            (letter * n, substitution_log_prob + repeat_log_prob)
            for letter, substitution_log_prob in letters.items()
            for n, repeat_log_prob in {
                length: 0.0,
                **(shortened if letter.isalpha() else {}),
            }.items()
        ]


class _WordScores:
    """Character model scores for a sequence of words, computed once per distinct word."""

    def __init__(self, words: pa.Array, model: np.ndarray):
        encoded = words.dictionary_encode()
        self._model = model
        self._codes = encoded.indices.to_numpy()
        self._grams = _grams(encoded.dictionary, _get_letter_symbol_table())
        self._offsets = lengths_to_offsets(
            pc.utf8_length(encoded.dictionary).to_numpy() + 1
        )

    def are_unlikely(self) -> np.ndarray:
        """Return whether each word has an unlikely letter after its first, or an unlikely ending."""
        is_rare = (self._model[self._grams] < _UNIFORM_LOG_PROB) & (
            self._grams >= _SYMBOLS
        )
        return (sum_segments(is_rare, self._offsets) > 0)[self._codes]

    def run_on(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each indexed word is likely when joined to the next, and much less so apart."""
        end_ngrams = self._grams[self._offsets[self._codes[indices] + 1] - 1]
        right_codes = self._codes[indices + 1]
        right_starts = self._offsets[right_codes]
        right_ends = self._offsets[right_codes + 1] - 1
        context = end_ngrams // _SYMBOLS
        split_score = self._model[end_ngrams]
        joined_score = np.zeros(len(indices))
        n_letters = np.minimum(right_ends - right_starts, _NGRAM_ORDER - 1)
        for position in range(_NGRAM_ORDER - 1):
            split_ngrams = self._grams[np.minimum(right_starts + position, right_ends)]
            joined_ngrams = context * _SYMBOLS + split_ngrams % _SYMBOLS
            split_score += self._model[split_ngrams] * (position < n_letters)
            joined_score += self._model[joined_ngrams] * (position < n_letters)
            context = joined_ngrams % _NUM_CONTEXTS
        return (joined_score > n_letters * _UNIFORM_LOG_PROB) & (
            split_score < joined_score + _SPACE_OUT + _UNIFORM_LOG_PROB
        )


def _find_suspicious_spans(
    characters: CharacterBatch, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words with look-alikes, repeated letters or inserted separators."""
    roles = _get_role_table()(characters.points)
    code_points = characters.points
    is_same_text = ~characters.is_first[1:-1]
    is_doubled = (code_points[1:] == code_points[:-1]) & is_same_text
    triples = np.flatnonzero(is_doubled[1:] & is_doubled[:-1])
    letter_triples = triples[roles[triples] == _LETTER]
    sign_triples = triples[roles[triples] == _SIGN]
    roles[np.concatenate([sign_triples, sign_triples + 1, sign_triples + 2])] = _PLAIN
    roles[:-1][
        (roles[:-1] == _WEAK_SIGN) & (roles[1:] >= _NUMERAL) & is_same_text
    ] = _SIGN

    starts, ends = characters.runs(roles >= _SIGN)
    if not len(starts):
        return starts, ends
    word_scores = _WordScores(characters.strings(starts, ends), model)
    is_unlikely = word_scores.are_unlikely()

    def count_per_word(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(starts, positions, "right") - 1, minlength=len(starts)
        )

    n_look_alikes = count_per_word(
        np.flatnonzero((roles == _SIGN) | (roles == _NUMERAL))
    )
    has_letter = n_look_alikes < ends - starts
    is_suspicious = has_letter & (n_look_alikes + count_per_word(letter_triples) > 0)
    is_suspicious |= is_unlikely & (
        count_per_word(np.flatnonzero(is_doubled & (roles[1:] == _LETTER))) > 0
    )

    gap_starts, gap_ends = characters.runs(roles == _SPACER)
    gap_end_by_start = np.zeros(len(code_points), np.int64)
    gap_end_by_start[gap_starts] = gap_ends
    is_gap = gap_end_by_start[ends[:-1]] == starts[1:]
    is_gap &= ~characters.is_first[ends[:-1]] & ~characters.is_first[starts[1:]]
    is_narrow = starts[1:] == ends[:-1] + 1

    is_letter_gap = _filter_long_chains(
        is_gap & is_narrow & _both_adjacent_words(ends - starts == 1), has_letter
    )
    is_spaced = np.append(is_letter_gap, False) | np.append(False, is_letter_gap)
    is_short = has_letter & (ends - starts == 2)
    is_fragment = is_short & is_unlikely
    is_fragment[1:-1] |= is_short[1:-1] & is_fragment[:-2] & is_fragment[2:]
    is_fragment |= ends - starts == 1
    # Next to evenly spaced letters, a wider gap marks an intended word boundary.
    is_break = (
        ~is_narrow
        & _both_adjacent_words(is_spaced | ~is_unlikely)
        & ~_both_adjacent_words(~is_spaced)
    )
    is_fragment_gap = _filter_long_chains(
        is_gap & _both_adjacent_words(is_fragment) & ~is_break, has_letter & is_unlikely
    )

    is_chained = is_letter_gap | is_fragment_gap
    candidate_gaps = np.flatnonzero(
        is_gap
        & _both_adjacent_words(has_letter & ~is_spaced)
        & ~_both_adjacent_words(~is_unlikely)
    )
    is_chained[candidate_gaps[word_scores.run_on(candidate_gaps)]] = True
    joins_previous = np.append(False, is_chained)
    joins_next = np.append(is_chained, False)
    return (
        starts[(is_suspicious | joins_next) & ~joins_previous],
        ends[(is_suspicious | joins_previous) & ~joins_next],
    )


def _both_adjacent_words(word_mask: np.ndarray) -> np.ndarray:
    """Return, for each gap, whether ``word_mask`` is true for the words on both sides."""
    return word_mask[:-1] & word_mask[1:]


def _filter_long_chains(is_chained: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
    """Keep chained gaps whose chain has enough words, including at least one in ``word_mask``."""
    first, last = (
        np.flatnonzero(np.diff(is_chained, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    prefix_sums = lengths_to_offsets(word_mask)
    is_valid_chain = (last - first + 1 >= _MIN_SPACED_LETTERS) & (
        prefix_sums[last + 1] > prefix_sums[first]
    )
    filtered = is_chained.copy()
    filtered[is_chained] = np.repeat(is_valid_chain, last - first)
    return filtered


def _grams(texts: pa.Array, alphabet: CharacterTable) -> np.ndarray:
    """Encode each symbol and word ending, with its preceding context, as an integer n-gram id."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    symbols = alphabet(CharacterBatch.of(terminated).points)
    ngrams = symbols.astype(np.int32)
    preceding = np.ones_like(symbols)
    for distance in range(1, _NGRAM_ORDER):
        preceding = np.roll(symbols, distance) * (preceding != _BOUNDARY)
        ngrams += preceding.astype(np.int32) * _SYMBOLS**distance
    return ngrams[ngrams != 0]


@cache
def _get_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    if character.isalpha():
        return _FIRST_OTHER_LETTER + ord(character) % (_DIGIT - _FIRST_OTHER_LETTER)
    return _DIGIT if character.isdigit() else _BOUNDARY


def _get_role(character: str) -> int:
    if character in _AMBIGUOUS_PUNCTUATION:
        return _WEAK_SIGN
    if character in LOOK_ALIKES:
        return _NUMERAL if character.isdigit() else _SIGN
    if character.isalpha():
        return _LETTER
    return _SPACER if character in _SPACERS else _PLAIN


@cache
def _get_symbol_table() -> CharacterTable:
    return CharacterTable(_get_symbol)


@cache
def _get_letter_symbol_table() -> CharacterTable:
    return CharacterTable(
        lambda character: _get_symbol(LOOK_ALIKES.get(character, character)[0])
    )


@cache
def _get_role_table() -> CharacterTable:
    return CharacterTable(_get_role)
