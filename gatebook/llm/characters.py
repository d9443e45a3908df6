"""Vectorized helpers for processing text as arrays of code points and words."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gatebook.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

_UNSEEN = 255
# An odd 64-bit multiplier: the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharacterTable:
    """Lazy lookup table from code points to small class IDs. Calls ``classify`` once for each."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._table.take(code_points)
        if classes.max(initial=0) < _UNSEEN:
            return classes
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            self._table[code_point] = self._classify(chr(code_point))
        return self._table.take(code_points)


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated texts as UTF-8 bytes (``data``), a string (``text``) and code ``points``.

    ``places`` holds each code point's byte offset, ``offsets`` holds the index of each text's first
    code point, and ``is_first`` is a mask of those indices. All three include an end sentinel.
    """

    data: np.ndarray
    text: str
    points: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CharacterBatch:
        """Build a batch from ``texts``, which must not contain nulls."""
        data, text_byte_offsets = flatten_bytes(texts)
        text = str(data, "utf-8")
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        offsets = np.searchsorted(char_byte_offsets, text_byte_offsets)
        is_first = np.zeros(len(char_byte_offsets), bool)
        is_first[offsets] = True
        return cls(data, text, code_points, char_byte_offsets, offsets, is_first)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of each true run in ``mask``, split at text boundaries."""
        previous = np.append(False, mask)
        current = np.append(mask, False)
        is_boundary = (previous != current) | self.is_first
        return np.flatnonzero(is_boundary & current), np.flatnonzero(
            is_boundary & previous
        )

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Extract the substrings for sorted, non-overlapping spans."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.points))
        spans_and_gaps = to_binary_array(self.data, self.places[bounds]).view(
            pa.string()
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace, returning a flat word array and per-text offsets."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(split.values).to_numpy() > 0
    return (
        split.values.filter(is_word),
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes.take(encoded.indices.to_numpy())


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine uint64 ``columns`` into one hash per row. The result depends on column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    return hash_columns(
        [hashes[shift : shift + num_windows] for shift in range(window_size)]
    )
