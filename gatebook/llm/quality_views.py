"""Content and metadata feature views of a document, used for co-training.

Each view is a float16 feature vector stored as a binary value. Most features are between 0 and 1.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatebook.llm.batches import (
    to_binary_array,
    flatten_bytes,
    owners,
    positions_within_runs,
    find_run_starts,
)
from gatebook.llm.characters import (
    CharacterBatch,
    CharacterTable,
    hash_strings,
    hash_windows,
    split_words,
)

VIEW_TYPE = np.dtype("<f2")

# Character classes in addition to lowercase, uppercase, digits and the catch-all class.
_PUNCTUATION_AND_SPACE_CLASSES = (" \t", "\r\n", ".,;:", "!?", "'\"()[]-", "#$%&*<>|")
_N_CLASSES = len(_PUNCTUATION_AND_SPACE_CLASSES) + 4
_WORD_BUCKETS = 128
_REPEAT_NGRAM_SIZES = (1, 2, 3, 5)
_SOURCE_BUCKETS = 64
_LANGUAGE_BUCKETS = 16
_SIZE_CLASSES = 20
# Smoothing terms added to text lengths so that short texts do not produce extreme ratios.
_EXTRA_WORDS, _EXTRA_CHARS = 4, 20

VIEW_DIMS = {
    "content": _N_CLASSES**2 + _WORD_BUCKETS + len(_REPEAT_NGRAM_SIZES) + 1,
    "metadata": _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + _SIZE_CLASSES + 5,
}


def extract_content_view(texts: pa.Array) -> np.ndarray:
    """Extract character-class bigram, hashed bag-of-words and repetition features per text."""
    chars = CharacterBatch.of(texts)
    classes = _classes()(chars.points)
    prev_classes = np.where(
        chars.is_first[:-1], _classify_character("\n"), np.roll(classes, 1)
    )
    bigram_counts = _histograms(
        prev_classes * _N_CLASSES + classes, chars.offsets, _N_CLASSES**2
    )
    bigram_freqs = bigram_counts / (np.diff(chars.offsets) + _EXTRA_CHARS)[:, None]

    words, offsets = split_words(texts)
    hashes = hash_strings(words)
    row_ids = owners(offsets)
    bag_of_words = _histograms(
        (hashes % _WORD_BUCKETS).astype(np.int64), offsets, _WORD_BUCKETS
    )
    adjacent_repeats = row_ids[1:][
        (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    repeats = [
        adjacent_repeats,
        *(_find_repeated_ngram_rows(hashes, row_ids, n) for n in _REPEAT_NGRAM_SIZES),
    ]
    repeat_counts = np.column_stack(
        [np.bincount(rows, minlength=len(texts)) for rows in repeats]
    )
    n_words = (np.diff(offsets) + _EXTRA_WORDS)[:, None]
    features = [
        np.sqrt(bigram_freqs),
        np.sqrt(bag_of_words / n_words) / 2,
        repeat_counts / n_words,
    ]
    return np.hstack(features).astype(VIEW_TYPE)


def extract_metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Extract features per row from ``source``, ``lang``, ``n_chars`` and line and word stats."""
    n_chars = np.maximum(batch["n_chars"].to_numpy(), 0) + 1.0
    n_lines, n_words = (
        pc.count_substring(batch["text"], sep).to_numpy() + 1.0 for sep in "\n "
    )
    word_length = np.clip(
        np.log((n_chars + _EXTRA_CHARS) / (n_words + _EXTRA_WORDS) / 6), -1, 1
    )
    features = [
        np.eye(_SOURCE_BUCKETS)[hash_strings(batch["source"]) % _SOURCE_BUCKETS] / 2,
        np.eye(_LANGUAGE_BUCKETS)[hash_strings(batch["lang"]) % _LANGUAGE_BUCKETS] / 10,
        np.eye(_SIZE_CLASSES)[
            np.minimum(np.log2(n_chars).astype(int), _SIZE_CLASSES - 1)
        ]
        / 10,
        np.log(n_lines) / 10,
        np.log(n_chars / n_lines) / 10,
        n_lines == 1,
        word_length,
        np.abs(word_length),
    ]
    return np.column_stack(features).astype(VIEW_TYPE)


def pack_view(view: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of ``view`` to a binary value."""
    return to_binary_array(
        view.ravel(), np.arange(len(view) + 1) * view.shape[1] * view.itemsize
    )


def unpack_view(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Deserialize the view in column ``name`` into a feature matrix."""
    values = pa.chunked_array(batch[name]).combine_chunks()
    return (
        flatten_bytes(values)[0]
        .view(VIEW_TYPE)
        .reshape(-1, VIEW_DIMS[name])
        .astype(np.float64)
    )


def _histograms(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    flat_bins = owners(offsets) * n_bins + values
    return np.bincount(flat_bins, minlength=(len(offsets) - 1) * n_bins).reshape(
        -1, n_bins
    )


def _find_repeated_ngram_rows(
    hashes: np.ndarray, row_ids: np.ndarray, n: int
) -> np.ndarray:
    """Return the row index of each word n-gram that already occurred in the same text."""
    is_full_ngram = positions_within_runs(row_ids)[n - 1 :] >= n - 1
    keys = row_ids[n - 1 :] << 40 | (hash_windows(hashes, n) >> 24).view(np.int64)
    keys = np.sort(keys[is_full_ngram])
    return np.delete(keys, find_run_starts(keys)) >> 40


def _classify_character(character: str) -> int:
    class_matches = [
        *(character in class_chars for class_chars in _PUNCTUATION_AND_SPACE_CLASSES),
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        True,
    ]
    return class_matches.index(True)


@cache
def _classes() -> CharacterTable:
    return CharacterTable(_classify_character)
