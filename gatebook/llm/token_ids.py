"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of repeated words."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatebook.llm.batches import to_binary_array, flatten_bytes
from gatebook.llm.pair_merging import (
    PairMerger,
    SliceCache,
    dispatch_to_encoders,
    pack_id_lists,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = sorted({*range(256)} - _PRINTABLE_BYTES)
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b"!#$%&*,.:;?" for byte in range(256)])
_PROBE_TEXT = (
    "It's one, two.\nThree!! \n\n  four: 12 345 Élan ß x;\ty? end.\na#b$c%d&e*f. "
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load the tokenizer at ``path`` with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_pair_merger(tokenizer: Tokenizer) -> PairMerger | None:
    """Build a merger from the tokenizer's merge rules, or return None if not byte-level BPE."""
    model = json.loads(tokenizer.to_str())["model"]
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    if model["type"] != "BPE" or not all(
        c in vocab and c + suffix in vocab for c in BYTE_TO_UNICODE
    ):
        return None
    return PairMerger(
        (
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        ),
        [vocab[char] for char in BYTE_TO_UNICODE],
        [vocab[char + suffix] for char in BYTE_TO_UNICODE],
    )


def encode_texts(texts: pa.Array, tokenizer_path: str, end_id: int) -> pa.BinaryArray:
    """Encode each text as packed token ids and append ``end_id``."""
    ids = _get_word_encoder(tokenizer_path).encode(texts)
    return pc.binary_join_element_wise(ids, pack_id_lists([[end_id]])[0], b"")


class _WordEncoder:
    """Splits texts at guaranteed pre-token boundaries and encodes only uncached words.

    A word of plain letters is a single pre-token, so BPE merges are applied directly. All other
    words go through ``tokenizers``. If this disagrees with the library's ids on a probe text, the
    encoder falls back to passing full texts to the library.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merger = build_pair_merger(tokenizer)
        self._cache = SliceCache(self._encode_words)
        lower_ids, upper_ids, spaced_ids = self._by_library(
            pa.array(["a", "A", " a"])
        ).to_pylist()
        self._folds_case = upper_ids == lower_ids
        self._drops_space = spaced_ids == lower_ids

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" a ".join([_PROBE_TEXT, *added_tokens, ""])])
        matches_library = self._merger and self._by_word(probe).equals(
            self._by_library(probe)
        )
        self.encode = self._by_word if matches_library else self._by_library

    def _by_library(self, texts: pa.Array) -> pa.BinaryArray:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pack_id_lists([encoding.ids for encoding in encodings])

    def _by_word(self, texts: pa.Array) -> pa.BinaryArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_boundaries(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.ids(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        encoder_indices = is_plain.to_numpy(zero_copy_only=False)
        return dispatch_to_encoders(
            words, encoder_indices, [self._by_library, self._merge_plain]
        )

    def _merge_plain(self, words: pa.BinaryArray) -> pa.BinaryArray:
        words = words.view(pa.string())
        words = pc.utf8_lower(words) if self._folds_case else words
        words = pc.ascii_ltrim(words, " ") if self._drops_space else words
        return self._merger(words.view(pa.binary()))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 offsets of whitespace after known non-whitespace, or punctuation after letters."""
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # Every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    is_ambiguous = (data[spaces - 2] == 0xC2) | (data[spaces - 3] - np.uint8(0xE1) <= 2)
    spaces_after_text = spaces[(data[spaces - 1] > ord(" ")) & ~is_ambiguous]
    punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    return np.concatenate(
        [spaces_after_text, punctuation[_IS_LETTER[data[punctuation - 1]]]]
    )


@lru_cache(maxsize=1)
def _get_word_encoder(path: str) -> _WordEncoder:
    return _WordEncoder(load_tokenizer(path))
