"""Exact token counts for a byte-level BPE tokenizer, with a fast path that skips most merges.

A vocabulary entry does not always encode to itself: the merge order may produce several tokens
instead. Each entry is therefore encoded in isolation first, once per tokenizer. Pre-tokens verified
to encode to a single token are counted directly, and only the rest go through BPE merging.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from gatebook.llm.batches import map_texts, sum_segments
from gatebook.llm.characters import CharacterTable
from gatebook.llm.pair_merging import ID_TYPE, SliceCache
from gatebook.llm.pretokens import CharClass, pretokenize
from gatebook.llm.token_ids import BYTE_TO_UNICODE, load_tokenizer, build_pair_merger

_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep`` columns plus ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` per ``text``.

    ``n_whole_tokens`` counts the tokens that took the fast path. Each added token counts as one,
    as in ``tokenizers``. All counts are 0 for null or empty text, and long texts are not truncated.
    There is no shuffle: duplicate rows are preserved, and ``keep`` columns may contain nulls.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(
        prove_whole_tokens(tokenizer_path)
    )

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
        return [
            n_bytes,
            *_get_token_counter(tokenizer_path).count(texts, broadcast_tokens.value),
        ]

    return map_texts(
        docs, compute_counts, "n_bytes long, n_tokens long, n_whole_tokens long", keep
    )


@lru_cache(maxsize=4)
def prove_whole_tokens(tokenizer_path: str) -> pa.BinaryArray:
    """Return the vocabulary entries, as bytes, that BPE encodes to exactly one token."""
    tokenizer = _load_byte_level_tokenizer(tokenizer_path)
    tokenize = tokenizer.model.tokenize
    vocabulary = sorted(tokenizer.get_vocab(with_added_tokens=False))
    whole_tokens = [token for token in vocabulary if len(tokenize(token)) == 1]
    return pa.array(
        [
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token in whole_tokens
        ],
        pa.binary(),
    )


class _TokenCounter:
    def __init__(self, tokenizer: Tokenizer):
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._classes = CharacterTable(self._kind_of)
        self._merged = SliceCache(build_pair_merger(tokenizer))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def count(
        self, texts: pa.Array, whole_tokens: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and its number of pre-tokens found in ``whole_tokens``."""
        parts, part_offsets = self._between_added_tokens(texts)
        pretokens = pretokenize(parts, self._classes)
        dict_encoded = pretokens.slices.dictionary_encode()
        is_whole = pc.is_in(dict_encoded.dictionary, whole_tokens).to_numpy(
            zero_copy_only=False
        )

        counts = np.ones(len(is_whole), np.int64)
        merged_ids = self._merged.lookup(dict_encoded.dictionary.filter(~is_whole))
        counts[~is_whole] = pc.binary_length(merged_ids).to_numpy() // ID_TYPE.itemsize

        codes = dict_encoded.indices.to_numpy()
        offsets = pretokens.offsets[part_offsets]
        n_added = np.diff(part_offsets) - 1
        return sum_segments(counts[codes], offsets) + n_added, sum_segments(
            is_whole[codes], offsets
        )

    def _between_added_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._added:
            return texts, np.arange(len(texts) + 1)
        parts = pc.split_pattern_regex(texts, self._added)
        return parts.values, parts.offsets.to_numpy()

    def _kind_of(self, char: str) -> CharClass:
        """Classify a character by probing the pre-tokenizer, to match its Unicode tables."""
        for char_class, probe in (
            (CharClass.LETTER, "a"),
            (CharClass.NUMBER, "1"),
            (CharClass.OTHER, "!"),
        ):
            if len(self._pre_tokenizer.pre_tokenize_str(probe + char)) == 1:
                return char_class
        return CharClass.BLANK


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    tokenizer = load_tokenizer(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(tokenizer.model, models.BPE)
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


@lru_cache(maxsize=1)
def _get_token_counter(path: str) -> _TokenCounter:
    return _TokenCounter(_load_byte_level_tokenizer(path))
