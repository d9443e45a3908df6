"""Byte-level BPE using a rank file: encoding, decoding and selecting tokens by byte range.

No operation requires a shuffle. Each input row produces one output row regardless of its other
columns, so duplicate rows and null IDs are preserved. Null text is treated as empty and yields no
token IDs. Text is never truncated, and special token strings are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get
from pyspark.sql.types import BinaryType, StructField, StructType

from gatebook.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from gatebook.llm.characters import CharacterTable
from gatebook.llm.pair_merging import (
    ID_TYPE,
    PairMerger,
    SliceCache,
    dispatch_to_encoders,
    pack_ids,
)
from gatebook.llm.pretokens import CharClass, pretokenize

_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"
_CHAR_CLASS_BY_CATEGORY = {
    "L": CharClass.LETTER,
    "N": CharClass.NUMBER,
    "Z": CharClass.BLANK,
}
# Control characters that Unicode classifies as whitespace.
_WHITESPACE_CONTROLS = "\t\n\v\f\r\x85"


def encode(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns, token ``ids`` and start byte ``offsets``."""
    return map_texts(
        docs, lambda texts: _encode(texts, ranks_path), _ENCODED_SCHEMA, keep
    )


def round_trip(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = _encode(texts, ranks_path)
        return [ids, offsets, _decode(ids, ranks_path)]

    return map_texts(
        docs, encode_and_decode, f"{_ENCODED_SCHEMA}, decoded binary", keep
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    A null array, a null ID or an out-of-vocabulary ID decodes to empty bytes.
    """
    encoded_df = encoded_df.drop("decoded").withColumn(
        "ids", col("ids").cast("array<int>")
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column("decoded", _decode(batch["ids"], ranks_path))

    schema = StructType([*encoded_df.schema, StructField("decoded", BinaryType())])
    return map_batches(encoded_df, decode_batches, schema)


def ids_in_byte_range(start: Column, end: Column) -> Column:
    """Select the IDs of tokens starting in the byte range ``[start, end)``, for partial decoding."""

    def starts_in_range(_: Column, index: Column) -> Column:
        offset = get("offsets", index)
        return (offset >= start) & (offset < end)

    return F.filter("ids", starts_in_range)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64 token and its rank, which is also its ID."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _encode(texts: pa.Array, path: str) -> tuple[pa.ListArray, pa.ListArray]:
    pretokens = pretokenize(texts, _classes())
    data, row_offsets = flatten_bytes(
        _load_bpe_encoder(path).ids(pretokens.slices, pretokens.offsets)
    )
    ids = data.view(ID_TYPE)
    row_offsets = row_offsets // ID_TYPE.itemsize
    byte_offsets = lengths_to_offsets(
        pc.binary_length(_load_vocabulary(path)).to_numpy().take(ids)
    )
    offsets = byte_offsets[:-1] - np.repeat(
        byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
    )
    return to_list_array(ids.astype(np.int32), row_offsets), to_list_array(
        offsets.astype(np.int32), row_offsets
    )


def _decode(ids: pa.ListArray, path: str) -> pa.BinaryArray:
    vocabulary = _load_vocabulary(path)
    unknown_id = len(vocabulary) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
    data, byte_offsets = flatten_bytes(
        vocabulary.take(np.minimum(flat_ids, unknown_id))
    )
    return to_binary_array(
        data,
        byte_offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )


@lru_cache(maxsize=1)
def _load_bpe_encoder(path: str) -> SliceCache:
    """Build an encoder that merges any pair forming a known token and keeps known pre-tokens whole."""
    ranks = read_ranks(path)
    vocabulary = _load_vocabulary(path)
    merger = PairMerger(
        (
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ),
        [ranks[bytes([byte])] for byte in range(256)],
    )

    def encode_pretokens(pretokens: pa.BinaryArray) -> pa.BinaryArray:
        ids = pc.index_in(pretokens, vocabulary).fill_null(-1).to_numpy()
        matched_ids = pack_ids(
            ids[ids >= 0], np.ones(np.count_nonzero(ids >= 0), np.int64)
        )
        return dispatch_to_encoders(
            pretokens, ids >= 0, [merger, lambda _: matched_ids]
        )

    return SliceCache(encode_pretokens)


@lru_cache(maxsize=1)
def _load_vocabulary(path: str) -> pa.BinaryArray:
    """Load token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.binary()
    )


@cache
def _classes() -> CharacterTable:
    return CharacterTable(_kind_of)


def _kind_of(character: str) -> CharClass:
    if character in _WHITESPACE_CONTROLS:
        return CharClass.BLANK
    category = unicodedata.category(character)
    if category == "Cn":
        category = next(
            (c for c in "LN" if _build_category_matcher(c).encode_ordinary(character)),
            category,
        )
    return _CHAR_CLASS_BY_CATEGORY.get(category[0], CharClass.OTHER)


@cache
def _build_category_matcher(category: str) -> tiktoken.Encoding:
    """Build a matcher using tiktoken's Unicode tables, which cover newer characters than Python's."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = rf"\p{{{category}}}"
    return tiktoken.Encoding(
        category, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
