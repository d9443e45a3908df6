"""Static range asymmetric numeral system (rANS) codec for blocks of token ids (Duda, 2013).

Ids are assigned round-robin to interleaved lanes (Giesen, 2014). Each lane has a 64-bit state, all
share one stream of 32-bit words, and one vectorized step advances all lanes by a *row* of ids.

A block is laid out as follows, all little-endian::

    header       magic "GBR1", number of ids (8 bytes), lanes (4), rows per segment (4)
    checkpoints  per segment: offset of its first word (8), CRC-32 of its ids (4), lane states
    words
    trailer      CRC-32 of all preceding bytes (4)

Decoding can start at any checkpoint, so segments can be read independently or in parallel.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from gatebook.llm.batches import lengths_to_offsets
from gatebook.llm.pair_merging import ID_TYPE

PRECISION_BITS = 20
MAX_LANES = 1024
SEGMENT_ROWS = 256

_MAGIC = b"GBR1"
_HEADER = struct.Struct("<4sQII")
_TRAILER = struct.Struct("<I")
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS
_SLOTS = 1 << PRECISION_BITS


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or is decoded with the wrong frequency table."""


class FrequencyTable:
    """Quantized token frequencies: how many of the ``2 ** PRECISION_BITS`` slots map to each id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate slots in proportion to ``counts``, with at least one for every observed id."""
        observed = counts > 0
        if observed.sum() > _SLOTS // 2:
            raise ValueError(f"a table holds at most {_SLOTS // 2} distinct ids")
        probs = counts / max(counts.sum(), 1)
        frequencies = observed + np.floor(probs * (_SLOTS - observed.sum())).astype(
            np.int64
        )
        if observed.any():
            frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ``ids`` as a block. Every id must have a nonzero frequency in ``table``."""
    n_lanes = min(max(len(ids) // SEGMENT_ROWS, 1), MAX_LANES)
    segment_size = n_lanes * SEGMENT_ROWS
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _MIN_STATE, np.uint64)
    words = []
    # rANS is last-in, first-out, so encode in reverse order.
    for index in reversed(range(len(checkpoints))):
        segment = ids[index * segment_size : (index + 1) * segment_size].astype(ID_TYPE)
        words.insert(0, _encode_segment(segment, states, table))
        checkpoints[index] = (0, zlib.crc32(segment), states)
    checkpoints["word"] = lengths_to_offsets([len(part) for part in words])[:-1]
    header = _HEADER.pack(_MAGIC, len(ids), n_lanes, SEGMENT_ROWS)
    body = b"".join(
        [header, checkpoints.tobytes(), *(part.tobytes() for part in words)]
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids of ``block`` in ``[start, end)``, decoding only the overlapping segments."""
    body = memoryview(block)[: -_TRAILER.size]
    if (
        not block.startswith(_MAGIC)
        or _TRAILER.pack(zlib.crc32(body)) != block[len(body) :]
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_ids, n_lanes, segment_rows = _HEADER.unpack_from(body)
    segment_size = n_lanes * segment_rows
    end = n_ids if end is None else min(end, n_ids)
    n_segments = -(-n_ids // segment_size)
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), n_segments, _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

    first_segment = start // segment_size
    parts = [np.empty(0, ID_TYPE)]
    for index in range(first_segment, -(-end // segment_size)):
        word_offset, checksum, states = checkpoints[index]
        size = min(segment_size, n_ids - index * segment_size)
        parts.append(_decode_segment(size, states.copy(), words[word_offset:], table))
        if zlib.crc32(parts[-1]) != checksum:
            raise CorruptBlockError(
                f"the ids of segment {index} do not match their checksum"
            )
    return np.concatenate(parts)[
        start - first_segment * segment_size : end - first_segment * segment_size
    ]


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ``ids`` into ``states`` in place and return the emitted words in decoding order."""
    frequencies = table.frequencies.take(ids)
    first_slots = table.first_slots.take(ids)
    if not frequencies.all():
        raise ValueError("an id has no slot in the frequency table")
    words = []
    for row_start in reversed(range(0, len(ids), len(states))):
        row = slice(row_start, row_start + len(states))
        frequency = frequencies[row]
        state = states[: len(frequency)]
        (renorm_lanes,) = (state >> (64 - PRECISION_BITS) >= frequency).nonzero()
        words.append(state[renorm_lanes])
        state[renorm_lanes] = words[-1] >> _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION_BITS) + remainder + first_slots[row]
    return np.concatenate(words[::-1]).astype("<u4")


def _decode_segment(
    n_ids: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    ids, offset = np.empty(n_ids, ID_TYPE), 0
    for row_start in range(0, n_ids, len(states)):
        states = states[: n_ids - row_start]
        slots = states & (_SLOTS - 1)
        row = ids[row_start : row_start + len(states)] = table.owners.take(
            slots.view(np.int64)
        )
        states = table.frequencies.take(row) * (states >> PRECISION_BITS) + slots
        states -= table.first_slots.take(row)
        (renorm_lanes,) = (states < _MIN_STATE).nonzero()
        if offset + len(renorm_lanes) > len(words):
            raise CorruptBlockError("the block ends before its ids do")
        states[renorm_lanes] = (
            states[renorm_lanes] << _WORD_BITS
            | words[offset : offset + len(renorm_lanes)]
        )
        offset += len(renorm_lanes)
    return ids
