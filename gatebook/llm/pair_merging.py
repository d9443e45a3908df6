"""Vectorized byte-pair encoding (BPE) of pre-tokens, with a result cache.

Token ids are *packed* into binary values of little-endian unsigned 32-bit integers, which Spark
transfers and stores much faster than arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gatebook.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from gatebook.llm.characters import hash_columns

ID_TYPE = np.dtype("<u4")
Encoder = Callable[[pa.BinaryArray], pa.BinaryArray]

_ROW_WIDTHS = (16, 48, 256)
_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_SLOTS = 1 << 20
_KEY_BYTES = 24
_MAX_CACHED_IDS = 8
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    np.uint64
)


def pack_ids(
    ids: np.ndarray | Sequence[int], counts: np.ndarray | Sequence[int]
) -> pa.BinaryArray:
    """Split flat ``ids`` into packed binary values, where value ``i`` holds ``counts[i]`` ids."""
    return to_binary_array(
        np.asarray(ids, ID_TYPE), lengths_to_offsets(counts) * ID_TYPE.itemsize
    )


def pack_id_lists(ids: Sequence[Sequence[int]]) -> pa.BinaryArray:
    """Pack each list in ``ids`` into one binary value."""
    return pack_ids(
        [token for tokens in ids for token in tokens], [len(tokens) for tokens in ids]
    )


def dispatch_to_encoders(
    slices: pa.BinaryArray, encoder_indices: np.ndarray, encoders: Sequence[Encoder]
) -> pa.BinaryArray:
    """Encode slice ``i`` with ``encoders[encoder_indices[i]]``, preserving input order."""
    groups = [np.flatnonzero(encoder_indices == idx) for idx in range(len(encoders))]
    encoded = [
        encode(slices.take(rows)) for encode, rows in zip(encoders, groups) if len(rows)
    ]
    inverse_order = np.empty(len(slices), np.int64)
    inverse_order[np.concatenate(groups)] = np.arange(len(slices))
    return pa.concat_arrays(encoded).take(inverse_order) if encoded else slices


class PairMerger:
    """Merges adjacent tokens in each slice, lowest rank first, breaking ties left to right.

    ``merges`` holds (left id, right id, rank, merged id) tuples. ``byte_ids`` maps bytes to token
    ids. ``last_byte_ids`` overrides it for a slice's last byte if the vocabulary marks word ends.
    """

    def __init__(
        self,
        merges: Iterable[tuple[int, int, int, int]],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int] | None = None,
    ):
        left, right, ranks, merged = np.fromiter(merges, np.dtype((np.int64, 4))).T
        self._pairs = pd.Index(_pair(left, right))
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged
        self._byte_ids = np.array(byte_ids, np.int64)
        self._last_byte_ids = np.array(last_byte_ids or byte_ids, np.int64)

    def __call__(self, slices: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each slice. Slices must be non-empty."""
        length_buckets = np.searchsorted(_ROW_WIDTHS, np.diff(flatten_bytes(slices)[1]))
        encoders = [*[self._in_lockstep] * len(_ROW_WIDTHS), self._one_by_one]
        return dispatch_to_encoders(slices, length_buckets, encoders)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(_pair(left, right))]

    def _in_lockstep(self, slices: pa.BinaryArray) -> pa.BinaryArray:
        """Run vectorized merges, storing each slice as a linked list between two sentinels."""
        data, offsets = flatten_bytes(slices)
        lengths = np.diff(offsets)
        width = lengths.max() + 2
        rows = np.arange(len(lengths))
        positions = np.arange(len(data)) + np.repeat(
            rows * width + 1 - offsets[:-1], lengths
        )
        ids = np.full(len(rows) * width, -1, np.int64)
        ids[positions] = self._byte_ids[data]
        ids[rows * width + lengths] = self._last_byte_ids[data[offsets[1:] - 1]]
        ranks = np.full(len(ids), _NO_MERGE_RANK, np.int32)
        ranks[positions] = self._rank(ids[positions], ids[positions + 1])
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos = np.arange(1, len(ids) + 1)

        while len(rows):
            left = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            can_merge = ranks[left] != _NO_MERGE_RANK
            rows, left = rows[can_merge], left[can_merge]
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            merged = self._merged[ranks[left]]
            ids[left], ids[right], ranks[right] = merged, -1, _NO_MERGE_RANK
            next_pos[left], prev_pos[after] = after, left
            ranks[before] = self._rank(ids[before], merged)
            ranks[left] = self._rank(merged, ids[after])
        return pack_ids(ids[ids >= 0], (ids >= 0).reshape(-1, width).sum(axis=1))

    def _one_by_one(self, slices: pa.BinaryArray) -> pa.BinaryArray:
        return pack_id_lists([self._with_heap(part) for part in slices.to_pylist()])

    def _with_heap(self, part: bytes) -> list[int]:
        """Encode one slice using a heap of candidate pairs to avoid quadratic time on long input."""
        data = np.frombuffer(part, np.uint8)
        ids = [
            -1,
            *self._byte_ids[data[:-1]].tolist(),
            int(self._last_byte_ids[data[-1]]),
            -1,
        ]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int:
            return self._rank_by_pair.get(
                _pair(ids[pos], ids[next_pos[pos]]), _NO_MERGE_RANK
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(ids) - 1))
        while heap[0][0] != _NO_MERGE_RANK:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_pos[left]
                ids[left], ids[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    heapq.heappush(heap, (get_rank(pos), pos))
        return [token for token in ids if token >= 0]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


class SliceCache:
    """Fixed-size, direct-mapped cache of ``encode`` results for short slices.

    Each slice hashes to one slot and evicts any existing entry. Slots store the slice's bytes
    rather than just its hash, so collisions cannot cause false hits.
    """

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_CACHE_SLOTS, _MAX_CACHED_IDS), ID_TYPE)
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def ids(self, slices: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode ``slices`` and concatenate their packed ids between consecutive ``offsets``."""
        dict_array = slices.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self.lookup(dict_array.dictionary).take(dict_array.indices)
        )
        return to_binary_array(data, byte_offsets[offsets])

    def lookup(self, distinct_slices: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed ids of each distinct slice, encoding and caching any misses."""
        keys, slots, fits_key = _cache_keys(distinct_slices)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)

        def read_cached(_: pa.BinaryArray) -> pa.BinaryArray:
            counts = self._counts[slots[is_hit]]
            ids = self._ids.take(slots[is_hit], axis=0)
            return pack_ids(ids[np.arange(_MAX_CACHED_IDS) < counts[:, None]], counts)

        def encode_and_cache(misses: pa.BinaryArray) -> pa.BinaryArray:
            encoded = self._encode(misses)
            self._store(keys[~is_hit], slots[~is_hit], fits_key[~is_hit], encoded)
            return encoded

        # Read the hits first, since caching the misses may evict them.
        return dispatch_to_encoders(
            distinct_slices, ~is_hit, [read_cached, encode_and_cache]
        )

    def _store(
        self,
        keys: np.ndarray,
        slots: np.ndarray,
        fits_key: np.ndarray,
        encoded: pa.BinaryArray,
    ) -> None:
        data, offsets = flatten_bytes(encoded)
        starts = offsets[:-1] // ID_TYPE.itemsize
        counts = np.diff(offsets) // ID_TYPE.itemsize
        rows = np.flatnonzero(fits_key & (counts <= _MAX_CACHED_IDS))
        unique_slots, first_indices = np.unique(slots[rows], return_index=True)
        rows = rows[first_indices]
        self._keys[unique_slots], self._counts[unique_slots] = keys[rows], counts[rows]
        self._ids[unique_slots] = _windows_at(
            data.view(ID_TYPE), starts[rows], _MAX_CACHED_IDS
        )


def _pair(left, right):
    return left << 32 | right


def _windows_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _cache_keys(slices: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slice's key (byte prefix and length), its slot, and whether it fits the key."""
    data, offsets = flatten_bytes(slices)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = _windows_at(data, offsets[:-1], _KEY_BYTES).view(np.uint64)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths + 1
    slots = (hash_columns(keys.T) % _CACHE_SLOTS).view(np.int64)
    return keys, slots, lengths < _KEY_BYTES
