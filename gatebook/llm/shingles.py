"""Build per-document word shingle sets, sorted by frequency for adaptive prefix filtering.

Texts are shuffled once, into blocks of a few megabytes. Each block sends its *distinct* shingles to
hash buckets as four-byte keys and receives their corpus-wide document frequencies. This avoids
skew: a shingle found in a third of all documents costs only one entry per block, and duplicate
texts are distributed by document id.

Key collisions can only overestimate a shingle's frequency. The ordering is still consistent across
documents, which is all that prefix filtering requires.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from gatebook.llm.batches import (
    ROW_BYTES,
    to_binary_array,
    add_package_to_worker_path,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    owners,
    positions_within_runs,
    find_run_starts,
    sanitize_text,
)
from gatebook.llm.characters import hash_strings, hash_windows, split_words

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
MAX_MATCHES = 16
_LEVELS_PER_DOUBLING = 4
_SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, shared array<long>, "
    "prefix int, matches int, commonness double"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``width``) and minimum Jaccard similarity (``percent``)."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the similarity join columns for each row.

    ``shared`` holds the 64-bit hashes of shingles that also occur in other documents, rarest first.
    Any similar set contains at least ``matches`` of its first ``prefix`` entries. ``commonness`` is
    the mean log-scaled frequency of the rarest shingles. Equal sets have the same ``fingerprint``,
    which is null if the document has too many unique shingles to be similar to any other.
    """
    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    n_buckets = math.ceil(n_bytes / BUCKET_BYTES)

    def group_by_block() -> GroupedData:
        block_id = pmod(xxhash64("doc_id", "text"), n_blocks)
        return texts.withColumn("block", block_id).groupBy("block")

    partial_counts = group_by_block().applyInArrow(
        lambda block: _count_block_shingles(block, config.width, n_buckets),
        "block long, bucket long, keys binary, counts binary",
    )
    frequency_levels = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _aggregate_bucket_counts(bucket),
        "block long, bucket long, levels binary",
    )
    cogrouped = group_by_block().cogroup(frequency_levels.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, levels: _sort_block_shingles(block, levels, config),
        _SHINGLE_SETS_SCHEMA,
    )


def choose_required_matches(frequencies: np.ndarray, spare: int) -> int:
    """Choose the prefix overlap required of a candidate (Wang, Li and Feng, 2012).

    ``frequencies`` holds a set's shingle frequencies in ascending order; a similar set may be
    missing up to ``spare`` of those shingles. Requiring ``m`` matches means comparing every
    candidate against a prefix of length ``spare + m``. In exchange, only candidates that contain
    ``m`` prefix shingles need verification, and their number is at most ``1 / m`` of those
    shingles' other occurrences. Returns the ``m`` with the lowest estimated cost.
    """
    occurrences = np.cumsum(frequencies[: spare + MAX_MATCHES] - 1)[spare:]
    matches = np.arange(1, len(occurrences) + 1)
    n_candidates = occurrences[0]
    n_verified = np.minimum(occurrences / matches, n_candidates)
    return int(
        matches[
            np.argmin(n_candidates * (spare + matches) + n_verified * len(frequencies))
        ]
    )


def _hash_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs as two arrays, sorted by hash."""
    words, offsets = split_words(pc.ascii_lower(block["text"].combine_chunks()))
    rows = owners(offsets)
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    positions = np.arange(len(words)) + rows * (width - 1)
    padded = np.zeros(len(words) + len(block) * (width - 1), np.uint64)
    padded[positions] = hash_strings(words)
    is_start = (
        positions_within_runs(rows) <= np.maximum(np.diff(offsets) - width, 0)[rows]
    )
    hashes = hash_windows(padded, width)[positions[is_start]]
    rows = rows[is_start]
    order = np.argsort(hashes, kind="stable")
    distinct_indices = order[find_run_starts(hashes[order], rows[order])]
    return hashes[distinct_indices], rows[distinct_indices]


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count documents per shingle, bucketed by the high 32 hash bits and keyed by the low 32."""
    hashes, _ = _hash_shingles(block, width)
    run_starts = find_run_starts(hashes)
    counts = np.minimum(np.diff(run_starts, append=len(hashes)), 0xFFFF).astype("<u2")
    keys = hashes[run_starts].astype("<u4")
    buckets = (hashes[run_starts] >> 32) * n_buckets >> 32
    bucket_offsets = np.append(find_run_starts(buckets), len(buckets))
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int64),
            "keys": to_binary_array(keys, bucket_offsets * keys.itemsize),
            "counts": to_binary_array(counts, bucket_offsets * counts.itemsize),
        }
    )


def _aggregate_bucket_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum each key's counts across blocks into a log-scaled level, 0 only for a total of 1."""
    keys, offsets = flatten_bytes(partial_counts["keys"].combine_chunks())
    counts, _ = flatten_bytes(partial_counts["counts"].combine_chunks())
    _, codes = np.unique(keys.view("<u4"), return_inverse=True)
    totals = np.bincount(codes, counts.view("<u2"))
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)
    packed_levels = to_binary_array(levels[codes], offsets // np.dtype("<u4").itemsize)
    return partial_counts.select(["block", "bucket"]).append_column(
        "levels", packed_levels
    )


def _sort_block_shingles(
    block: pa.Table, frequency_levels: pa.Table, config: SimilarityConfig
) -> pa.Table:
    hashes, rows = _hash_shingles(block, config.width)
    key_levels = np.frombuffer(
        b"".join(frequency_levels.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )
    levels = np.repeat(key_levels, np.diff(find_run_starts(hashes), append=len(hashes)))

    sizes = np.bincount(rows, minlength=len(block))
    n_unique = np.bincount(rows[levels == 0], minlength=len(block))
    max_missing = sizes * (100 - config.percent) // 100
    can_match = (sizes > 0) & (n_unique <= max_missing)
    order = np.flatnonzero(can_match[rows])
    order = order[np.lexsort((levels[order], rows[order]))]
    hashes = hashes[order]
    levels = levels[order]
    offsets = lengths_to_offsets(sizes * can_match)

    fingerprints = [None] * len(block)
    matches = np.zeros(len(block), np.int32)
    mean_levels = np.zeros(len(block))
    for row in np.flatnonzero(can_match):
        span = slice(offsets[row], offsets[row + 1])
        fingerprints[row] = xxhash.xxh3_128_digest(hashes[span].tobytes())
        matches[row] = choose_required_matches(
            np.exp2(levels[span] / _LEVELS_PER_DOUBLING), max_missing[row]
        )
        mean_levels[row] = levels[span][: max_missing[row] + 1].mean()
    shared_hashes = hashes[levels > 0].view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": to_list_array(
                shared_hashes, lengths_to_offsets((sizes - n_unique) * can_match)
            ),
            "prefix": ((max_missing + matches - n_unique) * can_match).astype(np.int32),
            "matches": matches,
            "commonness": mean_levels,
        }
    )
