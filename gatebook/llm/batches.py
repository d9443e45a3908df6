"""Helpers for applying vectorized functions to DataFrames in size-limited Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so chunks of empty rows are also bounded.
ROW_BYTES = 64
_TEXT_COLUMN = "_text"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This works in local mode and on shared filesystems. Other clusters need ``--py-files``.
    """
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after adding this package to the workers' path."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    fields_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus the ``fields_ddl`` columns ``func`` computes from ``text``.

    A computed column replaces any ``keep`` column with the same name.
    """
    computed_schema = StructType.fromDDL(fields_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    schema = StructType([*df.select(*passthrough_cols).schema, *computed_schema])

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, _TEXT_COLUMN):
            yield pa.record_batch(
                [*chunk.columns[:-1], *func(chunk[_TEXT_COLUMN])], schema.names
            )

    return map_batches(
        df.select(*passthrough_cols, sanitize_text().alias(_TEXT_COLUMN)),
        process_batches,
        schema,
    )


def split_batches_by_size(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches so that ``column`` exceeds ``CHUNK_BYTES`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        chunk_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        for start, end in pairwise([*chunk_starts, len(sizes)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by the integer column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = find_run_starts(batch[key].to_numpy())
        if len(starts) > 1:
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending = []
        if len(starts):
            pending.append(batch.slice(starts[-1]))
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal ``keys``."""
    starts = find_run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment defined by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the string or binary ``values``, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list of ``values`` per segment defined by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
