"""Store a corpus as one compressed stream of token ids, in ascending ``doc_id`` order.

A store is a directory of two Parquet tables, so Spark can commit and read it on any file system:

- ``frequencies``: the token frequency table used to entropy-code all blocks;
- ``blocks``: one row per block of whole documents, with its ``start`` and ``end`` stream offsets,
  its documents' ``doc_ids`` and ``lengths``, and its ``payload`` (see :mod:`gatebook.llm.rans`).

Blocks are independent, so any number of tasks can write and read them in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from gatebook.distributed.workspace import new_step_folder, temporary_steps
from gatebook.llm.batches import (
    Batches,
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
)
from gatebook.llm.pair_merging import ID_TYPE
from gatebook.llm.rans import FrequencyTable, decode_block, encode_block
from gatebook.llm.token_ids import encode_texts

TOKENS_PER_BLOCK = 1 << 20
_DOCUMENT_LIST_SCHEMA = "doc_ids array<long>, lengths array<long>"
_UNCOMPRESSED_BLOCK_SCHEMA = (
    f"shard long, start long, end long, {_DOCUMENT_LIST_SCHEMA}, ids binary"
)
_BLOCK_SCHEMA = f"start long, end long, {_DOCUMENT_LIST_SCHEMA}, payload binary"
_FREQUENCY_SCHEMA = "id long, frequency long"
# Keep row groups small: rows are megabytes each, and readers hold a whole row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token store in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        block_ids: int = TOKENS_PER_BLOCK,
    ) -> None:
        """Tokenize each ``text``, append ``end_id``, and write the ids. The store must not exist.

        Null or empty text is stored as just ``end_id``, and a long text extends its block instead
        of being split. Every row is stored: null ids sort first, and ties are broken by text hash.
        Empty input produces an empty store. Other columns are ignored.
        """
        with temporary_steps(self.spark):
            self._compress(self._plain_blocks(docs, tokenizer_path, end_id, block_ids))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and packed ``ids``.

        A checksum mismatch in any block fails the job.
        """
        frequency_table = self._frequency_table()

        def decode_documents(batches: Batches) -> Batches:
            for block in _iter_single_row_batches(batches):
                ids = decode_block(block["payload"][0].as_py(), frequency_table.value)
                lengths = block["lengths"].flatten().to_numpy()
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_ids"].flatten(),
                        "start": block["start"][0].as_py() + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize),
                    }
                )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(self.blocks(), decode_documents, schema)

    def between(self, start: int, end: int) -> DataFrame:
        """Read a token range as one row of ``start`` and packed ``ids`` per overlapping block.

        Other blocks are skipped in the scan, and decoding begins at the nearest checkpoint.
        """
        frequency_table = self._frequency_table()

        def decode_range(batches: Batches) -> Batches:
            for block in _iter_single_row_batches(batches):
                offset = block["start"][0].as_py()
                payload = block["payload"][0].as_py()
                read_start = max(start, offset)
                ids = decode_block(
                    payload, frequency_table.value, read_start - offset, end - offset
                )
                yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

        overlapping = self.blocks().filter((col("start") < end) & (col("end") > start))
        return map_batches(
            overlapping.select("start", "payload"),
            decode_range,
            "start long, ids binary",
        )

    def blocks(self) -> DataFrame:
        """Read the compressed blocks without decoding them."""
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/blocks")

    def _compress(self, raw_blocks: DataFrame) -> None:
        frequencies = FrequencyTable.from_counts(
            _count_ids(raw_blocks)
        ).frequencies.astype(np.int64)
        entries = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        )
        self.spark.createDataFrame(entries).coalesce(1).write.parquet(
            f"{self.path}/frequencies"
        )
        frequency_table = self._frequency_table()

        def compress_blocks(batches: Batches) -> Batches:
            for block in _iter_single_row_batches(batches):
                payload = encode_block(_unpack_block_ids(block), frequency_table.value)
                yield block.drop_columns("ids").append_column(
                    "payload", pa.array([payload])
                )

        blocks = map_batches(
            _with_global_offsets(raw_blocks), compress_blocks, _BLOCK_SCHEMA
        )
        blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{self.path}/blocks", compression="none"
        )

    def _frequency_table(self) -> Broadcast[FrequencyTable]:
        entries = self.spark.read.schema(_FREQUENCY_SCHEMA).parquet(
            f"{self.path}/frequencies"
        )
        return self.spark.sparkContext.broadcast(
            FrequencyTable(_to_dense_array(entries))
        )

    def _plain_blocks(
        self, docs: DataFrame, tokenizer_path: str, end_id: int, block_ids: int
    ) -> DataFrame:
        """Build uncompressed blocks with offsets relative to their ``shard`` (range partition)."""

        def build_blocks(batches: Batches) -> Batches:
            encoded = (
                chunk.set_column(
                    1, "ids", encode_texts(chunk["text"], tokenizer_path, end_id)
                )
                for chunk in split_batches_by_size(batches, "text")
            )
            start = 0
            for documents in _rebatch_by_block_size(
                encoded, block_ids * ID_TYPE.itemsize
            ):
                packed, byte_offsets = flatten_bytes(documents["ids"])
                ids = packed.view(ID_TYPE)
                list_offsets = np.array([0, len(documents)])
                byte_width = np.min_scalar_type(ids.max()).itemsize
                yield pa.record_batch(
                    {
                        "shard": [TaskContext.get().partitionId()],
                        "start": [start],
                        "end": [start + len(ids)],
                        "doc_ids": to_list_array(documents["doc_id"], list_offsets),
                        "lengths": to_list_array(
                            np.diff(byte_offsets) // ID_TYPE.itemsize, list_offsets
                        ),
                        "ids": [ids.astype(f"<u{byte_width}").tobytes()],
                    }
                )
                start += len(ids)

        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        texts = texts.withColumn("tie", xxhash64("text"))
        sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        staging_path = new_step_folder(self.spark)
        raw_blocks = map_batches(
            sorted_texts.drop("tie"), build_blocks, _UNCOMPRESSED_BLOCK_SCHEMA
        )
        raw_blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            staging_path, compression="zstd"
        )
        return self.spark.read.schema(_UNCOMPRESSED_BLOCK_SCHEMA).parquet(staging_path)


def _rebatch_by_block_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Batches:
    """Rebatch whole documents, emitting a batch once its ``ids`` total at least ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            offsets = flatten_bytes(batch["ids"])[1]
            n_rows = min(np.searchsorted(offsets, remaining_bytes), len(batch))
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def _iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_block_ids(block: pa.RecordBatch) -> np.ndarray:
    """Unpack an uncompressed block's ids, stored in the narrowest dtype that fits its maximum."""
    data = flatten_bytes(block["ids"])[0]
    return data.view(
        f"<u{len(data) // (block['end'][0].as_py() - block['start'][0].as_py())}"
    )


def _count_ids(raw_blocks: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id across all blocks."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for block in _iter_single_row_batches(batches):
            counts = np.bincount(_unpack_block_ids(block), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_batches(
        raw_blocks.select("start", "end", "ids"), count_partition, "id long, n long"
    )
    return _to_dense_array(partial_counts.groupBy("id").agg(F.sum("n")))


def _to_dense_array(entries: DataFrame) -> np.ndarray:
    """Collect (id, value) rows, at most one per vocabulary entry, into an array indexed by id."""
    ids, values = (column.to_numpy() for column in entries.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _with_global_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Convert shard-relative block offsets to stream offsets. There is one shard per task."""
    sizes = (
        raw_blocks.groupBy("shard")
        .agg(F.max("end").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = {
        "shard": sizes["shard"].to_numpy(),
        "origin": lengths_to_offsets(sizes["size"])[:-1],
    }
    joined = raw_blocks.join(
        broadcast(raw_blocks.sparkSession.createDataFrame(pa.table(shard_offsets))),
        "shard",
    )
    global_offsets = {name: col(name) + col("origin") for name in ("start", "end")}
    return joined.withColumns(global_offsets).drop("shard", "origin")
