"""Pack tokenized documents into training sequences with minimal padding.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths,
the planner turns it into packing patterns, and each piece is assigned a slot based on its rank
among pieces of the same length.

Input rows are not deduplicated, and a null ``doc_id`` is preserved. Pieces of equal length are
assigned slots in ``doc_id`` order. Empty input produces no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gatebook.distributed.running import (
    WindowFrame,
    running_sum,
    with_running_aggregates,
)
from gatebook.distributed.workspace import checkpoint_to_parquet
from gatebook.llm.batches import (
    Batches,
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    positions_within_runs,
    sanitize_text,
)
from gatebook.llm.packing_plan import PackingPattern, plan_sequences
from gatebook.llm.pair_merging import ID_TYPE
from gatebook.llm.token_ids import encode_texts

SEQUENCE_TOKENS = 1024
_SLOT_COLUMNS = (
    "seat_length",
    "first_rank",
    "end_rank",
    "abreast",
    "first_sequence",
    "seat",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one
    piece containing just ``end_id``. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and packed ``ids``.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "text"):
            packed, offsets = flatten_bytes(
                encode_texts(chunk["text"], tokenizer_path, end_id)
            )
            n_tokens = np.diff(offsets) // ID_TYPE.itemsize
            doc_idx = np.repeat(np.arange(len(n_tokens)), -(-n_tokens // capacity))
            piece_idx = positions_within_runs(doc_idx)
            first_length = (n_tokens[doc_idx] - 1) % capacity + 1
            length = np.where(piece_idx == 0, first_length, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": first_length + piece_idx * capacity - length,
                    "length": length,
                    "ids": to_binary_array(
                        packed, lengths_to_offsets(length) * ID_TYPE.itemsize
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` (consecutive from 0) and ``offset`` within it.

    Planning uses only ``doc_id``, ``piece`` and ``length``; other columns are shuffled once.
    Pieces with a null or non-positive length are dropped.
    """
    pieces = pieces.drop("sequence_id", "offset").filter(col("length") > 0)
    checkpointed = checkpoint_to_parquet(
        pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("given")
        )
    )
    lengths = checkpointed.select("row", "given.doc_id", "given.piece", "given.length")
    # Put all oversized lengths in one bucket so the histogram stays bounded even for invalid input.
    histogram = dict(
        lengths.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    slots = _build_slot_table(pieces.sparkSession, plan_sequences(histogram, capacity))

    ranked = with_running_aggregates(
        lengths.withColumn("one", lit(1)),
        ["length"],
        ["doc_id", "piece", "row"],
        rank=running_sum("one", WindowFrame.EARLIER),
    )
    slot_idx = col("rank") - col("first_rank")
    join_cond = (col("length") == col("seat_length")) & (slot_idx >= 0)
    assignments = ranked.join(
        broadcast(slots), join_cond & (col("rank") < col("end_rank"))
    ).select(
        "row",
        (col("first_sequence") + call_function("div", slot_idx, "abreast")).alias(
            "sequence_id"
        ),
        (col("seat") + slot_idx % col("abreast") * col("length")).alias("offset"),
    )
    return checkpointed.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with packed ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    Each collected group is bounded by ``capacity`` tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Build a slot lookup table with one row per pattern and piece length.

    Each row holds the rank range, pieces per sequence, first sequence id and starting offset.
    """
    rows, n_assigned, sequence_id = [], Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for length, n_per_seq in Counter(lengths).items():
            first_rank = n_assigned[length]
            n_assigned[length] += n_per_seq * copies
            rows.append(
                (length, first_rank, n_assigned[length], n_per_seq, sequence_id, offset)
            )
            offset += n_per_seq * length
        sequence_id += copies
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
