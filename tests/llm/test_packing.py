"""Tests for splitting documents into pieces and packing them into sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm import queries
from gatebook.llm.packing import assemble_sequences, tokenize_and_split, pack
from gatebook.llm.packing_plan import PackingPattern, plan_sequences
from gatebook.llm.token_ids import load_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    unpack,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def collect_validated_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
@settings(max_examples=300, deadline=None)
def test_plan_uses_each_piece_exactly_once(histogram):
    planned_counts = Counter()
    for lengths, n_copies in plan_sequences(histogram, 40):
        assert sum(lengths) <= 40 and n_copies > 0
        planned_counts.update(lengths * n_copies)
    assert planned_counts == histogram


def test_exact_pairs_and_triples_outperform_best_fit():
    assert plan_sequences({4: 2, 3: 4}, 10) == [PackingPattern((4, 3, 3), 2)]
    assert plan_sequences({6: 6, 5: 18}, 21) == [PackingPattern((6, 5, 5, 5), 6)]
    assert best_fit_decreasing([4] * 2 + [3] * 4, 10) == 3
    assert best_fit_decreasing([6] * 6 + [5] * 18, 21) == 7


@pytest.mark.parametrize("count", [50, 500, 3000])
def test_plan_uses_no_more_sequences_than_best_fit(count):
    rng = random.Random(count)
    lengths = [int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(count)]
    n_sequences = sum(
        pattern.copies for pattern in plan_sequences(Counter(lengths), 1024)
    )
    assert n_sequences <= best_fit_decreasing(lengths, 1024)


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9, 10**10) for length in range(1, 1025)}
    assert len(plan_sequences(histogram, 1024)) < 5000


def test_packing_preserves_all_document_tokens(spark, many_partitions):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, prose(0, 3000), " a" * 63]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "length", "piece")
    packed_df = pack(tokenize_and_split(docs, path, end_id=2, capacity=32), capacity=32)
    rows = packed_df.orderBy("doc_id", "piece").collect()
    tokenizer = load_tokenizer(path)
    for doc_id, text in enumerate(texts):
        ids, pieces = [], [row for row in rows if row.doc_id == doc_id]
        for piece_index, row in enumerate(pieces):
            assert (row.piece, row.start) == (piece_index, len(ids))
            assert row.length == len(unpack(row.ids)) and (
                piece_index == 0 or row.length == 32
            )
            ids += unpack(row.ids)
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]

    sequences = collect_validated_sequences(rows, 32)
    for sequence in assemble_sequences(packed_df).collect():
        pieces = sequences.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(row.ids for row in pieces)
        assert sequence.doc_ids == [row.doc_id for row in pieces]
    assert not sequences


def test_packs_skewed_lengths_across_partitions(spark, many_partitions):
    pieces_df = spark.range(6000).selectExpr(
        "id doc_id", "0 piece", "IF(id % 3 = 0, 4, 3) length"
    )
    assert len(collect_validated_sequences(pack(pieces_df, 10).collect(), 10)) == 2000


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 5), (2, 0, None), (3, 0, 0)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, PIECE_SCHEMA), "row", "given", "rank", "offset"
    )
    packed_rows = pack(pieces_df, 10).orderBy("doc_id").collect()
    assert [(row.doc_id, row.rank) for row in packed_rows] == [
        (None, "extra"),
        *[(1, "extra")] * 2,
    ]
    assert len(collect_validated_sequences(packed_rows, 10)) == 2


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 2
    )
    assert assemble_sequences(pack(pieces_df)).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(spark.createDataFrame([(1, 0, 500)], PIECE_SCHEMA), 10)


def test_sequence_count_is_near_lower_bound_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    docs = queries.read_table(spark, data_dir, "documents").collect()
    ids_by_doc = {
        doc.doc_id: tokenizer.encode(doc.text, add_special_tokens=False).ids + [2]
        for doc in docs
    }
    rows = queries.packed_pieces(spark, data_dir).collect()
    for row in rows:
        piece = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in piece)
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert (
        len(collect_validated_sequences(rows, 1024))
        <= math.ceil(total_tokens / 1024) + 2
    )
