"""Lossless round-trip tests for the rANS entropy coder and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from gatebook.llm import queries
from gatebook.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from gatebook.llm.token_ids import load_tokenizer, resolve_tokenizer_path
from gatebook.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    unpack,
    with_conflicting_columns,
)


def skewed_ids(count):
    ids = np.random.default_rng(count).zipf(1.2, count) % 70_000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=1))


def expected_ids(texts):
    tokenizer = load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def build_token_store(spark, base_dir, docs, **options):
    store = TokenStore(spark, str(base_dir / "tokens"))
    store.write(docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, **options)
    return store


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5_000, 600_001])
def test_blocks_round_trip(count):
    ids, table = skewed_ids(count)
    assert np.array_equal(decode_block(encode_block(ids, table), table), ids)


def test_single_symbol_table_round_trips_and_rejects_other_ids():
    ids = np.full(1000, 3)
    table = FrequencyTable.from_counts(np.array([0, 0, 0, 1000]))
    assert np.array_equal(decode_block(encode_block(ids, table), table), ids)
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.array([2]), table)


def test_block_size_is_near_entropy_bound():
    ids, table = skewed_ids(1 << 20)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert len(encode_block(ids, table)) < 1.05 * entropy_bytes


@pytest.mark.parametrize(
    "start, end", [(0, 5), (262_140, 262_150), (590_000, 900_000), (7, 7)]
)
def test_decodes_range_from_any_checkpoint(start, end):
    ids, table = skewed_ids(600_001)
    assert np.array_equal(
        decode_block(encode_block(ids, table), table, start, end), ids[start:end]
    )


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    ids, table = skewed_ids(5_000)
    block = encode_block(ids, table)
    # Deliberately corrupted blocks: empty, truncated and bit-flipped.
    for corrupt_block in (
        b"",
        block[:-9],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, skewed_ids(4_000)[1])


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, many_partitions):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(60)), prose(99, 20_000)]
    doc_ids = [index * 37 % 101 - 50 for index in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "tie", "ids", "start", "shard"
    )
    store = build_token_store(spark, tmp_path, docs, block_ids=700)

    expected = [tokens for _, tokens in sorted(zip(doc_ids, expected_ids(texts)))]
    rows = store.documents().orderBy("doc_id").collect()
    assert [unpack(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    assert store.blocks().count() > 16

    range_rows = store.between(1000, 4321).orderBy("start").collect()
    assert range_rows[0].start == 1000
    assert (
        unpack(b"".join(row.ids for row in range_rows)) == sum(expected, [])[1000:4321]
    )


def test_stores_null_and_duplicate_doc_ids(spark, tmp_path):
    store = build_token_store(
        spark, tmp_path, documents(spark, ["a", "a", "b", "c"], [4, 4, 4, None])
    )
    rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in rows] == [
        (None, 0),
        (4, 2),
        (4, 4),
        (4, 6),
    ]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    assert (
        build_token_store(spark, tmp_path, documents(spark, [])).documents().collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        build_token_store(spark, tmp_path, documents(spark, ["a"]))


def test_query_matches_reference_tokenizer_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    rows = queries.stored_tokens(spark, data_dir).orderBy("doc_id").collect()
    offset = 0
    for row, doc, ids in zip(
        rows, docs, expected_ids(doc.text for doc in docs), strict=True
    ):
        assert tuple(row) == (
            doc.doc_id,
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)
