"""Parity tests for pre-tokenization, BPE and token counts against the reference libraries."""

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from gatebook.llm import byte_bpe, pair_merging, queries
from gatebook.llm.characters import CharacterTable
from gatebook.llm.pretokens import CharClass, pretokenize
from gatebook.llm.token_counts import count_tokens, prove_whole_tokens
from gatebook.llm.token_ids import (
    BYTE_TO_UNICODE,
    encode_texts,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mixed_texts,
    prose,
    unpack,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [*EDGE_CASE_TEXTS, prose(1), prose(2, 250_000)]


def library_ids(path, texts):
    tokenizer = load_tokenizer(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def rank_encoding(path):
    ranks = byte_bpe.read_ranks(path)
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def kind_by_regex(character):
    for char_class, pattern in (
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.BLANK, r"\s"),
    ):
        if regex.match(pattern, character):
            return char_class
    return CharClass.OTHER


@given(st.lists(mixed_texts, min_size=1, max_size=4))
@settings(max_examples=500, deadline=None)
def test_pretokenize_matches_reference_regex(texts):
    result = pretokenize(pa.array(texts), CharacterTable(kind_by_regex))
    pretokens = [pretoken.decode() for pretoken in result.slices.to_pylist()]
    pretokens_by_text = [
        pretokens[start:end] for start, end in zip(result.offsets, result.offsets[1:])
    ]
    assert pretokens_by_text == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    path = resolve_tokenizer_path(name)
    tokenizer = load_tokenizer(path)

    @given(st.lists(mixed_texts, min_size=1, max_size=4))
    @settings(max_examples=300, deadline=None)
    def assert_matches_reference(texts):
        actual = map(unpack, encode_texts(pa.array(texts), path, 7).to_pylist())
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert list(actual) == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_handles_edge_cases_and_long_texts(name):
    path = resolve_tokenizer_path(name)
    texts = [*TEXTS, " ".join(f"a{c}b {c}.\n{c}" for c in map(chr, range(0x20, 0x250)))]
    actual = encode_texts(pa.array(texts).fill_null(""), path, 1).to_pylist()
    assert list(map(unpack, actual)) == [ids + [1] for ids in library_ids(path, texts)]


def test_falls_back_to_full_text_encoding_for_unsupported_pretokenizer(tmp_path):
    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "t.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    (actual,) = encode_texts(pa.array([prose(3)]), path, 0).to_pylist()
    assert unpack(actual)[:-1] == library_ids(path, [prose(3)])[0]
    with pytest.raises(ValueError, match="plain byte-level"):
        prove_whole_tokens(path)


def test_slice_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr(pair_merging, "_CACHE_SLOTS", 4)
    cache = pair_merging.SliceCache(
        lambda slices: pair_merging.pack_id_lists(slices.to_pylist())
    )
    words = [
        b"a",
        b"a\0",
        b"ab",
        b"ba",
        b"x" * 8,
        b"x" * 9,
        b"y" * 30,
        b"y" * 30 + b"z",
    ]
    for _ in range(3):
        actual = cache.lookup(pa.array(words)).to_pylist()
        assert [bytes(unpack(ids)) for ids in actual] == words


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, name):
    path = resolve_tokenizer_path(name)
    encoding = rank_encoding(path)
    encoded_df = byte_bpe.encode(documents(spark, TEXTS), path)
    for row, text in zip(
        byte_bpe.decode(encoded_df, path).orderBy("doc_id").collect(), TEXTS
    ):
        text_bytes = (text or "").encode()
        assert row.ids == encoding.encode_ordinary(text or "")
        assert row.decoded == text_bytes
        spans = zip(row.offsets, [*row.offsets[1:], len(text_bytes)])
        assert [
            text_bytes[start:end] for start, end in spans
        ] == encoding.decode_tokens_bytes(row.ids)


def test_offsets_select_tokens_in_byte_range(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    encoded_df = byte_bpe.encode(documents(spark, ["one two three four"]), path)
    range_df = encoded_df.select(
        byte_bpe.ids_in_byte_range(lit(3), lit(13)).alias("ids")
    )
    assert byte_bpe.decode(range_df, path).first().decoded == b" two three"


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None, "old"), (1, [64, None, -1, 10**6, 65], "old")]
    encoded_df = spark.createDataFrame(rows, "n int, ids array<int>, decoded string")
    decoded_df = byte_bpe.decode(
        encoded_df, resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [b"", b"ab"]


def test_token_counts_match_reference_tokenizer(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = count_tokens(documents(spark, TEXTS), path).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in library_ids(path, TEXTS)
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]
    assert 0 < rows[-1].n_whole_tokens < rows[-1].n_tokens


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(spark, tmp_path):
    vocabulary = {
        token: n for n, token in enumerate([*BYTE_TO_UNICODE, "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "t.json"))
    assert {b"ab", b"bc", b"abc"} & set(prove_whole_tokens(path).to_pylist()) == {
        b"ab",
        b"bc",
    }
    row = count_tokens(documents(spark, ["abc,ab"]), path).first()
    assert (row.n_tokens, row.n_whole_tokens) == (4, 2)


@pytest.mark.parametrize(
    "operator, name, column",
    [
        (count_tokens, "byte_bpe_50k.json", "n_tokens"),
        (byte_bpe.encode, "byte_bpe_50k.tiktoken", "ids"),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, operator, name, column):
    docs = with_conflicting_columns(
        documents(spark, ["a b"] * 3, [5, 5, None]), column, "_text"
    )
    result_df = operator(
        docs, resolve_tokenizer_path(name), keep=["doc_id", "text", column]
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, 5, 5]
    assert rows[0][1:] == rows[1][1:] == rows[2][1:] and rows[0][column] != "extra"
    assert operator(documents(spark, []), resolve_tokenizer_path(name)).collect() == []


def test_queries_match_reference_tokenizers_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").orderBy("doc_id")
    texts = [row.text for row in docs.collect()]
    expected_counts = map(
        len, library_ids(resolve_tokenizer_path("byte_bpe_50k.json"), texts)
    )
    count_rows = queries.token_counts(spark, data_dir).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.over_limit) for row in count_rows] == [
        (n, n > 1024) for n in expected_counts
    ]

    encoding = rank_encoding(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    rows = queries.bpe_round_trip(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = encoding.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
