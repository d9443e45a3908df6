"""End-to-end tests for the corpus pipeline on synthetic data."""

import corpus_pipeline
from gatebook.llm.token_ids import load_tokenizer, resolve_tokenizer_path
from tests.llm.corpus import documents, prose, unpack, with_conflicting_columns

CLEAN_TEXTS = [prose(n, 100 + 10 * n) for n in range(60)]
LOW_QUALITY_TEXTS = ["&&& ".join(prose(n).split()) for n in range(100, 120)]
SHORT_TEXTS = [None, "", prose(200, 49)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[5],
    CLEAN_TEXTS[5].lower(),
    CLEAN_TEXTS[9] + " And one more line.",
]


def tables(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        *SHORT_TEXTS,
        *DUPLICATE_TEXTS,
        CLEAN_TEXTS[0],
        prose(300),
        prose(301, 20_000),
    ]
    docs = documents(spark, texts, [*range(86), 0, None, 500])
    docs = with_conflicting_columns(
        docs, "score", "kept", "component_id", "length", "row"
    )
    data_dir = tables(
        spark, tmp_path, docs, [(n, int(n < 60)) for n in range(0, 80, 2)]
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, stage_outputs[-1] if stage_outputs else docs, data_dir
        ).write.parquet(str(tmp_path / name))
        stage_outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    ids_after_classifier, ids_after_rules, ids_after_dedup, _ = (
        [row.doc_id for row in df.collect()] for df in stage_outputs
    )
    assert set(ids_after_classifier) >= {*range(60), 82} and set(
        ids_after_classifier
    ).isdisjoint(range(60, 80))
    assert set(ids_after_rules) == {*range(60), 83, 84, 85, None, 500}
    assert sorted(ids_after_dedup) == [*range(60), 500]

    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        token_id
        for text in [*CLEAN_TEXTS, texts[-1]]
        for token_id in [*tokenizer.encode(text).ids, 2]
    ]
    pieces = stage_outputs[-1].orderBy("doc_id", "piece").collect()
    assert unpack(b"".join(row.ids for row in pieces)) == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    data_dir = tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
