"""Tests for quality rule metrics, filtering policies and rule ablations."""

import duckdb
import pytest

from gatebook.llm import queries
from gatebook.llm.quality_rules import (
    BASE_POLICY,
    BASE_RULES,
    CURRENT_POLICY,
    RULES,
    compute_ablations,
    apply_policy,
    compute_quality_metrics,
    fails_any,
    filter_by_policy,
    rule_bitmask,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

WORDS = prose(5).split()
# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_windows": " ".join(WORDS[:30] * 3),
    "symbol_heavy": "### ".join(WORDS),
    "duplicate_lines": "\nmore\n".join(WORDS[:50]) + "\n" + " ".join(WORDS[50:]),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letter_words": " ".join(f"{word} {n}00" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "bullet_lines": "\n".join(
        "- " + " ".join(WORDS[n : n + 6]) for n in range(0, 120, 6)
    ),
    "ellipsis_lines": "... \n".join(
        " ".join(WORDS[n : n + 6]) for n in range(0, 120, 6)
    ),
    "placeholder_text": " ".join(["Lorem ipsum", *WORDS]),
}


def assert_equals_sql(result_df, docs):
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    expected = connection.sql(queries.read_reference_sql("rule_measurements"))
    actual = result_df.select(*expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_metrics_match_reference_sql_on_edge_cases(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c d a b c d e",
        "x\n \nx\nx \n \nx\r\nx",
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            *repetitive_texts,
            prose(0, 100_000),
        ],
    )
    assert_equals_sql(
        compute_quality_metrics(docs).withColumn("base_failed", fails_any(BASE_RULES)),
        docs,
    )


def test_query_matches_reference_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = queries.rule_verdicts(spark, data_dir)
    assert_equals_sql(result_df, queries.read_table(spark, data_dir, "documents"))
    assert result_df.filter("base_failed AND kept").isEmpty()
    high_quality_df = result_df.join(
        queries.read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.filter("NOT base_failed AND NOT kept").isEmpty()


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = compute_quality_metrics(
        documents(
            spark, [*(LOW_QUALITY_TEXTS[rule] for rule in RULES), prose(5), None, ""]
        )
    )
    expected = [
        *(rule_bitmask([rule]) for rule in RULES),
        0,
        *[rule_bitmask(["too_few_words"])] * 2,
    ]
    assert [
        row.failed_bits for row in metrics_df.orderBy("doc_id").collect()
    ] == expected


@pytest.fixture
def ledger(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting", "too_few_words"],
        ["long_words"],
        ["long_words", "bullet_lines"],
    ]
    rows = [(n, 10**n, rule_bitmask(rules)) for n, rules in enumerate(failures)]
    return spark.createDataFrame(rows, "doc_id long, n_words long, failed_bits long")


def test_policies_apply_to_metrics_without_text_column(ledger):
    def get_retained_ids(policy):
        return {
            row.doc_id for row in apply_policy(ledger, policy).filter("kept").collect()
        }

    assert get_retained_ids(BASE_POLICY) == {0, 1, 3, 4}
    assert get_retained_ids(CURRENT_POLICY) == {0, 3}


def test_ablations_count_marginal_rejections_per_rule(ledger):
    ablations = {
        (row.policy_version, row.rule): row[2:]
        for row in compute_ablations(ledger).collect()
    }
    assert ablations[2, "shouting"] == (2, 2, 1, 10, rule_bitmask(["shouting"]))
    assert ablations[2, "bullet_lines"] == (
        2,
        1,
        1,
        10_000,
        rule_bitmask(["long_words", "bullet_lines"]),
    )
    assert ablations[2, "too_few_words"][:3] == (2, 1, 0)
    assert ablations[1, "too_few_words"][:3] == (4, 1, 1)
    assert ablations[1, "symbol_heavy"] == (4, 0, 0, 0, None)


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    docs = documents(spark, [prose(5), prose(5), prose(6), None], [1, 1, None, 2])
    docs = with_conflicting_columns(docs, "n_words", "failed_bits", "kept", "row")
    assert filter_by_policy(docs).collect() == docs.filter("text IS NOT NULL").collect()
    metrics_df = compute_quality_metrics(docs, keep=docs.columns).orderBy("doc_id")
    assert [row.n_words for row in metrics_df.collect()] == [120, 120, 120, 0]


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        apply_policy(metrics_df).collect()
        == compute_ablations(metrics_df).collect()
        == []
    )


def test_computes_metrics_once_without_python_udf_or_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = filter_by_policy(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_distinct") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
