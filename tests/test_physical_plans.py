"""Tests for the physical plan properties that determine how the jobs scale."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from gatebook import schemas
from gatebook.analytics import correlation
from gatebook.analytics.failure_sources import (
    find_similar_attack_sources,
    get_top_failing_sources,
)
from gatebook.operators import batches, triage
from gatebook.operators.event_log import deduplicate_failures
from gatebook.operators.inventory import build_inventory
from gatebook.operators.shred import deduplicate_events
from gatebook.operators.trace_files import active_trace_files
from gatebook.queries import examples
from gatebook.sources.dataset import Dataset
from gatebook.sources.exports import Export, repartition_small_scan
from tests import builders as make


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def raw(spark, data):
    return spark.read.schema(schemas.RAW_EVENTS).parquet(data.path("raw_events"))


@pytest.fixture
def plan_of(capsys, many_partitions):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_inventory_parses_once_and_shuffles_once_without_xml(data, raw, plan_of):
    plan = plan_of(
        build_inventory(triage.clean_logins_with_duplicates(raw, data.databases))
    )
    assert plan.count("from_xml") == 1
    assert (
        "Python" not in plan and "BroadcastHashJoin" in plan and "partial_min" in plan
    )
    (exchange_columns,) = shuffled_columns(plan)
    assert "event_data" not in exchange_columns


def test_successful_and_failed_attempts_share_one_xml_parse(data, raw, plan_of):
    assert (
        plan_of(triage.extract_login_attempts(raw, data.databases)).count("from_xml")
        == 1
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark, raw):
    partitioned_df = raw.repartition(spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df


def shuffle_files(spark):
    block_manager = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv").get().blockManager()
    )
    local_dirs = block_manager.diskBlockManager().localDirsString()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_deduplication_does_not_shuffle_xml_of_unique_events(spark, configure):
    configure("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    # Use random payloads so that shuffle compression cannot hide their size.
    documents = [random.Random(seed).randbytes(1_000).hex() for seed in range(1_000)]
    raw_df = make.raw_events(spark, *documents)
    deduplicated_df = deduplicate_events(
        raw_df.union(raw_df.filter("file_offset < 10")), wide=True
    )
    files_before = shuffle_files(spark)
    assert make.rows(deduplicated_df) == make.rows(raw_df)
    shuffle_bytes = sum(
        file.stat().st_size for file in shuffle_files(spark) - files_before
    )
    assert 0 < 10 * shuffle_bytes < sum(map(len, documents))


def test_failure_reports_prune_xml_column_and_push_down_rank_limit(data, plan_of):
    plan = plan_of(get_top_failing_sources(deduplicate_failures(data.failures)))
    assert "event_data" not in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_incremental_scan_does_not_shuffle_events(data, raw, plan_of):
    active_df = active_trace_files(data.catalog.sessions, data.catalog.targets)
    plan = plan_of(
        batches.get_pending_rows(raw, batches.resume_points(active_df, data.cursors))
    )
    assert not any("event_seq" in columns for columns in shuffled_columns(plan))


def test_lookup_filters_are_pushed_down_to_parquet(spark, data, plan_of):
    assert "EqualTo(login_key,svc_portal)" in plan_of(
        examples.lookup_by_login(spark, data.folder)
    )
    time_lookup_plan = plan_of(examples.lookup_by_time(spark, data.folder))
    assert "GreaterThanOrEqual(registered_on," in time_lookup_plan
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2023-12-04", time_lookup_plan
    )


def pairs_per_task(pairs):
    return make.column(pairs.groupBy(spark_partition_id()).count(), "count")


def test_similarity_join_avoids_skew_for_single_campaign(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    attempts = spark.range(15_000).selectExpr(
        "string(id div 5) AS client_address", "string(id % 5) AS login_name"
    )
    pair_counts = pairs_per_task(find_similar_attack_sources(attempts))
    assert sum(pair_counts) == 3000 * 2999 // 2 > 4 * max(pair_counts)


def test_correlation_join_avoids_skew_for_single_client_burst(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    failures, successes = (
        make.logins(spark, *[make.event(make.at(1, second=n))] * 2500) for n in (0, 1)
    )
    pairs = correlation.pair_with_recent_failures(
        successes, failures, timedelta(minutes=2)
    )
    pair_counts = pairs_per_task(pairs)
    assert sum(pair_counts) == 2500**2 > 4 * max(pair_counts)


def test_xml_of_processed_trace_files_is_not_decoded(spark, tmp_path):
    def write_export(name, file_number, document, document_type):
        records = [make.raw_row(document, offset, file_number) for offset in range(3)]
        schema = schemas.schema(schemas.RAW_EVENTS[:-1], event_data=document_type)
        pq.write_table(make.arrow_table(schema, records), tmp_path / name)

    # Give event_data the wrong type in the processed file so that reading it would raise.
    write_export("finished.parquet", 1, 0, schemas.LONG)
    write_export("active.parquet", 2, "<event/>", schemas.TEXT)
    catalog = make.catalog(spark)
    cursor = (make.SERVER, "logins", make.at(1), make.trace_file("logins", 1), 2)
    resume_points = batches.resume_points(
        active_trace_files(catalog.sessions, catalog.targets),
        make.create_df(spark, schemas.CURSORS, [cursor]),
    )
    pending_df = batches.get_pending_rows(Export(spark, str(tmp_path)), resume_points)
    assert make.column(pending_df, "event_data") == ["<event/>"] * 3
