"""Tests for querying and refreshing the lookups by login and by time."""

from pathlib import Path

import pytest

from gatebook.plans import install, loading
from tests import builders as make
from tests.builders import at, column, connection, event, rows


@pytest.fixture
def filled(spark, store):
    connections = [
        connection(at(3), at(5), login_name="A_b "),
        connection(at(4), login_name="axb"),
    ]
    failures = make.failures(
        spark, event(at(5), login_name="a_b", program_name="Other")
    )
    install.adopt(
        store, connections=make.connections(spark, *connections), failures=failures
    )
    return store


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


@pytest.mark.parametrize("built", [True, False])
def test_lookups_apply_filters_without_writing_files(filled, tmp_path, built):
    if built:
        filled.lookups.build()
    files_before = list_parquet_files(tmp_path)
    assert column(filled.lookups.find("a_B"), "source") == ["connections", "failures"]
    assert column(filled.lookups.find("a_b", "OTHER "), "source") == ["failures"]
    assert column(filled.lookups.between(at(3), at(5)), "registered_at") == [
        at(3),
        at(4),
    ]
    assert list_parquet_files(tmp_path) == files_before


def test_jobs_update_lookups_incrementally(spark, filled):
    filled.lookups.build()
    files_before = [
        list_parquet_files(mirror.path) for mirror in filled.lookups.mirrors
    ]
    new_events = make.login_xml(at(1), username="a_B"), make.failure_xml(at(2), "a_b")
    loading.load_events(
        make.raw_events(spark, *new_events), make.databases(spark), filled
    )

    for mirror, old_files in zip(filled.lookups.mirrors, files_before):
        assert (
            spark.read.parquet(
                *map(str, list_parquet_files(mirror.path) - old_files)
            ).count()
            == 1
        )
    matches = rows(filled.lookups.find("a_b"), "registered_at", "login_name")
    assert matches == [(at(1), "a_B"), (at(2), "a_b"), (at(5), "a_b")]
    assert column(filled.lookups.between(at(3), at(5)), "login_name") == ["axb"]


def test_incomplete_lookup_is_skipped_and_rebuilt(filled):
    filled.lookups.build()
    mirror_path = Path(filled.lookups.mirrors[0].path)
    next(mirror_path.rglob("_SUCCESS")).unlink()
    for path in list_parquet_files(mirror_path):
        path.write_text("made unreadable for the test")
    for _ in range(2):
        assert filled.lookups.find("axb").count() == 1
        filled.lookups.refresh()
    assert len(list(mirror_path.rglob("_SUCCESS"))) == 1
