"""End-to-end tests for the command-line interface."""

import json

import pytest

from gatebook.cli import main
from gatebook.queries import all_queries, sql
from tests.builders import at, to_multiset, column, event, failures
from tests.comparison import run_sql


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def gatebook(spark, folder, tmp_path, configure):
    """Return a function that runs a CLI command against the sample data and the test store."""
    # Each command reconfigures the shared SparkSession, so restore the time zone on teardown.
    configure("spark.sql.session.timeZone", "UTC")

    def run_command(*args):
        return main([*args, "--data", str(folder), "--store", str(tmp_path / "store")])

    return run_command


def table_matches_sql(table, query_name, folder):
    return (
        to_multiset(table.read().collect())
        == run_sql(sql.build_statement(query_name), folder)[1]
    )


def test_loads_program_rules_from_file(gatebook, store, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"field": "client_app_name", "prefix": "", "label": "any"}])
    )
    assert (
        gatebook("stream", "--feed", "logins", "--drain", "--rules", str(rules_path))
        == 0
    )
    assert set(column(store.connections.read(), "program_name")) == {"any"}


@pytest.mark.usefixtures("gatebook")
def test_lists_queries_and_writes_query_output(spark, folder, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "active_trace_files",
            "--data",
            str(folder),
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_query_validates_parameters_and_reads_store(gatebook, spark, store, tmp_path):
    store.failures.append(failures(spark, event(at(1)), event(at(2))))
    period_args = ["--set", "start=2024-01-02", "--set", "end=2024-01-03T12:00"]
    gatebook("query", "lookup_by_time", *period_args, "--out", f"{tmp_path}/out")
    assert column(spark.read.parquet(f"{tmp_path}/out"), "registered_at") == [at(2)]
    with pytest.raises(SystemExit, match="no parameter 'login'"):
        gatebook("query", "lookup_by_time", "--set", "login=ana")
    with pytest.raises(SystemExit, match="needs --set login=VALUE"):
        gatebook("query", "lookup_by_login")
    gatebook(
        "query",
        "lookup_by_login",
        "--set",
        "login=ana",
        "--out",
        f"{tmp_path}/of_login",
    )
    assert spark.read.parquet(f"{tmp_path}/of_login").count() == 2


def test_monitor_prints_findings(gatebook, tmp_path, capsys):
    assert gatebook("monitor", "new-identities", f"{tmp_path}/monitor", "--drain") == 0
    assert "2024-01-" in capsys.readouterr().out


@pytest.mark.usefixtures("gatebook")
def test_missing_catalog_raises_alerts(store, folder, tmp_path):
    input_args = [
        "--data",
        f"{tmp_path}/missing",
        "--events",
        f"{folder}/raw_events.parquet",
    ]
    assert main(["run", *input_args, "--store", f"{tmp_path}/store"]) == 1
    assert column(store.alerts.read(), "job_name") == [
        "process_failures",
        "process_logins",
    ]
