"""Helpers for comparing a Spark query with its reference SQL on the same input tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import duckdb

from gatebook.distributed import joins
from tests.awkward_fleet import TABLE_SCHEMAS, generate_edge_case_tables, write_tables
from tests.builders import to_multiset

DATA_SETS = ["sample", "awkward", "empty"]


def data_folders(data_root, tmp_path_factory):
    """Write the generated datasets and return the directory for each of ``DATA_SETS``."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(edge_case_dir, generate_edge_case_tables())
    write_tables(empty_dir, {})
    return {
        "sample": data_root / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


def run_sql(sql, data_dir, **overrides):
    """Run SQL in DuckDB and return the column names and a multiset of rows.

    ``overrides`` maps table names to replacement queries, which can read the originals in ``given``.
    """
    with duckdb.connect() as conn:
        conn.execute("CREATE SCHEMA given")
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW given.{table} AS FROM '{data_dir / table}.parquet'"
            )
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS {overrides.get(table, f'FROM given.{table}')}"
            )
        cursor = conn.execute(sql)
        return [description[0] for description in cursor.description], to_multiset(
            cursor.fetchall()
        )


def run_selected_queries(request, spark, queries, data_dirs):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle.

    Returns a future of column names and rows for each ``(name, data_set)``. The edge-case dataset
    runs with large-input settings to exercise code paths that small inputs would not reach.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]

    def run_query(session, name, data_set):
        result = queries[name](session, str(data_dirs[data_set]))
        return result.columns, to_multiset(result.collect())

    def run_concurrently(session, selected_cases):
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                case: pool.submit(run_query, session, *case) for case in selected_cases
            }

    with as_if_huge(spark) as session:
        edge_case_futures = run_concurrently(
            session, [case for case in cases if case[1] == "awkward"]
        )
    return edge_case_futures | run_concurrently(
        spark, [case for case in cases if case not in edge_case_futures]
    )


@contextmanager
def as_if_huge(spark):
    """Yield a session that simulates large inputs: multi-partition groups, hot keys, few broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    with patch.multiple(joins, MAX_BROADCAST_ROWS=1, ROWS_PER_CELL=3, HOT_KEY_ROWS=3):
        yield session
