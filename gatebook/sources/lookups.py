"""Look up inventory and failed-login records by login or time while reading few files.

The lookups are narrow materialized views of the two tables, range-partitioned and sorted on their
lookup columns so that Parquet statistics enable data skipping. The failed-login log needs no view
for time lookups because it is already partitioned by date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from gatebook.functions.text import fold
from gatebook.functions.times import as_utc, time_literal
from gatebook.schemas import IDENTITY
from gatebook.sources.mirror import MaterializedView
from gatebook.sources.table import Table

BY_LOGIN, BY_TIME = "login", "time"
_SORT_KEYS = {
    BY_LOGIN: ("login_key", "program_key", "registered_at"),
    BY_TIME: ("registered_at",),
}
_DISPLAY_COLUMNS = [
    "server_name",
    "host_name",
    "program_name",
    "database_name",
    "login_name",
]


@dataclass(frozen=True)
class Lookups:
    """A store's lookup views. Once built, they are refreshed by every job that writes rows."""

    connections: Table
    failures: Table

    @property
    def mirrors(self) -> list[MaterializedView]:
        """The materialized views backing the lookups."""
        return list(self._mirrors.values())

    def build(self) -> None:
        """Build the views needed to query both tables by login and by time."""
        for view in self.mirrors:
            view.table.create()
            view.refresh()

    def refresh(self) -> None:
        """Incrementally refresh the views that have already been built."""
        for view in filter(MaterializedView.exists, self.mirrors):
            view.refresh()

    def find(self, login: str, program: str | None = None) -> DataFrame:
        """Return all rows for ``login`` and, if given, ``program``, comparing normalized names."""
        condition = col("login_key") == fold(lit(login))
        if program is not None:
            condition &= col("program_key") == fold(lit(program))
        return self.rows(BY_LOGIN, condition).select(
            "source", *_DISPLAY_COLUMNS, "registered_at"
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return all rows registered from ``start`` (inclusive) to ``end`` (exclusive)."""
        # Spark can skip Parquet row groups on DATE filters, but not on TIMESTAMP_NTZ filters.
        date_filter = col("registered_on").between(
            as_utc(start).date(), as_utc(end).date()
        )
        registered_at = col("registered_at")
        condition = (
            date_filter
            & (registered_at >= time_literal(start))
            & (registered_at < time_literal(end))
        )
        return self.rows(BY_TIME, condition).select(
            "source", *_DISPLAY_COLUMNS, "registered_at"
        )

    def rows(self, lookup_type: str, condition: Column | str = "true") -> DataFrame:
        """Return the current rows of both tables matching ``condition``, using the given lookup."""
        results = []
        for source, table in (
            ("connections", self.connections),
            ("failures", self.failures),
        ):
            live_commits = table.live()
            view = self._mirrors.get((source, lookup_type))
            keyed_df = (
                view.read(live_commits)
                if view
                else _failures_with_lookup_keys(table.scan(live_commits))
            )
            current_df = table.without_outdated(
                keyed_df.filter(condition), live_commits
            )
            output_cols = [
                "login_key",
                "program_key",
                *_DISPLAY_COLUMNS,
                "registered_at",
                "last_seen",
            ]
            results.append(current_df.select(lit(source).alias("source"), *output_cols))
        return results[0].unionByName(results[1])

    @cached_property
    def _mirrors(self) -> dict[tuple[str, str], MaterializedView]:
        def make_view(table: Table, lookup_type: str) -> MaterializedView:
            transform = (
                _connections_with_lookup_keys
                if table is self.connections
                else _failures_with_lookup_keys
            )
            return MaterializedView(
                table,
                f"by_{lookup_type}",
                transform,
                lambda rows: _partition_and_sort(rows, _SORT_KEYS[lookup_type]),
            )

        return {
            ("connections", BY_LOGIN): make_view(self.connections, BY_LOGIN),
            ("connections", BY_TIME): make_view(self.connections, BY_TIME),
            ("failures", BY_LOGIN): make_view(self.failures, BY_LOGIN),
        }


def _connections_with_lookup_keys(rows: DataFrame) -> DataFrame:
    first_seen_date = col("first_seen").cast("date")
    return rows.select(*IDENTITY, "last_seen", *_keys("first_seen", first_seen_date))


def _failures_with_lookup_keys(rows: DataFrame) -> DataFrame:
    null_last_seen = lit(None).cast("timestamp_ntz").alias("last_seen")
    return rows.select(
        *_DISPLAY_COLUMNS, null_last_seen, *_keys("event_ts", col("event_date"))
    )


def _keys(timestamp_col: str, date_col: Column) -> list[Column]:
    return [
        fold("login_name").alias("login_key"),
        fold("program_name").alias("program_key"),
        date_col.alias("registered_on"),
        col(timestamp_col).alias("registered_at"),
        col("commit"),
    ]


def _partition_and_sort(rows: DataFrame, sort_keys: tuple[str, ...]) -> DataFrame:
    """Range-partition and sort by ``sort_keys``, splitting skewed keys by input partition ID."""
    return rows.repartitionByRange(
        *sort_keys, spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
