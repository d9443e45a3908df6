"""A Parquet table with atomic writes.

Each write goes to a new directory, ``version=<v>/commit=<c>``, and is committed once Spark writes
its ``_SUCCESS`` marker. An append adds a commit to the current version and a replace starts a new
version. Files are never overwritten or deleted, so a job can replace the table it is reading, and
a failed write leaves only an uncommitted directory that readers ignore.

As appends accumulate, recent ones are compacted into ``commit=<c>-<first commit merged>``, so the
number of commits to check and read grows logarithmically with the number of writes.

Concurrent writers are not supported.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, sequence
from pyspark.sql.types import StructType

from gatebook.functions.times import to_event_date, interval
from gatebook.schemas import DAY, INT, TEXT, schema
from gatebook.sources.folders import Folder

Days = Sequence[date | str]

COMMITS_PER_MERGE = 8
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and file layout.

    If ``by_day_of`` is set, the table is partitioned by an ``event_date`` derived from that column.
    If ``upsert_key`` is set, appended rows replace all earlier rows with the same key.
    """

    schema: StructType
    by_day_of: str | None = None
    sort_by: tuple[str, ...] = ()
    upsert_key: Callable[[], Column] | None = None


class Commit(NamedTuple):
    """A single write, containing the rows of commits ``since`` through ``number``."""

    number: int
    since: int
    version: int

    @property
    def folder(self) -> str:
        """The commit's directory, relative to the table root."""
        suffix = f"-{self.since}" if self.since < self.number else ""
        return f"version={self.version}/commit={self.number}{suffix}"

    @property
    def tier(self) -> int:
        """The compaction tier: roughly how many times the commit's rows have been compacted."""
        return int(math.log(self.number - self.since + 1, COMMITS_PER_MERGE))


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``, on any file system that Spark can access."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def live(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first."""
        return self._list()[0]

    def commits(self) -> list[int]:
        """Return the numbers of the ``live`` commits."""
        return [commit.number for commit in self.live()]

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self.live())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.read())

    def read(
        self,
        days: Days | None = None,
        *,
        only: Column | None = None,
        with_commit: bool = False,
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``days`` prunes a date-partitioned table to those dates, and ``only`` is an additional
        partition filter on ``event_date`` or ``commit``. ``with_commit`` includes the ``commit``
        column, the number of the commit that wrote each row.
        """
        live_commits = self.live()
        df = self.scan(live_commits)
        if days is not None:
            df = df.filter(date_partition_filter(days))
        if only is not None:
            df = df.filter(only)
        current_df = self.without_outdated(df, live_commits)
        return current_df.selectExpr(
            *self.layout.schema.names, *(["commit"] if with_commit else [])
        )

    def read_commit(self, commit_number: int) -> DataFrame:
        """Read the rows written by a single ``live`` commit."""
        matching_commits = [
            commit for commit in self.live() if commit.number == commit_number
        ]
        return self.scan(matching_commits).selectExpr(*self.layout.schema.names)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read all rows in ``commits``, including ``commit`` and any date partition column."""
        read_schema = self.layout.schema
        if self.layout.by_day_of and "event_date" not in read_schema.names:
            read_schema = schema(read_schema, event_date=DAY)
        return scan_commits(
            self.spark, self.path, read_schema, [commit.folder for commit in commits]
        )

    def without_outdated(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Drop rows superseded by a later upsert. ``df`` must have been read from ``commits``."""
        if not self.layout.upsert_key or len(commits) < 2:
            return df
        key = self.layout.upsert_key()
        upserts_by_key = self.scan(commits[1:]).groupBy(key.alias("_key"))
        joined_df = df.withColumn("_key", key).join(
            upserts_by_key.agg(F.max("commit").alias("_latest")), "_key", "left"
        )
        return joined_df.filter(isnull("_latest") | (col("commit") == col("_latest")))

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the commit number. Columns not in the schema are dropped."""
        live_commits, commit_number = self._list()
        while (
            len(recent_commits := live_commits[1:][-COMMITS_PER_MERGE:])
            == COMMITS_PER_MERGE
        ):
            if recent_commits[0].tier > recent_commits[-1].tier:
                break
            compacted_commit = Commit(
                commit_number, recent_commits[0].since, live_commits[0].version
            )
            self._write(
                self.without_outdated(self.scan(recent_commits), recent_commits).hint(
                    "rebalance"
                ),
                compacted_commit,
            )
            live_commits = [*live_commits[:-COMMITS_PER_MERGE], compacted_commit]
            commit_number = commit_number + 1
        return self._write(
            df,
            Commit(
                commit_number,
                commit_number,
                live_commits[0].version if live_commits else commit_number,
            ),
        )

    def append_if_any(self, df: DataFrame) -> None:
        """Append ``df`` unless it is empty. It is evaluated twice, so it should be cheap."""
        if not df.isEmpty():
            self.append(df)

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with ``df`` and return the commit number."""
        commit_number = self._list()[1]
        return self._write(df, Commit(commit_number, commit_number, commit_number))

    def compact(self) -> None:
        """Compact all live commits into one."""
        if len(self.live()) > 1:
            self.replace(self.read())

    def superseded(self) -> list[Commit]:
        """Return the commits that new readers no longer need."""
        live_commits = self.live()
        all_commits = sorted(
            commit for version in self._versions() for commit in self._commits(version)
        )
        return [
            commit
            for commit in all_commits
            if live_commits and commit < live_commits[-1] and commit not in live_commits
        ]

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded commits, for cleanup by a retention policy."""
        return [f"{self.path}/{commit.folder}" for commit in self.superseded()]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _versions(self) -> list[int]:
        return sorted(
            int(match[1]) for match in self._folder.matching(r"version=(\d+)")
        )

    def _commits(self, version: int) -> list[Commit]:
        matches = self._folder.matching(
            r"commit=(\d+)(?:-(\d+))?", f"version={version}"
        )
        return sorted(
            Commit(int(match[1]), int(match[2] or match[1]), version)
            for match in matches
        )

    def _list(self) -> tuple[list[Commit], int]:
        """Return the live commits and the next unused commit number.

        Commits that were compacted into a later one are skipped without checking for ``_SUCCESS``.
        """
        live_commits, max_commit_number = [], 0
        for version in reversed(self._versions()):
            for commit in reversed(self._commits(version)):
                max_commit_number = max(max_commit_number, commit.number)
                is_compacted = live_commits and commit.number >= live_commits[0].since
                if not is_compacted and self._folder.has(f"{commit.folder}/_SUCCESS"):
                    live_commits.insert(0, commit)
            if live_commits:
                break
        return live_commits, max_commit_number + 1

    def _write(self, df: DataFrame, commit: Commit) -> int:
        layout, partition_cols = self.layout, []
        df = df.selectExpr(*layout.schema.names).to(layout.schema)
        if layout.by_day_of:
            partition_cols = ["event_date"]
            # Unlike a repartition, a rebalance lets Spark split skewed date partitions.
            df = df.withColumn("event_date", to_event_date(layout.by_day_of))
            df = df.hint("rebalance", *partition_cols)
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        writer = df.write.options(**WRITE_SUCCESS_MARKER)
        writer.parquet(f"{self.path}/{commit.folder}", partitionBy=partition_cols)
        return commit.number


def scan_commits(
    spark: SparkSession, path: str, data_schema: StructType, commit_dirs: Sequence[str]
) -> DataFrame:
    """Read ``commit_dirs`` under ``path``, adding each row's ``commit`` number."""
    read_schema = schema(data_schema, version=INT, commit=TEXT)
    if commit_dirs:
        reader = spark.read.schema(read_schema).option("basePath", path)
        df = reader.parquet(*[f"{path}/{commit_dir}" for commit_dir in commit_dirs])
    else:
        df = spark.range(0).to(read_schema).limit(0)
    return df.selectExpr(
        *data_schema.names, "int(substring_index(commit, '-', 1)) AS commit"
    )


def date_partition_filter(days: Days) -> Column:
    """Return a filter that selects the ``event_date`` partitions for ``days``."""
    return col("event_date").cast("string").isin(list(map(str, days)))


def get_partition_dates(
    df: DataFrame, timestamp_col: str, margin: timedelta = timedelta(0)
) -> Days:
    """Return the dates within ``margin`` of any ``timestamp_col`` value, for ``Table.read``."""
    start_date, end_date = (
        (col(timestamp_col) + interval(offset)).cast("date")
        for offset in (-margin, margin)
    )
    dates_df = df.select(
        explode(sequence(start_date, end_date).cast("array<string>"))
    ).distinct()
    return sorted(day for (day,) in dates_df.collect())
