"""Materialized views (indexes and alternative layouts) of a table, maintained per commit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gatebook.sources.folders import Folder
from gatebook.sources.table import WRITE_SUCCESS_MARKER, Commit, Table, scan_commits


@dataclass(frozen=True)
class MaterializedView:
    """The result of applying ``derive`` to each commit of ``table``, stored next to the table.

    A refresh processes only new commits. Commits not yet materialized, e.g. after a crash, are
    computed on read, so the view is never stale. ``derive`` must preserve the ``commit`` column,
    and ``arrange`` controls the file layout.
    """

    table: Table
    name: str
    derive: Callable[[DataFrame], DataFrame]
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def path(self) -> str:
        """The view's directory."""
        return f"{self.table.path}.{self.name}"

    def exists(self) -> bool:
        """Return whether the view's directory exists."""
        return self._folder.has()

    def refresh(self) -> None:
        """Materialize any live commits that are missing from the view."""
        for commit in self._missing(self.table.live()):
            df = self.arrange(self.derive(self.table.scan([commit])).drop("commit"))
            # An interrupted write may leave partial output, so each attempt gets its own directory.
            attempt_path = (
                f"{self.path}/{commit.folder}/attempt={len(self._attempts(commit))}"
            )
            df.write.options(**WRITE_SUCCESS_MARKER).parquet(attempt_path)

    def read(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the view's rows for ``commits`` without writing anything."""
        dir_by_commit = {commit: self._completed(commit) for commit in commits}
        derived_df = self.derive(
            self.table.scan([commit for commit in commits if not dir_by_commit[commit]])
        )
        view_schema = derived_df.drop("commit").schema
        materialized_dirs = list(filter(None, dir_by_commit.values()))
        return scan_commits(
            self.table.spark, self.path, view_schema, materialized_dirs
        ).unionByName(derived_df)

    def superseded_folders(self) -> list[str]:
        """List the view directories that belong to superseded table commits."""
        superseded_dirs = [commit.folder for commit in self.table.superseded()]
        return [
            f"{self.path}/{commit_dir}"
            for commit_dir in superseded_dirs
            if self._folder.has(commit_dir)
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.table.spark, self.path)

    def _attempts(self, commit: Commit) -> list[str]:
        matches = self._folder.matching(r"attempt=\d+", commit.folder)
        return [f"{commit.folder}/{match[0]}" for match in matches]

    def _completed(self, commit: Commit) -> str | None:
        successful_attempts = (
            attempt
            for attempt in self._attempts(commit)
            if self._folder.has(f"{attempt}/_SUCCESS")
        )
        return next(successful_attempts, None)

    def _missing(self, commits: Sequence[Commit]) -> list[Commit]:
        return [commit for commit in commits if not self._completed(commit)]
