"""The tables maintained by the audit jobs, stored under one root directory."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import SparkSession

from gatebook import schemas
from gatebook.functions.identity import identity_key
from gatebook.sources.event_index import trace_file_index
from gatebook.sources.lookups import Lookups
from gatebook.sources.table import TableLayout, Table


@dataclass(frozen=True)
class Store:
    """Result, progress and log tables: all the state a job needs to resume after a restart."""

    connections: Table
    failures: Table
    cursors: Table
    rejects: Table
    inventory_changes: Table
    login_reports: Table
    failure_reports: Table
    run_log: Table
    alerts: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Store:
        """Open the store at ``path``. Tables that were never written read as empty."""
        layouts = {
            "connections": TableLayout(schemas.CONNECTIONS, upsert_key=identity_key),
            "failures": TableLayout(
                schemas.FAILURES, by_day_of="event_ts", sort_by=tuple(schemas.EVENT_KEY)
            ),
            "cursors": TableLayout(schemas.CURSORS),
            "rejects": TableLayout(schemas.REJECTS),
            "inventory_changes": TableLayout(schemas.INVENTORY_CHANGES),
            "login_reports": TableLayout(schemas.LOGIN_REPORTS),
            "failure_reports": TableLayout(schemas.FAILURE_REPORTS),
            "run_log": TableLayout(schemas.RUN_LOG),
            "alerts": TableLayout(schemas.ALERTS),
        }
        return cls(
            **{
                name: Table(spark, f"{path}/{name}", layout)
                for name, layout in layouts.items()
            }
        )

    @cached_property
    def lookups(self) -> Lookups:
        """Lookup views over the inventory and the failed-login log."""
        return Lookups(self.connections, self.failures)

    def superseded_folders(self) -> list[str]:
        """List all table and materialized view directories that new readers no longer need."""
        indexes = map(trace_file_index, (self.failures, self.rejects))
        relations = [*self.tables().values(), *indexes, *self.lookups.mirrors]
        return [
            path for relation in relations for path in relation.superseded_folders()
        ]

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}
