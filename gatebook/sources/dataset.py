"""A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatebook import schemas
from gatebook.operators.servers import filter_by_platform
from gatebook.sources.exports import Export, read_events
from gatebook.sources.store import Store


@dataclass(frozen=True)
class Catalog:
    """Snapshots of the server catalogs: capture sessions, capture targets and database names.

    ``servers`` is only required for platform-specific read behavior.
    """

    sessions: DataFrame
    targets: DataFrame
    databases: DataFrame
    servers: DataFrame | None = None

    def of_platform(self, servers: DataFrame, platform: str) -> Catalog:
        """Return a catalog that restricts a run to the servers on ``platform``."""
        return replace(
            self, sessions=filter_by_platform(self.sessions, servers, platform)
        )


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas.

    If ``store`` is set, the inventory, failed-login log and cursors are read from it instead.
    """

    spark: SparkSession
    folder: str
    store: Store | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Dataset:
        """Create a dataset from a directory path, or return ``source`` if it already is one."""
        return source if isinstance(source, Dataset) else cls(spark, source)

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    @property
    def raw_events(self) -> DataFrame:
        """Raw events exported from the servers' trace files."""
        return read_events(self.spark, self.path("raw_events"))

    @property
    def export(self) -> Export:
        """The raw events as a source for incremental runs."""
        return Export(self.spark, self.path("raw_events"))

    @property
    def connections(self) -> DataFrame:
        """The existing connection inventory. May contain duplicate identities."""
        if self.store:
            return self.store.connections.read()
        return self._read("stored_connections", schemas.CONNECTIONS)

    @property
    def failures(self) -> DataFrame:
        """The existing failed-login log. May contain duplicate events."""
        if self.store:
            return self.store.failures.read()
        return self._read("stored_failures", schemas.FAILURES)

    @property
    def cursors(self) -> DataFrame:
        """The read positions saved by previous runs."""
        if self.store:
            return self.store.cursors.read()
        return self._read("cursor_log", schemas.CURSORS)

    @property
    def databases(self) -> DataFrame:
        """The IDs and names of each server's databases."""
        return self._read("db_catalog", schemas.DATABASES)

    @property
    def later_databases(self) -> DataFrame:
        """A later full snapshot of each server's databases."""
        return self._read("db_catalog_later", schemas.LATER_DATABASES)

    @property
    def catalog(self) -> Catalog:
        """The three catalog snapshots required by an incremental run."""
        return Catalog(
            sessions=self._read("capture_sessions", schemas.CAPTURE_SESSIONS),
            targets=self._read("capture_targets", schemas.CAPTURE_TARGETS),
            databases=self.databases,
        )

    @property
    def servers(self) -> DataFrame:
        """The registered servers, with platform and machine name."""
        return self._read("server_list", schemas.SERVERS)

    @property
    def verdicts(self) -> DataFrame:
        """Analyst labels indicating whether an address was an attack source on a given day."""
        return self._read("source_reviews", schemas.SOURCE_REVIEWS)

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(table_name))


Source = str | Dataset
