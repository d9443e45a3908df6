"""The landing area: raw events in size-limited files, partitioned by delivery, server and date.

A small manifest table, the *ledger*, records the trace file blocks in each delivery. A delivery is
committed once it is in the ledger. Runs select deliveries from the ledger, so they never reopen one
that is fully processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from gatebook.distributed.joins import join_dimension, join_skewed_lookup
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.file_names import server_label
from gatebook.functions.times import to_event_date
from gatebook.operators.servers import MANAGED, flag_platform
from gatebook.schemas import (
    DAY,
    EVENT_KEY,
    FILE_KEY,
    INT,
    LONG,
    LONGS,
    RAW_EVENTS,
    TEXT,
    schema,
)
from gatebook.sources.folders import Folder
from gatebook.sources.table import Days, TableLayout, Table, date_partition_filter

_MANIFEST_SCHEMA = schema(
    server_name=TEXT, file_name=TEXT, delivery=INT, n_rows=LONG, offsets=LONGS
)
_LANDING_SCHEMA = schema(
    RAW_EVENTS, delivery=INT, server=TEXT, event_date=DAY, part=TEXT
)
_DAY_PARTITION_KEY = ["server_name", "event_date"]
# Size of a row's numeric and timestamp columns, and target bytes per task for one server and date.
_FIXED_ROW_BYTES = 32
_TASK_BYTES = 128_000_000


@dataclass(frozen=True)
class FileLimits:
    """Maximum uncompressed bytes per file, for managed servers and for all other servers.

    A file can exceed its limit only if it contains a row larger than half the limit.
    """

    managed: int = 25_000_000
    other: int = 2_000_000


class LandingArea:
    """Stores deliveries unchanged, including duplicates and malformed XML.

    If ``servers`` is omitted, no server is treated as managed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: FileLimits = FileLimits(),
        servers: DataFrame | None = None,
    ):
        self._spark = spark
        self._limits = limits
        self._servers = servers
        self._events = f"{path}/events"
        self._ledger = Table(spark, f"{path}/ledger", TableLayout(_MANIFEST_SCHEMA))

    def land(self, raw_events: DataFrame) -> None:
        """Write a delivery, skipping events already landed by an earlier one."""
        if self._ledger.exists():
            existing_events = self.read_holders(
                self._deliveries_of(raw_events.select(*FILE_KEY).distinct())
            )
            raw_events = join_skewed_lookup(
                raw_events,
                existing_events.select(*EVENT_KEY).distinct(),
                EVENT_KEY,
                "left_anti",
            )
            self._ledger.append_if_any(self._write_delivery(raw_events))
        else:
            self._ledger.append(self._write_delivery(raw_events))

    def remove(self, trace_files: DataFrame) -> None:
        """Remove all events of ``trace_files`` from the landing area.

        Affected deliveries are rewritten without them; the originals become ``superseded_folders``.
        """
        affected_ids = self._deliveries_of(trace_files)
        if affected_ids:
            events = self.read_holders(affected_ids)
            file_keys = trace_files.select(*FILE_KEY)
            rewritten_entries = self._write_delivery(
                join_dimension(events, file_keys, FILE_KEY, "left_anti")
            )
            unaffected_entries = self._entries().filter(
                ~col("delivery").isin(affected_ids)
            )
            self._ledger.replace(unaffected_entries.unionByName(rewritten_entries))

    def read(
        self, server_name: str | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read landed events, pruning partitions by ``server_name`` and ``days`` if given."""
        df = self._scan(_collect_delivery_ids(self._entries()))
        if days is not None:
            df = df.filter(date_partition_filter(days))
        if server_name is not None:
            df = df.filter(
                col("server").eqNullSafe(_encode_partition_value(lit(server_name)))
            )
        return df.select(*RAW_EVENTS.names)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read landed events as a stream. Events rewritten by a later ``remove`` are re-emitted."""
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        df = self._spark.readStream.load(
            self._events, "parquet", _LANDING_SCHEMA, **options
        )
        return df.filter(~col("delivery").isin(self._superseded())).select(
            *RAW_EVENTS.names
        )

    def blocks(self) -> DataFrame:
        """Return each block's position from the ledger, with its delivery ID as ``holder``."""
        offset = explode("offsets").alias("file_offset")
        return self._entries().select(
            *FILE_KEY, offset, col("delivery").alias("holder")
        )

    def read_holders(self, delivery_ids: Sequence[int]) -> DataFrame:
        """Read the given deliveries without listing or opening any others."""
        return self._scan(delivery_ids).select(*RAW_EVENTS.names)

    def trace_files(self) -> DataFrame:
        """Return each landed trace file and its row count (``n_rows``) from the ledger."""
        return self._entries().groupBy(*FILE_KEY).agg(F.sum("n_rows").alias("n_rows"))

    def manifest(self) -> DataFrame:
        """Summarize landed events by server and date."""
        return (
            self.read()
            .groupBy("server_name", to_event_date("timestamp_utc"))
            .agg(
                server_label(col("server_name")).alias("server_label"),
                count("*").alias("n_rows"),
                count_distinct("file_name", "file_offset", "event_seq").alias(
                    "n_events"
                ),
                zeroifnull(F.sum(length("event_data"))).alias("xml_chars"),
                F.min("timestamp_utc").alias("first_ts"),
                F.max("timestamp_utc").alias("last_ts"),
            )
        )

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need, for cleanup by a retention policy."""
        return [
            f"{self._events}/delivery={delivery_id}"
            for delivery_id in self._superseded()
        ]

    def _entries(self) -> DataFrame:
        if not self._ledger.exists():
            raise FileNotFoundError(f"nothing has been landed in {self._events}")
        return self._ledger.read()

    def _written(self) -> list[int]:
        matches = Folder(self._spark, self._events).matching(r"delivery=(\d+)")
        return sorted(int(match[1]) for match in matches)

    def _superseded(self) -> list[int]:
        """List superseded delivery IDs. Skip IDs past the ledger's latest; they may be mid-write."""
        live_ids = {*_collect_delivery_ids(self._entries())}
        return [
            n
            for n in self._written()
            if n not in live_ids and n < max(live_ids, default=0)
        ]

    def _deliveries_of(self, trace_files: DataFrame) -> list[int]:
        return _collect_delivery_ids(
            self._entries().join(trace_files, FILE_KEY, "left_semi")
        )

    def _scan(self, delivery_ids: Sequence[int]) -> DataFrame:
        if not delivery_ids:
            return self._spark.range(0).to(_LANDING_SCHEMA).limit(0)
        reader = self._spark.read.schema(_LANDING_SCHEMA).option(
            "basePath", self._events
        )
        return reader.parquet(
            *[f"{self._events}/delivery={delivery_id}" for delivery_id in delivery_ids]
        )

    def _write_delivery(self, raw_events: DataFrame) -> DataFrame:
        """Write a new delivery and return its ledger entries, one per part and trace file."""
        delivery_id = max(self._written(), default=0) + 1
        partitioned_df = self._in_parts(raw_events).withColumn(
            "server", _encode_partition_value(col("server_name"))
        )
        partitioned_df.select(
            *RAW_EVENTS.names, "server", "event_date", "part"
        ).write.parquet(
            f"{self._events}/delivery={delivery_id}",
            partitionBy=["server", "event_date", "part"],
        )
        entries = (
            self._scan([delivery_id])
            .groupBy(*FILE_KEY, "delivery", "event_date", "part")
            .agg(
                count("*").alias("n_rows"), collect_set("file_offset").alias("offsets")
            )
        )
        return checkpoint(entries.select(*_MANIFEST_SCHEMA.names))

    def _in_parts(self, raw_events: DataFrame) -> DataFrame:
        """Add ``event_date`` and ``part`` (the output file), salting large daily partitions."""
        string_sizes = [
            zeroifnull(octet_length(name)) for name in (*FILE_KEY, "event_data")
        ]
        row_size = sum(string_sizes, lit(_FIXED_ROW_BYTES)).alias("size")
        sized_df = raw_events.select(
            *RAW_EVENTS.names, to_event_date("timestamp_utc"), row_size
        )

        daily_stats = sized_df.groupBy(*_DAY_PARTITION_KEY).agg(
            ceil(F.sum("size") / _TASK_BYTES).alias("n_slices"),
            F.max("size").alias("largest"),
        )
        size_limit = lit(self._limits.other)
        if self._servers is not None:
            daily_stats = flag_platform(
                daily_stats, self._servers, MANAGED, "is_managed"
            )
            size_limit = when(col("is_managed"), self._limits.managed).otherwise(
                size_limit
            )
        # Leave headroom in each file for the largest row in the daily partition.
        daily_stats = daily_stats.withColumn(
            "room", greatest(size_limit - col("largest"), size_limit / 2)
        )

        salted_df = join_dimension(
            sized_df, checkpoint(daily_stats), _DAY_PARTITION_KEY
        ).withColumn("slice", pmod(xxhash64("file_name", "file_offset"), "n_slices"))
        # Spread even small deliveries across all tasks, since opening files dominates their cost.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        window = Window.partitionBy(*_DAY_PARTITION_KEY, "slice").orderBy(*EVENT_KEY)
        preceding_bytes = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        part_id = concat_ws(
            "-", "slice", floor(zeroifnull(preceding_bytes) / col("room"))
        )
        return salted_df.repartition(
            num_partitions, *_DAY_PARTITION_KEY, "slice"
        ).withColumn("part", part_id)


def _collect_delivery_ids(entries: DataFrame) -> list[int]:
    return sorted(
        delivery_id
        for (delivery_id,) in entries.select("delivery").distinct().collect()
    )


def _encode_partition_value(server_name: Column) -> Column:
    # Some file systems only support ASCII paths. Spark reads an empty partition value back as null.
    return nullif(url_encode(server_name), lit(""))
