"""Read and write trace event exports as Parquet, JSON Lines or CSV, without schema inference."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatebook.schemas import EVENT_KEY, FILE_KEY, RAW_EVENTS

FORMATS = ("parquet", "json", "csv")

# Gzip and multiline CSV files are not splittable, so cap the file size.
MAX_ROWS_PER_FILE = 250_000

_FILE_PATH = "_metadata.file_path"
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Event XML is highly repetitive, so uncompressed text is over ten times larger.
_TEXT_OPTIONS = {**_TIME_FORMAT, "compression": "gzip"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TEXT_OPTIONS,
    "csv": {**_TEXT_OPTIONS, **_CSV_DIALECT},
}


class Export:
    """An export source for incremental runs, which skip the XML of fully processed files.

    Unlike a landing area, an export has no index, so each run still scans all event positions.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._rows = _load(spark, path, file_format)

    def blocks(self) -> DataFrame:
        """Return each row's block position, with its export file path as ``holder``."""
        return self._rows.select(
            *FILE_KEY, "file_offset", col(_FILE_PATH).alias("holder")
        )

    def read_holders(self, file_paths: Sequence[str]) -> DataFrame:
        """Read the given export files without opening any others."""
        return repartition_small_scan(
            self._rows.filter(col(_FILE_PATH).isin(list(file_paths)))
        )


def write_events(
    raw_events: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Append ``raw_events`` to an export directory so they round-trip through ``read_events``.

    JSON Lines and CSV are gzip-compressed. The directory may also contain uncompressed files.
    """
    writer = raw_events.select(*RAW_EVENTS.names).write.option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    writer.save(
        path,
        file_format,
        mode="append",
        **_WRITE_OPTIONS[_validate_format(file_format)],
    )


def read_events(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an export. A missing path or malformed record raises instead of yielding no rows."""
    return repartition_small_scan(_load(spark, path, file_format))


def read_event_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an export as a stream that picks up new files, oldest first."""
    options = _read_options(file_format)
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    return spark.readStream.load(
        _to_glob_pattern(path), file_format, RAW_EVENTS, **options
    )


def repartition_small_scan(df: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Repartition a small scan by ``keys`` so that XML parsing uses all cores.

    Exports are highly compressed, so even a few input splits can take minutes to parse. A scan
    with enough splits is returned unchanged to avoid shuffling the XML of large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _load(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return spark.read.load(path, file_format, RAW_EVENTS, **_read_options(file_format))


def _read_options(file_format: str) -> dict[str, str]:
    fail_fast = {"mode": "FAILFAST"}
    # By default Spark reads a quoted empty value as null. Use a null marker that never occurs in
    # the data so that only unquoted empty values become null.
    csv_options = {
        **fail_fast,
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return {"parquet": {}, "json": fail_fast, "csv": csv_options}[
        _validate_format(file_format)
    ]


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown export format {file_format!r}; expected one of {FORMATS}"
        )
    return file_format


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``. Streaming reads accept a single file only as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return parent + separator + "{" + name.replace(",", "[,]") + "}"
