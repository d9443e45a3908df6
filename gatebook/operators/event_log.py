"""Deduplication of event tables, such as the failed-login log, by event key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from gatebook.schemas import EVENT_KEY


def compact_failure_log(failures: DataFrame) -> DataFrame:
    """Deduplicate by event key, recording the number of input rows per key in ``copies``.

    Duplicates can differ, e.g. when a database was renamed between two reads. The minimum row
    across all columns is kept, with null XML sorted last, so input order does not matter.
    """
    value_cols = [name for name in failures.columns if name not in EVENT_KEY]
    sort_cols: list[Column | str] = [
        name for name in value_cols if name != "event_data"
    ]
    if "event_data" in value_cols:
        sort_cols += [col("event_data").isNull().alias("lacks_document"), "event_data"]
    deduplicated = failures.groupBy(*EVENT_KEY).agg(
        F.min(struct(*sort_cols)).alias("kept"), count("*").alias("copies")
    )
    return deduplicated.select(
        *EVENT_KEY, *[f"kept.{name}" for name in value_cols], "copies"
    )


def deduplicate_failures(failures: DataFrame) -> DataFrame:
    """Deduplicate like ``compact_failure_log``, without reading or shuffling the XML payload."""
    return compact_failure_log(failures.drop("event_data")).drop("copies")
