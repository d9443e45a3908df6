"""Queries for each pipeline stage between the raw events and the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from gatebook.distributed.workspace import new_scratch_folder
from gatebook.functions import messages
from gatebook.functions.times import to_event_date, legacy_time
from gatebook.operators import shred, triage
from gatebook.plans import loading, maintenance
from gatebook.queries import inputs
from gatebook.schemas import EVENT_KEY
from gatebook.sources.dataset import Dataset, Source


def shred_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the XML of login events into typed columns."""
    return shred.shred_logins(Dataset.of(spark, source).raw_events)


def shred_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the XML of failed-login events into typed columns."""
    return shred.shred_failures(Dataset.of(spark, source).raw_events)


def clean_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid, unpooled logins with normalized program names and resolved databases."""
    return inputs.load_distinct_logins(Dataset.of(spark, source))


def rejected_events(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine events that cannot be stored and return them with their reject reasons."""
    data = Dataset.of(spark, source)
    store = inputs.create_temp_store(spark)
    loading.quarantine(triage.triage_all(data.raw_events, data.databases), store)
    return store.rejects.read()


def first_login_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first login per client combination and day, cleaned and fingerprinted."""
    return inputs.staged_logins(Dataset.of(spark, source))


def staged_logins_sorted(spark: SparkSession, source: Source) -> DataFrame:
    """Export each server's staged logins in time order, and read the export back."""
    staged_logins = inputs.staged_logins(Dataset.of(spark, source))
    return maintenance.export_staged_logins(
        staged_logins, new_scratch_folder(spark, "staged")
    )


def parse_failure_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the login name and client address from each failed-login message."""
    message = col("message")
    return shred_failures(spark, source).select(
        *EVENT_KEY,
        messages.message_login_name(message).alias("login_name"),
        messages.message_client_address(message).alias("client_address"),
    )


def parse_failure_messages_positional(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each failure's address with legacy positional parsing and flag incorrect results."""
    message = col("message")
    addresses = shred_failures(spark, source).select(
        *EVENT_KEY,
        messages.positional_client_address(message).alias("positional_address"),
        messages.message_client_address(message).alias("client_address"),
    )
    return addresses.withColumn(
        "differs", ~equal_null("positional_address", "client_address")
    )


def legacy_event_times(spark: SparkSession, source: Source) -> DataFrame:
    """Round login timestamps to legacy precision and flag those that round into the next day."""
    timestamps = (
        shred_logins(spark, source)
        .filter(col("event_ts").isNotNull())
        .select(
            *EVENT_KEY,
            "event_ts",
            legacy_time(col("event_ts")).alias("legacy_ts"),
            to_event_date("event_ts"),
        )
    )
    return timestamps.withColumn(
        "crosses_day", col("legacy_ts").cast("date") > col("event_date")
    )
