"""Shared helpers for loading query inputs and combining results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatebook.distributed.workspace import new_scratch_folder
from gatebook.operators import triage
from gatebook.operators.shred import LOGIN_EVENT
from gatebook.operators.staging import stage_first_daily_logins
from gatebook.operators.trace_files import active_trace_files
from gatebook.plans.install import adopt
from gatebook.schemas import EVENT_KEY
from gatebook.sources.dataset import Dataset
from gatebook.sources.store import Store


def create_temp_store(spark: SparkSession, **tables: DataFrame) -> Store:
    """Create a store in the shared scratch folder, seeded with copies of the given tables."""
    store = Store.at(spark, new_scratch_folder(spark, "store"))
    adopt(store, **tables)
    return store


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union tables by column name, adding ``source`` and filling missing columns with null."""
    tagged_dfs = [df.withColumn("source", lit(name)) for name, df in tables.items()]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    other_columns = sorted(
        combined_df.drop("source", *EVENT_KEY).columns,
        key=lambda name: name == "is_new",
    )
    return combined_df.select("source", *EVENT_KEY, *other_columns)


def load_active_files(data: Dataset) -> DataFrame:
    """Load the active trace file for each server and feed."""
    catalog = data.catalog
    return active_trace_files(catalog.sessions, catalog.targets)


def load_distinct_logins(data: Dataset) -> DataFrame:
    """Load cleaned, deduplicated logins."""
    return triage.clean_logins(data.raw_events, data.databases)


def load_logins_with_duplicates(data: Dataset) -> DataFrame:
    """Load cleaned logins without deduplicating, avoiding a shuffle when counts are not needed."""
    return triage.clean_logins_with_duplicates(data.raw_events, data.databases)


def staged_logins(data: Dataset) -> DataFrame:
    """Load the first login per client combination and day."""
    raw_logins = triage.prefilter_events(data.raw_events, LOGIN_EVENT)
    return stage_first_daily_logins(triage.triage_logins(raw_logins, data.databases))


def load_login_attempts(data: Dataset) -> DataFrame:
    """Load both successful and failed logins."""
    return triage.extract_login_attempts(data.raw_events, data.databases)
