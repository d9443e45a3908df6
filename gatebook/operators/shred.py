"""Parse raw event XML into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gatebook.distributed.columns import with_columns_evaluated_once
from gatebook.distributed.duplicates import drop_wide_duplicates
from gatebook.functions.documents import (
    EventField,
    starts_with_event_field,
    extract_event_fields,
    may_be_event,
)
from gatebook.functions.text import to_int
from gatebook.functions.times import parse_event_time
from gatebook.schemas import EVENT_KEY

# What the capture sessions record: event names, the failed-login error, and the context fields.
LOGIN_EVENT = "login"
ERROR_EVENT = "error_reported"
FAILED_LOGIN_SEVERITY = 14
FAILED_LOGIN_ERROR = 18456
CONTEXT_FIELDS = (
    EventField("action", "client_hostname"),
    EventField("action", "client_app_name"),
    EventField("action", "username"),
    EventField("action", "nt_username"),
    EventField("action", "session_nt_username"),
    EventField("action", "database_id"),
)
STATE_FIELD = EventField("data", "state")
POOLED_FIELD = EventField("data", "is_cached")
LOGIN_FIELDS = (*CONTEXT_FIELDS, EventField("data", "is_dac"), POOLED_FIELD)
FAILURE_FIELDS = (
    *CONTEXT_FIELDS,
    EventField("data", "error_number"),
    EventField("data", "severity"),
    STATE_FIELD,
    EventField("data", "message"),
    EventField("data", "destination", element="text"),
)

_INTEGER_FIELDS = {"database_id", "error_number", "severity", "state"}
_CONTEXT_COLUMNS = [field.name for field in CONTEXT_FIELDS]


def deduplicate_events(events: DataFrame, wide: bool = False) -> DataFrame:
    """Deduplicate on the event key, assuming that rows with the same key are identical.

    Use ``wide`` when scanning events with their XML: it reads the input three times, but shuffles
    only the potential duplicates.
    """
    return (
        drop_wide_duplicates(events, EVENT_KEY)
        if wide
        else events.dropDuplicates(EVENT_KEY)
    )


def parse_events(raw: DataFrame, fields: Sequence[EventField]) -> DataFrame:
    """Add ``is_readable``, ``event_name``, ``event_ts`` and ``fields``. No row is dropped."""
    column_names = ["event_name", "event_ts", *[field.name for field in fields]]
    parsed = with_columns_evaluated_once(
        raw, texts=extract_event_fields(col("event_data"), fields)
    ).selectExpr(
        "* EXCEPT (texts)",
        "texts IS NOT NULL AS is_readable",
        *[f"get(texts, {index}) AS {name}" for index, name in enumerate(column_names)],
    )
    int_columns = {
        f.name: to_int(col(f.name)) for f in fields if f.name in _INTEGER_FIELDS
    }
    return parsed.withColumns(
        {"event_ts": parse_event_time(col("event_ts")), **int_columns}
    )


def skip_other_events(raw: DataFrame, *event_names: str) -> DataFrame:
    """Drop rows that cannot match any of ``event_names``, without parsing the XML."""
    return raw.filter(may_be_event(col("event_data"), event_names))


def skip_pooled_logins(raw: DataFrame) -> DataFrame:
    """Drop rows with null XML and pooled logins that can be detected without parsing."""
    return raw.filter(
        ~starts_with_event_field(col("event_data"), LOGIN_EVENT, POOLED_FIELD, "true")
    )


def is_login() -> Column:
    """Return a predicate matching parsed events that are successful logins."""
    return col("event_name") == LOGIN_EVENT


def is_failed_login() -> Column:
    """Return a predicate matching parsed events that report a failed login.

    State 1 is excluded because it is the copy of the error sent to the client, without the cause.
    """
    return (
        (col("event_name") == ERROR_EVENT)
        & (col("severity") == FAILED_LOGIN_SEVERITY)
        & (col("error_number") == FAILED_LOGIN_ERROR)
        & col("state").between(2, 255)
    )


def shred_logins(raw: DataFrame) -> DataFrame:
    """Return one row per login event, with fields exactly as the server reported them."""
    logins = parse_events(skip_other_events(raw, LOGIN_EVENT), LOGIN_FIELDS).filter(
        is_login()
    )
    return deduplicate_events(
        logins.select(*EVENT_KEY, *_CONTEXT_COLUMNS, "is_dac", "is_cached", "event_ts")
    )


def shred_failures(raw: DataFrame) -> DataFrame:
    """Return one row per failed-login event, with fields exactly as the server reported them."""
    errors = parse_events(skip_other_events(raw, ERROR_EVENT), FAILURE_FIELDS)
    failures = errors.filter(is_failed_login()).select(
        *EVENT_KEY,
        *_CONTEXT_COLUMNS,
        "event_ts",
        "error_number",
        col("state").try_cast("smallint").alias("state"),
        "message",
        "destination",
    )
    return deduplicate_events(failures)
