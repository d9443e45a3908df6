"""Classify each raw event as accepted, rejected with a reason, or filtered out.

The ``triage_*`` operators keep every row and add the output and triage columns. ``event_kind``
is ``login``, ``failure`` or ``unreadable``, or null for an irrelevant event.
``reject_reason`` is null unless the event fails validation. Only failures and rejected events keep
their XML. The other operators select one outcome from a triaged DataFrame, so a job parses once
for all its tables, and a bad record does not affect the rest of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exists,
    isnull,
    length,
    lit,
    when,
)

from gatebook.distributed.columns import with_columns_evaluated_once
from gatebook.distributed.joins import is_broadcastable, join_skewed_lookup
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.messages import message_client_address, message_login_name
from gatebook.functions.text import has_prefix, is_true
from gatebook.functions.times import to_event_date
from gatebook.operators import shred
from gatebook.operators.program_rules import (
    DEFAULT_RULES,
    ProgramRules,
    canonical_program_name,
)
from gatebook.schemas import EVENT_KEY, FAILURES, NAMES, REJECTS

LOGIN = "login"
FAILURE = "failure"
UNREADABLE = "unreadable"
TRIAGE_COLUMNS = ["event_kind", "reject_reason"]

# Maximum column lengths in characters, and the error destination to accept.
MAX_NAME_LENGTH = 128
MAX_ADDRESS_LENGTH = 48
ACCEPTED_DESTINATION = "BUFFER"

_COLUMN_RENAMES = {
    "client_hostname": "host_name",
    "nt_username": "nt_user_name",
    "session_nt_username": "original_login_name",
}
_KIND_SPECIFIC_COLUMNS = ("program_name", "login_name", "client_address")
_TRIAGE_ONLY_COLUMNS = (
    "is_readable",
    "event_name",
    "error_number",
    "severity",
    "message",
)


@dataclass(frozen=True)
class _EventKindSpec:
    """The predicate matching one event kind, and the expressions for its kind-specific columns."""

    label: str
    applies: Column
    program_name: Column
    login_name: Column
    client_address: Column


def resolve_database(events: DataFrame, databases: DataFrame) -> DataFrame:
    """Add ``database_name`` from the catalog of the event's server; null if the id is unknown."""
    join_keys = ["server_name", "database_id"]
    if is_broadcastable(databases):
        return events.join(broadcast(databases), join_keys, "left")
    return join_skewed_lookup(checkpoint(events), databases, join_keys, "left")


def triage_logins(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Classify and validate every row for the inventory."""
    return _triage(
        shred.parse_events(raw, shred.LOGIN_FIELDS), databases, _login_spec(rules)
    )


def triage_failures(raw: DataFrame, databases: DataFrame) -> DataFrame:
    """Classify and validate every row for the failed-login log."""
    return _triage(
        shred.parse_events(raw, shred.FAILURE_FIELDS), databases, _failure_spec()
    )


def triage_all(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Classify and validate both logins and failures in a single pass."""
    fields = list(dict.fromkeys(shred.LOGIN_FIELDS + shred.FAILURE_FIELDS))
    return _triage(
        shred.parse_events(raw, fields), databases, _login_spec(rules), _failure_spec()
    )


def is_filtered() -> Column:
    """Return a predicate matching pooled logins, errors for other destinations and other events."""
    return col("event_kind").isNull()


def is_rejected() -> Column:
    """Return a predicate matching triaged rows that belong in quarantine."""
    return col("reject_reason").isNotNull()


def is_accepted(*kinds: str) -> Column:
    """Return a predicate matching valid triaged rows whose kind is in ``kinds``."""
    return col("event_kind").isin(*kinds) & ~is_rejected()


def select_accepted_logins(triaged: DataFrame) -> DataFrame:
    """Select the valid, unpooled logins. Duplicates are not removed."""
    return triaged.filter(is_accepted(LOGIN)).select(
        *EVENT_KEY,
        *NAMES,
        is_true("is_dac").alias("is_dac"),
        "event_ts",
        to_event_date("event_ts"),
    )


def select_accepted_failures(triaged: DataFrame) -> DataFrame:
    """Select the valid failures in the failed-login log schema. Duplicates are not removed."""
    return triaged.filter(is_accepted(FAILURE)).select(*FAILURES.names)


def rejects(triaged: DataFrame) -> DataFrame:
    """Return the deduplicated rejected events, with their reject reason and XML."""
    return shred.deduplicate_events(
        triaged.filter(is_rejected()).select(*REJECTS.names)
    )


def prefilter_events(raw: DataFrame, *event_names: str) -> DataFrame:
    """Drop rows that can be ruled out without parsing. Use only when no quarantine is written."""
    return shred.skip_pooled_logins(shred.skip_other_events(raw, *event_names))


def clean_logins_with_duplicates(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``clean_logins``, but skip the deduplication shuffle. Use if duplicates are harmless."""
    return select_accepted_logins(
        triage_logins(prefilter_events(raw, shred.LOGIN_EVENT), databases, rules)
    )


def clean_logins(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per valid, unpooled login, with its canonical program and database name."""
    return shred.deduplicate_events(clean_logins_with_duplicates(raw, databases, rules))


def extract_failed_logins(raw: DataFrame, databases: DataFrame) -> DataFrame:
    """Return one row per valid failed login, with the account and address from its message."""
    triaged = triage_failures(prefilter_events(raw, shred.ERROR_EVENT), databases)
    return shred.deduplicate_events(select_accepted_failures(triaged))


def extract_login_attempts(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``clean_logins`` and ``extract_failed_logins`` rows with a ``succeeded`` flag."""
    triaged = triage_all(
        prefilter_events(raw, shred.LOGIN_EVENT, shred.ERROR_EVENT), databases, rules
    )
    accepted = triaged.filter(is_accepted(LOGIN, FAILURE))
    succeeded = (col("event_kind") == LOGIN).alias("succeeded")
    return shred.deduplicate_events(
        accepted.select(*EVENT_KEY, *NAMES, "event_ts", succeeded)
    )


def _login_spec(rules: ProgramRules) -> _EventKindSpec:
    # Exclude pooled logins: they carry no account names, so they cannot identify the user.
    return _EventKindSpec(
        LOGIN,
        applies=shred.is_login() & ~is_true("is_cached"),
        program_name=canonical_program_name(rules),
        login_name=coalesce("username", lit("")),
        client_address=lit(""),
    )


def _failure_spec() -> _EventKindSpec:
    return _EventKindSpec(
        FAILURE,
        applies=shred.is_failed_login()
        & has_prefix("destination", ACCEPTED_DESTINATION),
        program_name=col("client_app_name"),
        login_name=message_login_name(col("message")),
        client_address=message_client_address(col("message")),
    )


def _triage(
    events: DataFrame, databases: DataFrame, *specs: _EventKindSpec
) -> DataFrame:
    def build_kind_column(name: str) -> Column:
        cases = [
            when(col("event_kind") == spec.label, getattr(spec, name)) for spec in specs
        ]
        return coalesce(*cases)

    kind_cases = [when(spec.applies, spec.label) for spec in specs]
    event_kind = coalesce(*kind_cases, when(~col("is_readable"), UNREADABLE))
    enriched = (
        resolve_database(
            with_columns_evaluated_once(events, event_kind=event_kind), databases
        )
        .withColumns({name: build_kind_column(name) for name in _KIND_SPECIFIC_COLUMNS})
        .withColumnsRenamed(_COLUMN_RENAMES)
        .drop(*_TRIAGE_ONLY_COLUMNS)
    )
    retained_xml = when(is_rejected() | is_accepted(FAILURE), col("event_data"))
    return with_columns_evaluated_once(
        enriched, reject_reason=_reject_reason()
    ).withColumn("event_data", retained_xml)


def _reject_reason() -> Column:
    names = array(*NAMES)
    address = col("client_address")
    has_long_name = exists(names, lambda name: length(name) > MAX_NAME_LENGTH)
    return (
        when(is_filtered(), None)
        .when(col("event_kind") == UNREADABLE, "bad_xml")
        .when(isnull("event_ts"), "bad_time")
        .when(isnull("database_name"), "unknown_database")
        .when(exists(names, isnull) | address.isNull(), "missing_value")
        .when(has_long_name | (length(address) > MAX_ADDRESS_LENGTH), "too_long")
    )
