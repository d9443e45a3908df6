"""What becomes of each event. The broken ones are made up for the tests."""

from gatebook.operators import shred, triage
from gatebook.operators.program_rules import ProgramRule
from gatebook.operators.staging import stage_first_daily_logins
from tests.builders import (
    at,
    column,
    databases,
    event_xml,
    failure_xml,
    login_xml,
    raw_events,
    raw_row,
    rows,
)

NOON = at(1, 12)


def test_every_event_is_accepted_rejected_or_filtered(spark):
    cases = [
        (login_xml(NOON), "login", None),
        (login_xml(NOON, username=None, client_hostname=""), "login", None),
        (login_xml(NOON, client_app_name="📈" * 128), "login", None),
        (login_xml(NOON, client_app_name="DatabaseMail - " + "x" * 500), "login", None),
        (login_xml(NOON, client_app_name="x" * 128 + " "), "login", "too_long"),
        (
            login_xml(NOON, client_app_name="x" * 129, nt_username=None),
            "login",
            "missing_value",
        ),
        (
            login_xml(NOON, database_id=99, nt_username=None),
            "login",
            "unknown_database",
        ),
        (login_xml("never", database_id=99), "login", "bad_time"),
        (login_xml("never", is_cached="True"), None, None),
        (failure_xml(NOON, address="1" * 48, state=255), "failure", None),
        (failure_xml(NOON, address="1" * 49), "failure", "too_long"),
        (
            failure_xml(NOON, message="Login failed. [CLIENT: ::1]"),
            "failure",
            "missing_value",
        ),
        (failure_xml(NOON, destination="USER"), None, None),
        (failure_xml(NOON, destination=None), None, None),
        (failure_xml(NOON, state=1), None, None),
        (failure_xml(NOON, state=70_000), None, None),
        (failure_xml(NOON, severity=16), None, None),
        (failure_xml(NOON, error_number=229), None, None),
        (event_xml("logout", NOON, {}, {}), None, None),
        (login_xml(NOON)[:-3], "unreadable", "bad_xml"),
        (None, "unreadable", "bad_xml"),
    ]
    triaged_df = triage.triage_all(
        raw_events(spark, *[case[0] for case in cases]), databases(spark)
    )
    expected = [(offset, *case[1:]) for offset, case in enumerate(cases)]
    assert rows(triaged_df, "file_offset", "event_kind", "reject_reason") == expected


def test_first_matching_program_rule_takes_precedence(spark):
    raw_df = raw_events(
        spark,
        login_xml(NOON, client_app_name="JOB_17", client_hostname="batch-1"),
        login_xml(NOON, client_app_name="jobs", client_hostname="batch-1"),
        login_xml(NOON, client_app_name="DatabaseMail - 4"),
    )
    rules = [
        ProgramRule("client_app_name", "job_", "job"),
        ProgramRule("client_hostname", "batch", "b"),
    ]
    cleaned_df = triage.clean_logins(raw_df, databases(spark), rules)
    assert rows(cleaned_df, "file_offset", "program_name") == [
        (0, "job"),
        (1, "b"),
        (2, "DatabaseMail - 4"),
    ]


def test_failed_logins_preserve_program_name_and_raw_xml(spark):
    raw_xml = failure_xml(NOON, "Bo ", client_app_name="DatabaseMail - 4")
    failed_logins_df = triage.extract_failed_logins(
        raw_events(spark, raw_xml), databases(spark)
    )
    assert rows(
        failed_logins_df, "program_name", "login_name", "client_address", "event_data"
    ) == [("DatabaseMail - 4", "Bo ", "192.0.2.7", raw_xml)]


def test_removes_duplicates_but_keeps_distinct_event_seq(spark):
    record = raw_row(login_xml(NOON))
    raw_df = raw_events(spark, record, record, record | {"event_seq": 1})
    assert column(shred.shred_logins(raw_df), "event_seq") == [0, 1]


def test_staging_groups_by_raw_values_before_cleaning(spark):
    raw_df = raw_events(
        spark,
        login_xml(at(1, 9), client_hostname="HOST-1 "),
        login_xml(at(1, 9)),
        login_xml(at(2)),
        login_xml(at(1, 9), client_app_name="DatabaseMail - 1"),
        login_xml(at(1, 10), client_app_name="DatabaseMail - 2"),
        login_xml(at(1, 9), username=None),
        login_xml(at(1, 10), username=""),
    )
    staged_df = stage_first_daily_logins(triage.triage_logins(raw_df, databases(spark)))
    assert column(staged_df, "file_offset") == [0, 2, 3, 4, 5, 6]
