"""Schemas and keys of the audit tables. All timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
LONGS = ArrayType(LONG)
REAL = DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
DAY = DateType()
TIME = TimestampNTZType()

# Every server has two capture sessions, each with its own trace files and cursor.
LOGIN_FEED = "logins"
FAILURE_FEED = "failures"

FEED_KEY = ["server_name", "feed"]
FILE_KEY = ["server_name", "file_name"]
EVENT_KEY = [*FILE_KEY, "file_offset", "event_seq"]
NAMES = [
    "host_name",
    "program_name",
    "database_name",
    "nt_user_name",
    "login_name",
    "original_login_name",
]
IDENTITY = ["server_name", *NAMES, "is_dac"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT_KEY_FIELDS = schema(
    server_name=TEXT, file_name=TEXT, file_offset=LONG, event_seq=LONG
)
IDENTITY_FIELDS = schema(server_name=TEXT, **dict.fromkeys(NAMES, TEXT), is_dac=FLAG)

RAW_EVENTS = schema(EVENT_KEY_FIELDS, timestamp_utc=TIME, event_data=TEXT)
CAPTURE_SESSIONS = schema(server_name=TEXT, address=TEXT, name=TEXT)
CAPTURE_TARGETS = schema(server_name=TEXT, event_session_address=TEXT, target_data=TEXT)
DATABASES = schema(server_name=TEXT, database_id=INT, database_name=TEXT)
LATER_DATABASES = schema(server_name=TEXT, database_id=LONG, database_name=TEXT)
SERVERS = schema(server_name=TEXT, platform=TEXT, machine_name=TEXT)
SOURCE_REVIEWS = schema(
    review_id=LONG, client_address=TEXT, event_date=DAY, is_attack=FLAG
)

CONNECTIONS = schema(IDENTITY_FIELDS, first_seen=TIME, last_seen=TIME, fingerprint=LONG)
FAILURES = schema(
    EVENT_KEY_FIELDS,
    host_name=TEXT,
    program_name=TEXT,
    nt_user_name=TEXT,
    login_name=TEXT,
    original_login_name=TEXT,
    client_address=TEXT,
    database_name=TEXT,
    event_ts=TIME,
    event_data=TEXT,
)
CURSORS = schema(
    server_name=TEXT, feed=TEXT, timestamp_utc=TIME, file_name=TEXT, file_offset=LONG
)
REJECTS = schema(EVENT_KEY_FIELDS, event_kind=TEXT, reject_reason=TEXT, event_data=TEXT)
INVENTORY_CHANGES = schema(
    IDENTITY_FIELDS,
    change_type=TEXT,
    old_first_seen=TIME,
    old_last_seen=TIME,
    new_first_seen=TIME,
    new_last_seen=TIME,
    run_at=TIME,
)
FIRST_LOGINS = schema(IDENTITY_FIELDS, event_date=DAY, first_login=TIME)

LOGIN_REPORTS = schema(
    run_at=TIME,
    server_name=TEXT,
    cursors_purged=LONG,
    events_read=LONG,
    events_rejected=LONG,
    logins_staged=LONG,
    identities_updated=LONG,
    identities_inserted=LONG,
    cursors_written=LONG,
)
FAILURE_REPORTS = schema(
    run_at=TIME,
    server_name=TEXT,
    cursors_purged=LONG,
    events_read=LONG,
    events_rejected=LONG,
    events_filtered=LONG,
    already_stored=LONG,
    failures_appended=LONG,
    cursors_written=LONG,
)
RUN_LOG = schema(
    run_at=TIME,
    feed=TEXT,
    status=TEXT,
    attempts=INT,
    result_rows=LONG,
    error_message=TEXT,
)
ALERTS = schema(
    run_at=TIME,
    job_name=TEXT,
    subject=TEXT,
    run_by=TEXT,
    error_condition=TEXT,
    error_state=TEXT,
    error_message=TEXT,
)
