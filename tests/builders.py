"""Builders for small test inputs. All servers, accounts, addresses and messages are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatebook import schemas
from gatebook.sources.dataset import Catalog

SERVER = "srv1"
REASON = "Reason: The supplied password was not accepted for this login."

_DEFAULT_ACTIONS = {
    "client_hostname": "host-1",
    "client_app_name": "app",
    "username": "ana",
    "nt_username": "",
    "session_nt_username": "",
    "database_id": "5",
}
_DEFAULT_NAMES = {
    "server_name": SERVER,
    "host_name": "host-1",
    "program_name": "app",
    "database_name": "sales",
    "nt_user_name": "",
    "login_name": "ana",
    "original_login_name": "",
}


def at(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a datetime relative to 2024-01-01, which is day 1."""
    offset = timedelta(day - 1, second, microsecond, minutes=minute, hours=hour)
    return datetime(2024, 1, 1) + offset


def create_df(spark, schema, records):
    """Create a DataFrame from dicts or tuples. Missing keys become null; extra keys are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, records), schema)


def arrow_table(schema, records):
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def column(df, name):
    return [value for (value,) in rows(df, name)]


def to_multiset(records):
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in record
        )
        for record in records
    )


def event_xml(name, time, data, actions):
    """Build event XML in the format the servers emit. Fields set to None are omitted."""

    def render_fields(tag, fields):
        for field, value in fields.items():
            if value is not None:
                element = "text" if field == "destination" else "value"
                yield f'<{tag} name="{field}"><{element}>{escape(str(value))}</{element}></{tag}>'

    timestamp = f"{time.isoformat()}Z" if isinstance(time, datetime) else time
    attribute = "" if timestamp is None else f' timestamp="{timestamp}"'
    body = "".join([*render_fields("data", data), *render_fields("action", actions)])
    return f'<event name="{name}"{attribute}>{body}</event>'


def login_xml(time, is_cached="false", is_dac="false", **actions):
    return event_xml(
        "login",
        time,
        {"is_cached": is_cached, "is_dac": is_dac},
        _DEFAULT_ACTIONS | actions,
    )


def failure_xml(time, login="ana", address="192.0.2.7", **fields):
    data = {
        "error_number": 18456,
        "severity": 14,
        "state": 8,
        "destination": "BUFFER,ERRORLOG",
        "message": f"Login failed for user '{login}'. {REASON} [CLIENT: {address}]",
    }
    actions = {
        name: fields.pop(name, value) for name, value in _DEFAULT_ACTIONS.items()
    }
    return event_xml("error_reported", time, data | fields, actions)


def trace_file(feed, file_number, server=SERVER):
    return f"{feed}_{server}_20240101__0_{1000 + file_number}.xel"


def raw_row(
    event_data, offset=0, file=1, feed="logins", time=None, server=SERVER, seq=0
):
    return {
        "server_name": server,
        "file_name": trace_file(feed, file, server),
        "file_offset": offset,
        "event_seq": seq,
        "timestamp_utc": time or at(file, second=offset),
        "event_data": event_data,
    }


def raw_events(spark, *records):
    """Create raw events from ``raw_row`` dicts or XML strings. Strings use their index as offset."""
    raw_rows = [
        record if isinstance(record, dict) else raw_row(record, offset)
        for offset, record in enumerate(records)
    ]
    return create_df(spark, schemas.RAW_EVENTS, raw_rows)


def databases(spark):
    return create_df(
        spark, schemas.DATABASES, [(SERVER, 5, "sales"), ("srv2", 5, "sales")]
    )


def target_xml(file_name):
    return f'<EventFileTarget><Buffers logged="1"/><File name="{file_name}"/></EventFileTarget>'


def catalog(spark, active_file=2):
    """Build a catalog for one server with both feeds, each writing to file number ``active_file``."""
    feeds = (schemas.LOGIN_FEED, schemas.FAILURE_FEED)
    targets = [
        (SERVER, feed, target_xml(trace_file(feed, active_file))) for feed in feeds
    ]
    return Catalog(
        create_df(
            spark, schemas.CAPTURE_SESSIONS, [(SERVER, feed, feed) for feed in feeds]
        ),
        create_df(spark, schemas.CAPTURE_TARGETS, targets),
        databases(spark),
    )


def connection(first_seen, last_seen=None, **overrides):
    timestamps = {"first_seen": first_seen, "last_seen": last_seen or first_seen}
    return _DEFAULT_NAMES | {"is_dac": False, "fingerprint": 0} | timestamps | overrides


def connections(spark, *records):
    return create_df(spark, schemas.CONNECTIONS, records)


def event(time, **fields):
    """Build a clean login or stored failure record. The DataFrame builders add its file position."""
    defaults = {"is_dac": False, "client_address": "192.0.2.7", "succeeded": True}
    return (
        _DEFAULT_NAMES
        | defaults
        | {"event_ts": time, "event_date": time.date()}
        | fields
    )


def logins(spark, *records):
    """Create a DataFrame of clean logins, also usable as login attempts when ``succeeded`` is set."""
    login_schema = schemas.schema(
        schemas.IDENTITY_FIELDS,
        file_name=schemas.TEXT,
        file_offset=schemas.LONG,
        event_seq=schemas.LONG,
        event_ts=schemas.TIME,
        event_date=schemas.DAY,
        succeeded=schemas.FLAG,
    )
    return create_df(spark, login_schema, with_file_positions(records))


def failures(spark, *records):
    return create_df(spark, schemas.FAILURES, with_file_positions(records))


def with_file_positions(records):
    return [
        {"file_name": "trace.xel", "file_offset": offset, "event_seq": 0} | record
        for offset, record in enumerate(records)
    ]
