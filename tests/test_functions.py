"""Column expressions, case by case. All messages and addresses are made up for the tests."""

import hashlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, unix_micros

from gatebook.functions import addresses, file_names, messages, text, times
from gatebook.functions.identity import identity_fingerprint
from tests.builders import REASON, at, connection, connections, create_df

# This local time does not exist in the test session's time zone because of a DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases, input_type="string"):
        input_df = create_df(
            spark, f"value {input_type}", [(value,) for value in cases]
        )
        actual = input_df.select("value", column_fn(col("value"))).collect()
        assert dict(actual) == cases

    return check_cases


def message(login="ana", reason=REASON, address="192.0.2.7"):
    return f"Login failed for user '{login}'. {reason} [CLIENT: {address}]"


def test_fold_lowercases_and_trims_trailing_spaces(check):
    check(
        text.fold,
        {"Host  ": "host", " É": " é", "a\t": "a\t", "ЖУК": "жук", " ": "", None: None},
    )


def test_is_true(check):
    check(
        text.is_true,
        {"true": True, "TRUE ": True, " true": False, "1": False, None: False},
    )


def test_to_int(check):
    invalid = dict.fromkeys(["", " 5", "5\n", "5.0", "n/a", "2147483648", None])
    check(text.to_int, {"5": 5, "-7": -7, "007": 7, "2147483647": 2**31 - 1, **invalid})


def test_mask_ids(check):
    check(
        text.mask_ids,
        {"job 0f8fad5b-d9cb-469f-a165-70867728950e step 12": "job # step #"},
    )


def test_message_login_name(check):
    cases = {
        message(): "ana",
        message("CORP\\bo "): "CORP\\bo ",
        message(""): "",
        message("o'neil"): "o",
        message("📈" * 149): "📈" * 149,
        message("x" * 150): None,
        "After a long\npreamble, 'early': LOGIN FAILED FOR 'ana'": "ana",
        "After a long\npreamble, 'early': LOGIN FAILED 'ana'": "early",
        "Fehler bei der Anmeldung als 'ana'.": "ana",
        "x" * 16 + "'a' 'b'": "a",
        "x" * 15 + "'a' 'b'": " ",
        "Login failed. The domain is not trusted.": None,
        None: None,
    }
    check(messages.message_login_name, cases)


def test_message_client_address(check):
    cases = {
        message(): "192.0.2.7",
        message() + "  ": "192.0.2.7",
        message(address="<local machine>"): "<local machine>",
        message(address="[::1]"): "[::1]",
        message(address=""): "",
        message("a [CLIENT: 10.0.0.1]"): "192.0.2.7",
        message(reason="x" * 5_000): "192.0.2.7",
        message() + "\n": None,
        message().lower(): None,
        None: None,
    }
    check(messages.message_client_address, cases)


def test_positional_client_address(check):
    oversized_message = message(reason="x" * 230)
    cases = {
        message(): "192.0.2.7",
        message(address="2001:db8::1"): "2001:db8::1",
        message("x", reason=""): "192.0.2.7",
        message(reason="Reason: Locked."): "Locked. [CLIENT: 192.0.2.7",
        oversized_message: oversized_message[1:51],
        "Login failed for user 'ana'.": "ogin failed for user 'ana'.",
        None: None,
    }
    check(messages.positional_client_address, cases)


def test_address_classification(check):
    other_cases = dict.fromkeys(
        ["10.0.0.256", "10.0.0.01", "10.0.0.1 ", "a:b", "::g", ""], "other"
    )
    cases = {
        "10.0.0.0": "ipv4",
        "::FFFF:1.2.3.4": "ipv6",
        "<local machine>": "local",
        **other_cases,
    }
    check(addresses.address_kind, cases)
    check(addresses.subnet, {"10.1.2.3": "10.1.2.0/24", "::1": ""})
    check(
        addresses.is_internal, {"172.31.0.1": True, "172.32.0.1": False, "10.x": False}
    )


def test_file_names(check):
    check(
        file_names.trace_file_root,
        {"a_1__0_2.xel": "a_1_", "a__b__0.xel": "a_", "a_b.xel": ""},
    )
    check(file_names.server_label, {"db\\one": "db_one", "db.zone.example": "db"})


def test_parse_event_time(check):
    invalid = [
        "2024-02-30T00:00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:000Z",
        "2024",
        "",
        None,
    ]
    cases = {
        "2024-01-01T08:00:00Z": at(1, 8),
        "2024-01-01T08:00:00.12Z": at(1, 8, microsecond=120_000),
        "2024-01-01T23:59:59.9999999Z": at(2, microsecond=-1),
        "2024-03-10T02:30:00Z": DST_GAP_TIME,
        **dict.fromkeys(invalid),
    }
    check(times.parse_event_time, cases)


def test_legacy_time(check):
    rounding_cases = {
        0: 0,
        991: 990,
        992: 993,
        994: 993,
        995: 997,
        998: 997,
        999: 1000,
        1.666: 0,
        1.667: 3,
    }
    last_second = at(2, second=-1)
    cases = {
        last_second
        + timedelta(milliseconds=input_ms): last_second
        + timedelta(milliseconds=expected_ms)
        for input_ms, expected_ms in rounding_cases.items()
    }
    check(times.legacy_time, cases, "timestamp_ntz")


def test_time_arithmetic_ignores_session_time_zone(check):
    timestamps = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1, 5, 5),
    ]
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    check(
        lambda time: times.period_start(time, timedelta(hours=1)),
        hour_starts,
        "timestamp_ntz",
    )
    epoch_micros = {
        ts: (ts - datetime(1970, 1, 1)) // times.MICROSECOND for ts in timestamps
    }
    check(
        lambda time: unix_micros(times.to_instant(time)), epoch_micros, "timestamp_ntz"
    )


def test_aware_datetimes_are_converted_to_utc():
    assert times.as_utc(at(1, 12).replace(tzinfo=timezone(timedelta(hours=2)))) == at(
        1, 10
    )


def test_fingerprint_is_md5_prefix_of_normalized_identity(spark):
    row = connection(at(1), host_name="Büro ", login_name="ANA", is_dac=True)
    digest = hashlib.md5("büro|app|sales||ana||1".encode()).hexdigest()
    assert connections(spark, row).select(identity_fingerprint()).first()[0] == int(
        digest[:8], 16
    )
