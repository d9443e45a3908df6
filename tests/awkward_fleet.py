"""A small fleet, made up for the tests, in which the awkward cases are the common ones.

Names come from tiny sets and times from a coarse grid, so ties, midnights and gaps of exactly a
threshold occur all the time. Some documents are corrupted on purpose.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from gatebook import schemas
from tests import builders as make

TABLE_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "stored_connections": schemas.CONNECTIONS,
    "stored_failures": schemas.FAILURES,
    "cursor_log": schemas.CURSORS,
    "capture_sessions": schemas.CAPTURE_SESSIONS,
    "capture_targets": schemas.CAPTURE_TARGETS,
    "db_catalog": schemas.DATABASES,
    "db_catalog_later": schemas.LATER_DATABASES,
    "server_list": schemas.SERVERS,
    "source_reviews": schemas.SOURCE_REVIEWS,
}

SERVERS = ["alpha", "beta\\ONE", "cloud.zone.example", "müller", "007"]
HOSTS = ["alpha", "Beta ", "cloud", "desk", "DESK", " desk", "", "ноутбук"]
ACCOUNTS = ["ana", "Ana ", "bo", "o'neil", "", "émile", "svc_portal", "📈bot"]
GUESSED_ACCOUNTS = [
    "anna",
    "an",
    "ona",
    "boo",
    "ob",
    "emile",
    "bot",
    "root",
    "sa",
    "guest",
]
PROGRAMS = [
    "Portal API",
    "portal api ",
    "DatabaseMail - 1",
    "databasemail - 2",
    "R&D <1>",
    "r&d <22>",
]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.255",
    "10.0.0.256",
    "10.0.00.1",
    "<local machine>",
    "::1",
    "a:b",
    "",
]
DATABASES = {1: "system", 5: "Sales", 6: "sales ", 7: "Old", 8: "idle"}
LATER_DATABASES = {
    1: "SYSTEM ",
    5: "Old",
    7: "Sales",
    8: "x" * 129,
    99: "New",
    2**40: "far",
}
FEEDS = [schemas.LOGIN_FEED, schemas.FAILURE_FEED]


def write_tables(output_dir, tables):
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make.arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    raw_events = _generate_raw_events(rng)
    return {
        "raw_events": raw_events,
        "stored_connections": _generate_connections(rng),
        "stored_failures": _generate_failures(rng, raw_events),
        "cursor_log": _generate_cursors(rng, raw_events),
        "capture_sessions": [
            (s, feed, feed.title() + " ") for s in SERVERS[:4] for feed in FEEDS
        ],
        "capture_targets": _generate_targets(),
        "db_catalog": [
            (server, database_id, name)
            for server in SERVERS[:4]
            for database_id, name in DATABASES.items()
        ],
        "db_catalog_later": [
            (server, database_id, name)
            for server in (SERVERS[0], *SERVERS[2:])
            for database_id, name in LATER_DATABASES.items()
        ],
        "server_list": [
            ("alpha", "on_premises", "ALPHA"),
            ("beta\\ONE", "On_Premises", "beta"),
            ("cloud.zone.example", "managed", "cloud"),
            ("müller", "managed", " "),
            ("silent", "on_premises", "beta"),
            ("nameless", "managed", None),
        ],
    }


def _random_time(rng, days):
    hour = rng.choice([0, 6, 12, 23])
    minute = rng.choice([0, 2, 5, 15, 30, 60])
    return make.at(
        rng.choice(days), hour, minute, microsecond=rng.choice([0, 0, 0, 1, -1, -1000])
    )


def _biased_choice(rng, default, *alternatives):
    return default if rng.random() < 0.9 else rng.choice(alternatives)


def _generate_raw_events(rng):
    def generate_xml(feed, time, account, host):
        actions = {
            "client_hostname": _biased_choice(rng, host, None, host + " " * 128),
            "client_app_name": _biased_choice(
                rng, rng.choice(PROGRAMS), None, "x" * 128, "x" * 129
            ),
            "session_nt_username": _biased_choice(rng, "", "corp\\svc_bus1", None),
            "database_id": _biased_choice(rng, rng.choice([5, 6]), 1, 99, "n/a", None),
        }
        timestamp = _biased_choice(rng, time, time, None, "2024-02-30T00:00:00Z")
        if feed == schemas.LOGIN_FEED:
            flags = [
                _biased_choice(rng, "false", "true", "True ", "1", None)
                for _ in range(2)
            ]
            xml = make.login_xml(
                timestamp,
                *flags,
                username=_biased_choice(rng, account, None),
                **actions,
            )
        else:
            address = _biased_choice(rng, "10.0.0.1", "1" * 48, "1" * 49, "")
            state = _biased_choice(rng, 8, 1, 2, 255, 256)
            destination = _biased_choice(rng, "buffer", "USER", None)
            xml = make.failure_xml(
                timestamp,
                account,
                address,
                state=state,
                destination=destination,
                **actions,
            )
        return _biased_choice(rng, xml, xml, xml, xml[:-9], "", None)

    events = []
    for seq in range(2500):
        feed, is_hot_key = rng.choice(FEEDS), rng.random() < 0.5
        server = "alpha" if is_hot_key else rng.choice(SERVERS)
        time = _random_time(rng, [15, 16] if is_hot_key else [1, 2, 15, 16, 26, 30])
        client = (
            ("ana", "desk") if is_hot_key else (rng.choice(ACCOUNTS), rng.choice(HOSTS))
        )
        position = rng.choice([0, 512, 2**33]), rng.randrange(7)
        events.append(
            make.raw_row(
                generate_xml(feed, time, *client), *position, feed, time, server, seq
            )
        )
    for seq, time in enumerate([datetime(1, 1, 1), datetime(9999, 12, 31, 12)]):
        events.append(
            make.raw_row(make.failure_xml(time), 7, 1, "failures", None, "alpha", seq)
        )
    return events + rng.choices(events, k=200) + events[:1] * 300


def _generate_connections(rng):
    def generate_connection():
        account = rng.choice([*ACCOUNTS, "gone", "lonely"])
        days = {"gone": [-300, -61], "bo": [-200, -95]}.get(
            account, [-400, -59, -27, -13, 1, 16, 30]
        )
        return make.connection(
            _random_time(rng, days),
            _random_time(rng, days),
            server_name=rng.choice(SERVERS),
            host_name=(
                _biased_choice(rng, "hut", "")
                if account == "lonely"
                else rng.choice(HOSTS[:-1])
            ),
            program_name=rng.choice(
                ["Portal API", "DatabaseMail", "R&D <1>", "r&d <3>", "R&D <44>"]
            ),
            database_name=(
                "OLD" if account == "gone" else _biased_choice(rng, "SALES", "dropped")
            ),
            login_name=account,
            is_dac=account == "gone",
            fingerprint=rng.randrange(2),
        )

    hot_key_rows = [
        make.connection(
            _random_time(rng, [1, 15, 16]),
            _random_time(rng, [1, 15]),
            server_name="alpha",
            host_name="Desk",
            program_name="Portal API",
        )
        for _ in range(260)
    ]
    chain_rows = [
        make.connection(
            make.at(1),
            login_name=f"link{i + offset}",
            host_name=f"hop{i}",
            is_dac=i == 0,
        )
        for i in range(12)
        for offset in (0, 1)
    ]
    random_rows = [generate_connection() for _ in range(400)]
    return random_rows + random_rows[:20] + hot_key_rows + chain_rows


def _generate_failures(rng, raw_events):
    def generate_failure(time, **fields):
        xml = make.failure_xml(time, state=rng.choice([5, 8, "x", None]))
        return make.event(
            time, event_data=_biased_choice(rng, xml, None, xml[:-9]), **fields
        )

    random_failures = [
        generate_failure(
            _random_time(rng, [-40, -33, -27, -13]),
            server_name=rng.choice(SERVERS[:2]),
            client_address=rng.choice(ADDRESSES),
            login_name=_biased_choice(rng, "ana", *ACCOUNTS, *GUESSED_ACCOUNTS),
            program_name=rng.choice(PROGRAMS),
        )
        for _ in range(500)
    ]
    password_sprays = [
        generate_failure(
            make.at(-20),
            client_address=f"192.0.2.{octet}",
            server_name="alpha",
            login_name=name,
        )
        for octet in range(30)
        for name in rng.sample(GUESSED_ACCOUNTS, rng.randint(4, 10))
    ]
    retry_schedules = [(29, [0]), (30, [0]), (60, [0, 6]), (60, [0, 20])]
    retries = [
        generate_failure(
            make.at(-5, second=i * period + rng.choice(jitter)),
            login_name=f"job{job_id}",
        )
        for job_id, (period, jitter) in enumerate(retry_schedules)
        for i in range(10 + job_id * 5)
    ]
    failures = make.with_file_positions(random_failures + password_sprays + retries)
    already_loaded = [
        generate_failure(make.at(2)) | {k: e[k] for k in schemas.EVENT_KEY}
        for e in raw_events[:300]
    ]
    conflicting_duplicates = [
        failure | {"event_data": None} for failure in failures[:20]
    ]
    conflicting_duplicates += [
        failure | {"database_name": "Renamed"} for failure in failures[10:30]
    ]
    return failures + already_loaded + conflicting_duplicates + failures[:50]


def _generate_cursors(rng, raw_events):
    cursors = {}
    for event in rng.sample(raw_events, 60):
        server = event["server_name"]
        feed = event["file_name"].split("_")[0]
        time = event["timestamp_utc"] - timedelta(days=rng.choice([0, 0, 14]))
        offset = 1 if server == "beta\\ONE" else event["file_offset"]
        cursors[server, feed, time] = (server, feed, time, event["file_name"], offset)
    active_file = make.trace_file("logins", 5, "cloud.zone.example")
    return [
        *cursors.values(),
        ("cloud.zone.example", "logins", make.at(32), active_file, 512),
    ]


def _generate_targets():
    files = [
        (s, feed, make.trace_file(feed, 5, s)) for s in SERVERS[:3] for feed in FEEDS
    ]
    files += [("alpha", "logins", "later.xel"), ("müller", "logins", "rootless.xel")]
    return [
        *[(server, feed, make.target_xml(name)) for server, feed, name in files],
        ("müller", "failures", make.target_xml("cut.xel")[:-5]),
        ("müller", "failures", '<CounterTarget><File name="a.xel"/></CounterTarget>'),
        ("müller", "failures", None),
    ]
