"""Tests for table storage and event exports."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from gatebook import schemas
from gatebook.sources.exports import FORMATS, read_events, write_events
from gatebook.sources.folders import Folder
from gatebook.sources.table import TableLayout, Table
from tests.builders import at, column, create_df, login_xml, raw_events, raw_row, rows

READINGS_SCHEMA = schemas.schema(number=schemas.LONG, taken_at=schemas.TIME)


@pytest.fixture(params=[None, "taken_at"], ids=["flat", "by day"])
def table(request, spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        TableLayout(READINGS_SCHEMA, by_day_of=request.param),
    )


def readings(spark, *numbers):
    return create_df(
        spark, READINGS_SCHEMA, [(number, at(number)) for number in numbers]
    )


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    assert not table.exists()
    assert table.read().dtypes == readings(spark).dtypes
    table.append(readings(spark, 1))
    table.append(readings(spark))
    commit_number = table.append(readings(spark, 2))
    snapshot_df = table.read()
    assert column(table.read_commit(commit_number), "number") == [2]

    table.replace(snapshot_df.filter("number = 2"))
    table.append(readings(spark, 3))
    assert column(table.read(), "number") == [2, 3]
    assert column(snapshot_df, "number") == [1, 2]
    assert [Path(path).name for path in table.superseded_folders()] == [
        f"commit={n}" for n in (1, 2, 3)
    ]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_incomplete_commit_is_not_read(spark, table, write):
    table.append(readings(spark, 1))
    commit_number = write(table, readings(spark, 2))
    next(Path(table.path).glob(f"*/commit={commit_number}/_SUCCESS")).unlink()
    assert column(table.read(), "number") == [1]
    table.append(readings(spark, 3))
    assert column(table.read(), "number") == [1, 3]


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gatebook.sources.table.COMMITS_PER_MERGE", 3)
    table = Table(
        spark,
        str(tmp_path),
        TableLayout(READINGS_SCHEMA, upsert_key=lambda: col("number") % 5),
    )
    for number in range(1, 15):
        last_commit = table.append(readings(spark, number))
    assert column(table.read(), "number") == [10, 11, 12, 13, 14]
    assert column(table.read_commit(last_commit), "number") == [14]
    assert [commit.tier for commit in table.live()] == [0, 2, 1, 0]


def test_commit_listing_cost_stays_low_after_many_writes(spark, tmp_path, monkeypatch):
    def write_success_marker(_, df, commit):
        (tmp_path / commit.folder).mkdir(parents=True)
        (tmp_path / commit.folder / "_SUCCESS").touch()

    empty_df = readings(spark)
    original_has = Folder.has
    has_calls = []
    monkeypatch.setattr(Table, "_write", write_success_marker)
    monkeypatch.setattr(Table, "scan", lambda *_: empty_df)
    table = Table(spark, str(tmp_path), TableLayout(READINGS_SCHEMA))
    for _ in range(300):
        table.append(empty_df)
    monkeypatch.setattr(
        Folder, "has", lambda *args: has_calls.append(args) or original_has(*args)
    )
    assert len(table.live()) + 2 == len(has_calls) < 20


def test_create_is_idempotent(spark, table):
    table.create()
    assert table.exists() and table.read().isEmpty()
    last_commit = table.append(readings(spark, 1))
    table.create()
    assert (table.commits()[-1], table.read().count()) == (last_commit, 1)


def test_append_with_missing_column_raises(spark, table):
    with pytest.raises(AnalysisException):
        table.append(readings(spark, 1).drop("number"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_exports_round_trip_special_characters(spark, tmp_path, file_format):
    # Build synthetic text from tokens that a text format could misinterpret as syntax.
    tokens = [*'",\\\n\r \t#\ufeff\x00a', '""', "\r\n", "\\N", "null", "é📈"]
    rng = random.Random(1)
    documents = [
        None,
        "",
        *tokens,
        *["".join(rng.choices(tokens, k=5)) for _ in range(1_000)],
    ]
    events = [
        raw_row(
            document,
            2**40 + number,
            time=at(70, 2, 30, microsecond=number),
            server="#a\\b",
        )
        for number, document in enumerate(documents)
    ]
    raw_df = raw_events(spark, *events)
    write_events(raw_df, str(tmp_path), file_format)
    assert rows(read_events(spark, str(tmp_path), file_format)) == rows(raw_df)


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_exports_are_gzipped_and_readable_alongside_plain_files(
    spark, tmp_path, file_format
):
    documents = [login_xml(at(1, second=number)) for number in range(1_000)]
    raw_df = raw_events(spark, *documents).coalesce(1)
    write_events(raw_df, str(tmp_path), file_format)
    (part_file,) = tmp_path.glob("part-*")
    assert 5 * part_file.stat().st_size < sum(map(len, documents))

    (tmp_path / "plain").write_bytes(gzip.decompress(part_file.read_bytes()))
    assert rows(read_events(spark, str(tmp_path), file_format)) == rows(
        raw_df.union(raw_df)
    )


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("json", '{"server_name": "cut off'),
        (
            "csv",
            ",".join(schemas.RAW_EVENTS.names)
            + "\ns,f,no number,0,2024-01-01T00:00:00,x",
        ),
        (
            "csv",
            "file_name,server_name,file_offset,event_seq,timestamp_utc,event_data\nf,s,0,0,,x",
        ),
    ],
)
def test_reading_malformed_export_raises(spark, tmp_path, file_format, content):
    (tmp_path / "export").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_events(spark, str(tmp_path), file_format).collect()
