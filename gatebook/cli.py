"""The command line: ``python -m gatebook <command> --help`` explains each command."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from gatebook.functions.times import utc_now
from gatebook.operators.batches import Events, Files, resume_points
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRule
from gatebook.operators.servers import MANAGED, ON_PREMISES
from gatebook.operators.trace_files import (
    ROLLOVER_LIMITS,
    SESSION_FEEDS,
    active_trace_files,
)
from gatebook.plans import install, loading, maintenance
from gatebook.plans.incremental import RunOptions
from gatebook.plans.scheduled import run_scheduled
from gatebook.queries import Query, all_queries
from gatebook.schemas import FAILURE_FEED, LOGIN_FEED
from gatebook.session import build_session
from gatebook.sources.dataset import Catalog, Dataset
from gatebook.sources.exports import FORMATS, Export, read_event_stream, read_events
from gatebook.sources.landing import FileLimits, LandingArea
from gatebook.sources.store import Store
from gatebook.streaming import monitors, tracking
from gatebook.streaming.runner import Runner
from gatebook.streaming.settled import SettledFirstLogins

LANDED = "landed"
MONITORS = {**monitors.MONITORS, "settled-first-logins": SettledFirstLogins}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(arguments)
    return args.command(args) or 0


def _install(args: argparse.Namespace) -> None:
    """Create the missing tables of a store, and its lookups."""
    store, data = _store(args), _load_dataset(args)
    if args.adopt:
        install.adopt(
            store,
            connections=data.connections,
            failures=data.failures,
            cursors=data.cursors,
        )
    install.ensure_tables(store)
    if args.archive_suffix:
        install.reinstall(store, data.servers, args.archive_suffix)
    store.lookups.build()


def _land(args: argparse.Namespace) -> None:
    """Add a delivery of events to a landing area."""
    _build_landing_area(args).land(
        read_events(build_session(), args.delivery, args.format)
    )


def _expire(args: argparse.Namespace) -> None:
    """Expire landed trace files that the cursors have passed, and print the unneeded folders."""
    landing = _build_landing_area(args)
    catalog = _load_dataset(args).catalog
    active = active_trace_files(catalog.sessions, catalog.targets, _session_feeds(args))
    limits = {LOGIN_FEED: args.keep_logins, FAILURE_FEED: args.keep_failures}
    points = resume_points(active, _store(args).cursors.read())
    maintenance.expire_landed_files(landing, points, limits)
    for folder in landing.superseded_folders():
        print(folder)


def _backfill(args: argparse.Namespace) -> None:
    """Load all events into a store, whatever its cursors say."""
    loading.load_events(
        _events(args), _load_dataset(args).databases, _store(args), args.rules
    )


def _run(args: argparse.Namespace) -> int:
    """Run both incremental jobs once. The exit status is 1 if either fails."""
    options = RunOptions(
        args.now or utc_now(),
        args.debug,
        args.files or Files.ROLLOVER,
        program_rules=args.rules,
        session_feeds=_session_feeds(args),
    )
    outcomes = run_scheduled(
        lambda: (_event_source(args), _load_catalog(args)), _store(args), options
    )
    for outcome in outcomes:
        if outcome.result:
            for title, rows in {
                "report": outcome.result.report,
                **outcome.result.samples,
            }.items():
                print(f"{outcome.feed}: {title}")
                _show(rows)
    return int(any(outcome.error for outcome in outcomes))


def _stream(args: argparse.Namespace) -> None:
    """Keep the inventory and the failed-login log up to date as exports arrive."""

    def databases() -> DataFrame:
        return data.databases

    events = _event_stream(args)
    data = _load_dataset(args)
    store = _store(args)
    runner = Runner(f"{args.store}/progress/{args.feed}", args.drain, args.interval)
    if args.feed == LOGIN_FEED:
        query = tracking.stream_inventory(events, databases, store, runner, args.rules)
    elif args.feed == FAILURE_FEED:
        query = tracking.stream_failures(events, databases, store, runner)
    else:
        query = tracking.stream_events(events, databases, store, runner, args.rules)
    query.awaitTermination()


def _monitor(args: argparse.Namespace) -> None:
    """Run a live monitor, and show its findings when it has drained."""
    monitor = MONITORS[args.name](_load_live_dataset(args), args.folder, args.rules)
    runner = Runner(f"{args.folder}/progress", args.drain, args.interval)
    monitor.start(_event_stream(args), runner).awaitTermination()
    _show(monitor.result())


def _retry_rejects(args: argparse.Namespace) -> None:
    """Judge the quarantined events again, after the catalog or the rules were corrected."""
    loading.retry_rejects(_load_dataset(args).databases, _store(args), args.rules)


def _rename_databases(args: argparse.Namespace) -> None:
    """Carry the inventory over from the names in db_catalog to those in db_catalog_later."""
    data = _load_dataset(args)
    maintenance.apply_database_renames(
        _store(args), data.databases, data.later_databases
    )


def _compact(args: argparse.Namespace) -> None:
    """Merge repeated rows and small files, and print the folders that are no longer needed."""
    store = _store(args)
    maintenance.compact_store(store)
    for folder in store.superseded_folders():
        print(folder)


def _list(_: argparse.Namespace) -> None:
    """List the named queries, with their parameters and defaults."""
    for name, query in sorted(all_queries().items()):
        parameters = [
            (
                f" {each.name}=..."
                if each.default is each.empty
                else f" [{each.name}={each.default}]"
            )
            for each in _get_query_parameters(query)
        ]
        print(f"{name:35}{inspect.getdoc(query)}{''.join(parameters)}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query. It changes neither the tables nor the store."""
    query = all_queries()[args.name]
    data = _load_live_dataset(args)
    result = query(data.spark, data, **_parse_parameters(query, args.set))
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatebook", description="Audit database logins."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, action: Callable, *shared: Callable) -> Callable:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        for add_shared in shared:
            add_shared(subparser.add_argument)
        return subparser.add_argument

    add = command("install", _install, _add_data, _add_store)
    add("--adopt", action="store_true", help="start from the stored tables in --data")
    add(
        "--archive-suffix",
        help="archive the on-premises servers' results under this suffix",
    )

    add = command("land", _land)
    add("delivery", help="a file or folder of exported events")
    _add_landing(add)
    add("--format", choices=FORMATS, default="parquet")
    add(
        "--data",
        help="the folder of input tables, whose server_list tells managed servers",
    )

    add = command("expire", _expire, _add_landing, _add_data, _add_store, _add_sessions)
    add("--keep-logins", type=int, default=ROLLOVER_LIMITS[LOGIN_FEED], metavar="FILES")
    add(
        "--keep-failures",
        type=int,
        default=ROLLOVER_LIMITS[FAILURE_FEED],
        metavar="FILES",
    )

    command("backfill", _backfill, _add_data, _add_store, _add_events, _add_rules)

    add = command(
        "run", _run, _add_data, _add_store, _add_events, _add_rules, _add_sessions
    )
    add("--platform", choices=(ON_PREMISES, MANAGED), help="read only these servers")
    for flag, files, purpose in (
        ("--current-file", Files.CURRENT, "read only each server's active trace file"),
        ("--by-platform", Files.BY_PLATFORM, "do so for managed servers only"),
    ):
        add(flag, dest="files", action="store_const", const=files, help=purpose)
    add("--debug", action="store_true", help="also show samples of what each step saw")
    add(
        "--now",
        type=datetime.fromisoformat,
        help="the UTC time of the run (default: now)",
    )

    add = command(
        "stream", _stream, _add_data, _add_store, _add_event_stream, _add_rules
    )
    add("--feed", choices=(LOGIN_FEED, FAILURE_FEED, "both"), default="both")

    add = command("monitor", _monitor, _add_live_data, _add_event_stream, _add_rules)
    add("name", choices=MONITORS)
    add("folder", help="where the monitor keeps its findings and its progress")

    command("retry-rejects", _retry_rejects, _add_data, _add_store, _add_rules)
    command("rename-databases", _rename_databases, _add_data, _add_store)
    command("compact", _compact, _add_store)
    command("list", _list)

    add = command("query", _query, _add_live_data)
    add("name", choices=all_queries(), metavar="NAME", help="see the list command")
    add("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    add(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def _add_data(add: Callable) -> None:
    add("--data", required=True, help="the folder of input tables")


def _add_live_data(add: Callable) -> None:
    _add_data(add)
    add(
        "--store",
        help="take the inventory, the failures and the cursors from this store",
    )


def _add_store(add: Callable) -> None:
    add("--store", required=True, help="the folder of the result store")


def _add_events(add: Callable) -> None:
    add("--events", help="where the events lie (default: raw_events in --data)")
    add("--format", choices=(*FORMATS, LANDED), default="parquet")


def _add_event_stream(add: Callable) -> None:
    add("--events", help="where the events arrive (default: raw_events in --data)")
    add("--format", choices=(*FORMATS, LANDED), default="parquet")
    add("--drain", action="store_true", help="read what has arrived and stop")
    add(
        "--interval",
        default=Runner.interval,
        help="how often to look (default: %(default)s)",
    )
    add("--max-files-per-batch", type=int)


def _add_landing(add: Callable) -> None:
    add("landing", help="the folder of the landing area")
    add("--max-file-bytes", type=int, default=FileLimits.other)
    add("--max-managed-file-bytes", type=int, default=FileLimits.managed)


def _add_sessions(add: Callable) -> None:
    purpose = f"which capture sessions write {LOGIN_FEED} and which {FAILURE_FEED}; repeatable"
    add("--session", action="append", default=[], metavar="NAME=FEED", help=purpose)


def _add_rules(add: Callable) -> None:
    add(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="a JSON file of program rules",
    )


def _read_rules(path: str) -> tuple[ProgramRule, ...]:
    return tuple(
        ProgramRule(**rule)
        for rule in json.loads(Path(path).read_text(encoding="utf-8"))
    )


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Each value is read as its parameter's type, with dates and times in ISO form."""
    parameters = _get_query_parameters(query)
    types = get_type_hints(query)
    values = {}
    names = [each.name for each in parameters]
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in names:
            raise SystemExit(
                f"{query.__name__} has no parameter {name!r}, only {names}"
            )
        kind = (*get_args(types[name]), types[name])[0]
        values[name] = (
            kind.fromisoformat(text) if issubclass(kind, date) else kind(text)
        )
    for each in parameters:
        if each.default is each.empty and each.name not in values:
            raise SystemExit(f"{query.__name__} needs --set {each.name}=VALUE")
    return values


def _session_feeds(args: argparse.Namespace) -> dict[str, str]:
    return (
        dict(assignment.rpartition("=")[::2] for assignment in args.session)
        or SESSION_FEEDS
    )


def _build_landing_area(args: argparse.Namespace) -> LandingArea:
    limits = FileLimits(args.max_managed_file_bytes, args.max_file_bytes)
    servers = _load_dataset(args).servers if args.data else None
    return LandingArea(build_session(), args.landing, limits, servers)


def _load_dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(build_session(), args.data)


def _load_live_dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(build_session(), args.data, _store(args) if args.store else None)


def _store(args: argparse.Namespace) -> Store:
    return Store.at(build_session(), args.store)


def _load_catalog(args: argparse.Namespace) -> Catalog:
    data = _load_dataset(args)
    catalog = data.catalog
    if args.files is Files.BY_PLATFORM:
        catalog = replace(catalog, servers=data.servers)
    return (
        catalog.of_platform(data.servers, args.platform) if args.platform else catalog
    )


def _events_path(args: argparse.Namespace) -> str:
    return args.events or _load_dataset(args).path("raw_events")


def _events(args: argparse.Namespace) -> DataFrame:
    if args.format == LANDED:
        return LandingArea(build_session(), _events_path(args)).read()
    return read_events(build_session(), _events_path(args), args.format)


def _event_source(args: argparse.Namespace) -> Events:
    if args.format == LANDED:
        return LandingArea(build_session(), _events_path(args))
    return Export(build_session(), _events_path(args), args.format)


def _event_stream(args: argparse.Namespace) -> DataFrame:
    spark, path = build_session(), _events_path(args)
    if args.format == LANDED:
        return LandingArea(spark, path).read_stream(args.max_files_per_batch)
    return read_event_stream(spark, path, args.format, args.max_files_per_batch)


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)
