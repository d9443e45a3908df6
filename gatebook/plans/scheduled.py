"""Entry point for a scheduler to call every 15 minutes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import current_user, lit

from gatebook.functions.times import as_utc, time_literal
from gatebook.operators.batches import Events
from gatebook.plans.incremental import (
    RunOptions,
    RunResult,
    process_failures,
    process_logins,
)
from gatebook.schemas import FAILURE_FEED, LOGIN_FEED
from gatebook.sources.dataset import Catalog
from gatebook.sources.store import Store
from gatebook.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The outcome of one job: a ``result`` on success or an ``error`` on failure."""

    feed: str
    result: RunResult | None = None
    error: Exception | None = None


def run_scheduled(
    open_inputs: Callable[[], tuple[Events, Catalog]],
    store: Store,
    options: RunOptions | None = None,
) -> list[Outcome]:
    """Run both incremental jobs once, log each outcome, and write an alert for each failure.

    A failing job does not stop the other, and nothing is retried: the next run resumes from the
    same cursors anyway. ``open_inputs`` is called per job to get the raw events and the catalog,
    so an unreadable input fails the run instead of producing an empty batch. If writing the run
    log or an alert fails, the remaining work continues and the first such error is raised at the
    end.
    """
    options = options or RunOptions()
    jobs = [
        (LOGIN_FEED, process_logins, store.connections),
        (FAILURE_FEED, process_failures, store.failures),
    ]
    outcomes, write_errors = [], []
    for feed, job, results in jobs:
        pending_writes = []
        try:
            outcome = Outcome(feed, result=job(*open_inputs(), store, options))
        except Exception as error:
            logger.error("%s failed: %s", job.__name__, _format_error(error))
            outcome = Outcome(feed, error=error)
            pending_writes.append(partial(_raise_alert, store, job.__name__, error))
        for write in (*pending_writes, partial(_log_outcome, store, outcome, results)):
            try:
                write(options.now)
            except Exception as error:
                logger.error(
                    "cannot record the end of %s: %s",
                    job.__name__,
                    _format_error(error),
                )
                write_errors.append(error)
        outcomes.append(outcome)
    if write_errors:
        raise write_errors[0]
    return outcomes


def _log_outcome(store: Store, outcome: Outcome, results: Table, now: datetime) -> None:
    _append_record(
        store.run_log,
        run_at=time_literal(now),
        feed=outcome.feed,
        status="failed" if outcome.error else "succeeded",
        attempts=1,
        result_rows=_count_if_readable(results),
        error_message=_format_error(outcome.error) if outcome.error else None,
    )


def _raise_alert(store: Store, job_name: str, error: Exception, now: datetime) -> None:
    is_spark_error = isinstance(error, PySparkException)
    _append_record(
        store.alerts,
        run_at=time_literal(now),
        job_name=job_name,
        subject=f"{job_name} failed at {as_utc(now):%Y-%m-%d %H:%M:%S} UTC",
        run_by=current_user(),
        error_condition=error.getCondition() if is_spark_error else None,
        error_state=error.getSqlState() if is_spark_error else None,
        error_message=_format_error(error),
    )


def _count_if_readable(table: Table) -> int | None:
    """Return the table's row count, or None if it cannot be read.

    A corrupt result table may be why the job failed, and that failure must still be logged.
    """
    try:
        return table.read().count()
    except Exception as error:
        logger.error("cannot count %s: %s", table.path, _format_error(error))
        return None


def _append_record(table: Table, **values: Column | str | int | None) -> None:
    columns = [lit(value).alias(name) for name, value in values.items()]
    table.append(table.spark.range(1, numPartitions=1).select(columns))


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
