"""Finalized daily first logins for consumers that cannot handle corrections."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, unix_date, when

from gatebook.distributed.joins import join_dimension
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.times import interval, time_literal, utc_now
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRules
from gatebook.schemas import DAY, FIRST_LOGINS, IDENTITY, TEXT, schema
from gatebook.sources.dataset import Dataset
from gatebook.sources.table import TableLayout, Table
from gatebook.streaming.monitors import FirstLoginMonitor

MAX_LATENESS = timedelta(days=3)


class SettledFirstLogins(FirstLoginMonitor):
    """Writes each identity's first login of a day once, ``max_lateness`` after that day ends.

    Each server has its own watermark, advanced by its latest login. Logins dated after ``clock`` do
    not advance it, so one bad timestamp cannot finalize a day early. A late login for a finalized
    day leaves the finalized rows unchanged, but is stored and reported by ``late_logins``.
    """

    def __init__(
        self,
        data: Dataset,
        base_path: str,
        rules: ProgramRules = DEFAULT_RULES,
        max_lateness: timedelta = MAX_LATENESS,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(data, base_path, rules)
        self._max_lateness = max_lateness
        self._clock = clock
        self._settled = Table(data.spark, f"{base_path}/settled", self.findings_layout)
        watermark_layout = TableLayout(schema(server_name=TEXT, first_open_day=DAY))
        self._horizons = Table(data.spark, f"{base_path}/horizons", watermark_layout)

    def add_batch(self, batch_df: DataFrame) -> None:
        watermarks = checkpoint(self._moved_horizons(self._record(batch_df)))
        advanced_watermarks = watermarks.filter(col("first_open_day") > col("was_open"))
        (min_open_day,) = advanced_watermarks.agg(unix_date(F.min("was_open"))).first()
        if min_open_day is not None:
            event_date = col("event_date")
            is_recent = unix_date(event_date) >= min_open_day
            recent_logins = join_dimension(
                self._earliest(is_recent), advanced_watermarks, ["server_name"]
            )
            to_finalize = recent_logins.filter(
                (event_date >= col("was_open")) & (event_date < col("first_open_day"))
            )
            finalized = self._settled.read(only=is_recent)
            self._settled.append(
                to_finalize.join(finalized, [*IDENTITY, "event_date"], "left_anti")
            )
        self._horizons.replace(watermarks)

    def result(self) -> DataFrame:
        return self._settled.read()

    def late_logins(self) -> DataFrame:
        """Return the actual first logins that arrived after their day was finalized."""
        first_logins = join_dimension(
            self._earliest(), self._horizons.read(), ["server_name"]
        )
        before_watermark = first_logins.filter(
            col("event_date") < col("first_open_day")
        )
        return before_watermark.select(*FIRST_LOGINS.names).subtract(self.result())

    def compact(self) -> None:
        super().compact()
        self._settled.compact()

    def _moved_horizons(self, daily_logins: DataFrame) -> DataFrame:
        """Return each server's previous (``was_open``) and updated (``first_open_day``) watermark."""
        is_past = col("first_login") <= time_literal(self._clock())
        max_event_time = F.max(
            when(is_past, least("last_login", time_literal(self._clock())))
        )
        batch_watermarks = daily_logins.groupBy("server_name").agg(
            F.min("event_date").alias("oldest"),
            (max_event_time - interval(self._max_lateness))
            .cast("date")
            .alias("reached"),
        )
        return batch_watermarks.join(
            self._horizons.read(), "server_name", "full"
        ).select(
            "server_name",
            coalesce("first_open_day", "oldest").alias("was_open"),
            greatest("first_open_day", "reached").alias("first_open_day"),
        )
