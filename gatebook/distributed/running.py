"""Running aggregates over ordered groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into slices of
about equal size, so a large group spans many slices. Each slice is scanned independently and then
combined with the totals of the group's other slices (a parallel prefix scan).

Sum, min and max can express other operations: a running sum of ones is ``row_number``, the maximum
of preceding timestamps is ``lag``, and the maximum of preceding ``(time, value)`` structs over two
unioned tables is an as-of join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from gatebook.distributed.workspace import checkpoint

_SLICE = "_slice"


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    UP_TO_HERE = auto()
    EARLIER = auto()
    LATER = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """A single-column aggregate that ignores nulls, with a function to merge partial results."""

    column: str
    over: WindowFrame
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(
    column: str, over: WindowFrame = WindowFrame.UP_TO_HERE
) -> RunningAggregate:
    """Define a running sum, which is 0 when the frame has no values."""
    return RunningAggregate(
        column, over, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_max(
    column: str, over: WindowFrame = WindowFrame.UP_TO_HERE
) -> RunningAggregate:
    """Define a running maximum, which is null when the frame has no values."""
    return RunningAggregate(column, over, F.max, greatest)


def running_min(
    column: str, over: WindowFrame = WindowFrame.UP_TO_HERE
) -> RunningAggregate:
    """Define a running minimum, which is null when the frame has no values."""
    return RunningAggregate(column, over, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, ascending by ``order``.

    Rows that tie on ``order`` share a slice but their order is undefined, so aggregate them to one
    row or end ``order`` with a tie-breaker.
    """
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )
    local_aggregates = {
        name: spec.aggregate(spec.column).over(
            _build_window_spec([_SLICE, *keys], order, spec.over)
        )
        for name, spec in aggregates.items()
    }
    # Partition by ID, because hash partitioning would put several slices in one task.
    partitioned = sliced.repartitionById(max(sliced.rdd.getNumPartitions(), 1), _SLICE)
    local_results = partitioned.withColumns(local_aggregates).alias("own")
    # Safe to broadcast: at most two rows per slice, as only its first and last groups span slices.
    carryover = broadcast(_compute_slice_carryover(sliced, keys, aggregates)).alias(
        "other"
    )
    join_conditions = [
        col(f"own.{key}").eqNullSafe(col(f"other.{key}")) for key in (_SLICE, *keys)
    ]
    return local_results.join(carryover, reduce(and_, join_conditions), "left").select(
        *[col(f"own.{name}").alias(name) for name in df.columns],
        *[
            spec.merge(col(f"own.{name}"), col(f"other.{name}")).alias(name)
            for name, spec in aggregates.items()
        ],
    )


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding (or following) slices for each slice of a multi-slice group."""
    slice_totals = sliced.groupBy(_SLICE, *keys).agg(
        *[spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items()]
    )
    carryover_cols = {
        name: spec.aggregate(name).over(
            _build_window_spec(
                keys,
                [_SLICE],
                (
                    WindowFrame.LATER
                    if spec.over is WindowFrame.LATER
                    else WindowFrame.EARLIER
                ),
            )
        )
        for name, spec in aggregates.items()
    }
    spans_slices = count("*").over(Window.partitionBy(*keys)) > 1
    return (
        slice_totals.withColumns({**carryover_cols, "_spans": spans_slices})
        .filter("_spans")
        .drop("_spans")
    )


def _build_window_spec(keys: Sequence[str], order: Sequence[str], frame: WindowFrame):
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort order and
    # use an unbounded-preceding frame instead.
    direction = desc if frame is WindowFrame.LATER else asc
    frame_end = Window.currentRow if frame is WindowFrame.UP_TO_HERE else -1
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
