"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gatebook.distributed.running import (
    WindowFrame,
    running_max,
    with_running_aggregates,
)
from gatebook.functions.identity import identity_columns
from gatebook.functions.text import fold
from gatebook.functions.times import to_seconds
from gatebook.schemas import BYTES, DAY, IDENTITY, LONG, TEXT, schema

CLIENT_SKETCHES_SCHEMA = schema(
    server_name=TEXT, event_date=DAY, n_logins=LONG, hosts=BYTES, accounts=BYTES
)

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
GAP_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

_SKETCH_SHARDS = 256


def build_daily_client_sketches(logins: DataFrame) -> DataFrame:
    """Return the login count and HyperLogLog sketches of hosts and accounts per server and day."""

    def build_sketch(column_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(xxhash64(fold(column_name)), HLL_BITS)

    return logins.groupBy("server_name", "event_date").agg(
        count("*").alias("n_logins"),
        build_sketch("host_name").alias("hosts"),
        build_sketch("login_name").alias("accounts"),
    )


def estimate_distinct_clients(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct hosts per active day, and distinct hosts and accounts in its trailing window.

    Reads only the output of ``build_daily_client_sketches``, without rescanning the events.
    """
    is_window_end = col("age") == 0
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )

    def estimate_cardinality(sketch: Column | str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        exploded_sketches.groupBy(
            "server_name", date_add("event_date", col("age")).alias("event_date")
        )
        .agg(
            F.sum(when(is_window_end, col("n_logins"))).alias("n_logins"),
            estimate_cardinality(when(is_window_end, col("hosts"))).alias("day_hosts"),
            estimate_cardinality("hosts").alias("week_hosts"),
            estimate_cardinality("accounts").alias("week_accounts"),
        )
        .filter(col("n_logins").isNotNull())
    )


def find_failure_heavy_hitters(
    failures: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find addresses and accounts in at least a ``min_support`` fraction of rows, in a single pass.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, here a tenth
    of ``min_support``. Every value reaching ``min_support`` is reported, and none below half of it.
    """
    max_items_tracked = math.ceil(35 / min_support)
    support_cutoff = 0.75 * min_support
    items = failures.select(
        col("client_address").alias("address"), fold("login_name").alias("login")
    ).unpivot([], ["address", "login"], "item_kind", "item")
    # Merge in two stages so that no single task receives a sketch from every input task.
    partial_sketches = items.groupBy(
        "item_kind", spark_partition_id() % _SKETCH_SHARDS
    ).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("item_kind").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = inline(
        expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    )
    return merged_sketches.select(
        "item_kind", top_items.alias("item", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= support_cutoff * col("total_rows"))


def compute_reconnect_gap_quantiles(logins: DataFrame) -> DataFrame:
    """Estimate per-server quantiles of the time between consecutive logins of the same identity."""
    login_times = with_running_aggregates(
        logins.select(*identity_columns(), "event_ts").distinct(),
        IDENTITY,
        order=["event_ts"],
        previous_ts=running_max("event_ts", WindowFrame.EARLIER),
    )
    gap_seconds = to_seconds(col("event_ts") - col("previous_ts"))
    quantiles = percentile_approx(
        gap_seconds, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        login_times.filter(col("previous_ts").isNotNull())
        .groupBy("server_name")
        .agg(
            count("*").alias("n_gaps"),
            *[quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)],
            F.max(gap_seconds).alias("max_seconds"),
        )
    )
