"""Server usage and inventory growth metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from gatebook.functions.identity import identity_columns
from gatebook.functions.text import fold, fold_columns, is_true, mask_ids
from gatebook.functions.times import to_event_date, period_number
from gatebook.operators.program_rules import (
    DEFAULT_RULES,
    ProgramRules,
    canonical_program_name,
)

_GRAINS = ["database", "server", "day", "total"]


def compute_inventory_growth(connections: DataFrame) -> DataFrame:
    """Count first-seen, last-seen, cumulative and active identities per server and month."""
    lifetimes = connections.groupBy(*identity_columns()).agg(
        F.min(least("first_seen", "last_seen")).alias("first_seen"),
        F.max(greatest("first_seen", "last_seen")).alias("last_seen"),
    )
    endpoints = lifetimes.unpivot(
        "server_name", ["first_seen", "last_seen"], "end", "seen_at"
    )
    monthly_counts = endpoints.groupBy(
        "server_name", trunc(col("seen_at").cast("date"), "month").alias("month")
    ).agg(
        count_if(col("end") == "first_seen").alias("arrived"),
        count_if(col("end") == "last_seen").alias("departed"),
    )

    # Forward-fill the totals across months in which no identity was first or last seen.
    month_window = Window.partitionBy("server_name").orderBy("month")
    fill_until = coalesce(add_months(lead("month").over(month_window), -1), "month")
    filled_months = monthly_counts.withColumns(
        {
            "total_identities": F.sum("arrived").over(month_window),
            "total_departed": F.sum("departed").over(month_window),
            "until": fill_until,
        }
    ).withColumn(
        "month_start", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
    )
    is_observed_month = col("month_start") == col("month")
    last_seen_count = when(is_observed_month, col("departed")).otherwise(0)
    return filled_months.select(
        "server_name",
        "month_start",
        when(is_observed_month, col("arrived")).otherwise(0).alias("first_seen_count"),
        last_seen_count.alias("last_seen_count"),
        "total_identities",
        (col("total_identities") - col("total_departed") + last_seen_count).alias(
            "open_identities"
        ),
    )


def summarize_pooling_by_program(
    shredded_logins: DataFrame, rules: ProgramRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the pooled login share and peak unpooled logins per minute by server and program."""
    program = fold(coalesce(canonical_program_name(rules), lit(""))).alias(
        "program_name"
    )
    minute = period_number(col("event_ts"), timedelta(minutes=1)).alias("minute")
    minute_counts = shredded_logins.groupBy("server_name", program, minute).agg(
        count("*").alias("logins"), count_if(is_true("is_cached")).alias("pooled")
    )
    unpooled_logins = when(col("minute").isNotNull(), col("logins") - col("pooled"))
    return minute_counts.groupBy("server_name", "program_name").agg(
        F.sum("logins").alias("n_logins"),
        F.sum("pooled").alias("n_pooled"),
        (F.sum("pooled") / F.sum("logins")).alias("pooled_share"),
        zeroifnull(F.max(unpooled_logins)).alias("peak_new_per_minute"),
    )


def roll_up_login_activity(attempts: DataFrame) -> DataFrame:
    """Count successes and failures by day, server and database, with subtotals per ``grain``."""
    rollup_cols = ["event_date", "server_name", "database_name"]
    # Pre-aggregate events by host, because the rollup replicates each input row for every grain.
    host_keys = [
        to_event_date("event_ts"),
        "server_name",
        *fold_columns("database_name", "host_name"),
    ]
    host_counts = attempts.groupBy(*host_keys).agg(
        count_if("succeeded").alias("successes"),
        count_if(~col("succeeded")).alias("failures"),
    )
    totals = host_counts.rollup(*rollup_cols).agg(
        lit(_GRAINS)[bit_count(grouping_id())].alias("grain"),
        F.sum("successes").alias("n_successes"),
        F.sum("failures").alias("n_failures"),
        count_distinct("host_name").alias("n_hosts"),
    )
    failure_share = col("n_failures") / (col("n_successes") + col("n_failures"))
    return totals.select(
        "grain",
        *rollup_cols,
        "n_successes",
        "n_failures",
        failure_share.alias("failure_share"),
        "n_hosts",
    )


def find_volatile_program_names(
    connections: DataFrame, min_variants: int = 3
) -> DataFrame:
    """Find program names that differ only in embedded IDs, as candidates for a ``ProgramRule``."""
    identities = connections.select(*identity_columns()).distinct()
    return (
        identities.groupBy(mask_ids("program_name").alias("name_pattern"))
        .agg(
            count_distinct("program_name").alias("n_variants"),
            count("*").alias("n_identities"),
            count_distinct("server_name").alias("n_servers"),
            F.min("program_name").alias("example_name"),
        )
        .filter(col("n_variants") >= min_variants)
    )
