"""Daily login forecasts per server, modelled as a level times a weekday seasonality factor.

Both components use shrinkage when counts are small. A low-volume server's seasonality is shrunk
towards the fleet's, and its level follows the last week only to the extent that the deviation from
the long-term baseline exceeds noise. Medians make both robust to short outages. The full history is
used, with weights that decay with age.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from gatebook.distributed.workspace import checkpoint

# Age at which a day has half of yesterday's weight. Older weights follow an inverse-square decay.
HALF_LIFE_DAYS = 28
# Daily login count at which a server's own seasonality and the fleet's have equal weight.
FLEET_SHAPE_WEIGHT = 60.0
# The variance of a median of seven Poisson counts, as a multiple of their mean.
_WEEK_MEDIAN_VARIANCE = 0.21
# Level shifts within this many standard deviations are treated as noise.
_CHANGE_THRESHOLD_STDDEVS = 1.5

# Scale factor for weights, because percentile requires integer frequencies.
_FULL_WEIGHT = 1_000_000

_SERVER_DAY_KEY = ["server_name", "event_date"]


def count_daily_logins(logins: DataFrame) -> DataFrame:
    """Count ``logins`` per server and day. Days without logins are omitted."""
    return logins.groupBy(*_SERVER_DAY_KEY).agg(count("*").alias("logins"))


def fit_forecast(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Fit each server's ``level`` and per-weekday ``factor`` on the days before ``cutoff``."""
    history = _history(daily_counts.filter(col("event_date") < cutoff), cutoff)
    factors = _weekday_factors(history)
    deseasonalized = try_divide("logins", "factor")
    is_last_week = col("event_date") >= cutoff - timedelta(days=7)
    estimates = (
        history.join(factors, ["server_name", "weekday"])
        .groupBy("server_name")
        .agg(
            try_divide(_weighted_sum("logins"), _weighted_sum("factor")).alias("usual"),
            median(when(is_last_week, deseasonalized)).alias("recent"),
        )
    )
    shift = col("recent") - col("usual")
    squared_threshold = (
        _CHANGE_THRESHOLD_STDDEVS**2 * _WEEK_MEDIAN_VARIANCE * col("usual")
    )
    shift_weight = greatest(1 - try_divide(squared_threshold, shift * shift), lit(0.0))
    level = zeroifnull(col("usual") + shift_weight * shift)
    return factors.join(
        estimates.select("server_name", level.alias("level")), "server_name"
    )


def predict_logins(model: DataFrame, start_date: date, n_days: int = 7) -> DataFrame:
    """Return ``predicted_logins`` per server and day for ``n_days`` days from ``start_date``."""
    dates = sequence(lit(start_date), lit(start_date + timedelta(days=n_days - 1)))
    predicted = greatest(col("level") * col("factor"), lit(0.0))
    return (
        model.withColumn("event_date", explode(dates))
        .filter(weekday("event_date") == col("weekday"))
        .select(*_SERVER_DAY_KEY, predicted.alias("predicted_logins"))
    )


def compare_with_actuals(predictions: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join predictions to actuals and to a seasonal naive baseline (the count a week earlier)."""
    lagged_counts = daily_counts.withColumn("event_date", date_add("event_date", 7))
    count_cols = ["actual_logins", "last_week_logins"]
    return (
        predictions.join(
            daily_counts.toDF(*_SERVER_DAY_KEY, "actual_logins"),
            _SERVER_DAY_KEY,
            "left",
        )
        .join(
            lagged_counts.toDF(*_SERVER_DAY_KEY, "last_week_logins"),
            _SERVER_DAY_KEY,
            "left",
        )
        .fillna(0, count_cols)
        .select(*_SERVER_DAY_KEY, *count_cols, "predicted_logins")
    )


def _history(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Build each server's weighted, zero-filled series since its first login (at least a week)."""
    start_date = least(F.min("event_date"), lit(cutoff - timedelta(days=7)))
    date_spine = daily_counts.groupBy("server_name").agg(
        explode(sequence(start_date, lit(cutoff - timedelta(days=1)))).alias(
            "event_date"
        )
    )
    filled = date_spine.join(daily_counts, _SERVER_DAY_KEY, "left").fillna(
        0, ["logins"]
    )
    scaled_age = datediff(lit(cutoff), "event_date") / HALF_LIFE_DAYS
    weight = ceil(_FULL_WEIGHT / (1 + scaled_age * scaled_age))
    return checkpoint(
        filled.withColumns({"weekday": weekday("event_date"), "weight": weight})
    )


def _weighted_sum(column: str) -> Column:
    return F.sum(col("weight").cast("double") * col(column))


def _weekday_factors(history: DataFrame) -> DataFrame:
    weighted_mean = _weighted_sum("logins") / F.sum("weight")
    fleet_means = history.groupBy("weekday").agg(weighted_mean.alias("fleet_mean"))
    fleet_factor = try_divide("fleet_mean", fleet_means.agg(avg("fleet_mean")).scalar())
    weighted_median = percentile("logins", 0.5, col("weight"))
    server_medians = history.groupBy("server_name", "weekday").agg(
        weighted_median.alias("typical")
    )
    server_mean = avg("typical").over(Window.partitionBy("server_name"))
    fleet_prior = FLEET_SHAPE_WEIGHT * coalesce(fleet_factor, lit(1.0))
    factor = (col("typical") + fleet_prior) / (server_mean + FLEET_SHAPE_WEIGHT)
    return server_medians.join(fleet_means, "weekday").select(
        "server_name", "weekday", factor.alias("factor")
    )
