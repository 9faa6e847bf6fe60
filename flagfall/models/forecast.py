"""Forecast each zone's daily pickups from its current level and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.totals import build_daily_zone_series
from flagfall.workspace import checkpoint

# A zone's seasonality outweighs the citywide prior above this many expected pickups per weekday.
PRIOR_PICKUPS = 200

# A day is an outlier if its pickups exceed this multiple of every other day within a week of it,
# plus a margin for noise in low-volume zones.
OUTLIER_FACTOR = 3
OUTLIER_MARGIN = 10

# A level shift must persist for a week, change the level by at least this factor in either
# direction, and improve the Poisson log-likelihood by this much over a constant level.
LEVEL_SHIFT_MIN_DAYS = 7
LEVEL_SHIFT_FACTOR = 1.5
LEVEL_SHIFT_MIN_SCORE = 15


def fit_weekly_pattern(history: DataFrame) -> DataFrame:
    """Estimate ``forecast_pickups`` per zone and weekday from a gap-free daily ``pickups`` series.

    The forecast is the product of the zone's level since its detected level shift, the citywide
    seasonality, and the zone's lift for that weekday. Isolated spikes, such as a meter sending one
    trip thousands of times, are excluded. All other days carry full weight.
    """
    zone_window = Window.partitionBy("locationid")
    daily_pickups = _drop_outlier_days(history).withColumn(
        "weekday", F.weekday("pickup_date")
    )
    # Small enough to broadcast: one row per weekday. The median is robust to holidays.
    seasonality = F.broadcast(
        daily_pickups.groupBy("weekday", "pickup_date")
        .agg(F.sum("pickups").alias("pickups"))
        .groupBy("weekday")
        .agg((F.median("pickups") + 1).alias("typical_day"))
    )
    level = F.sum("pickups").over(zone_window) / F.sum("exposure").over(zone_window)
    lift = (F.col("pickups") + PRIOR_PICKUPS) / (
        level * F.col("exposure") + PRIOR_PICKUPS
    )
    return (
        _filter_since_level_shift(daily_pickups.join(seasonality, "weekday"))
        .groupBy("locationid", "weekday", "typical_day")
        .agg(F.sum("pickups").alias("pickups"), F.sum("typical_day").alias("exposure"))
        .withColumn("forecast_pickups", level * F.col("typical_day") * lift)
        .select("locationid", "weekday", "forecast_pickups")
    )


def forecast_zone_pickups(
    trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    training_end: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual pickups per zone for ``horizon_days`` from ``training_end``.

    The training period runs from ``first_day`` (inclusive) to ``training_end`` (exclusive).
    """
    last_day = training_end + timedelta(horizon_days - 1)
    series = build_daily_zone_series(
        trips, zones, first_day, last_day, {"pickups": F.count("*")}
    )
    series = checkpoint(series)
    is_training = F.col("pickup_date") < training_end
    return (
        series.filter(~is_training)
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(
            fit_weekly_pattern(series.filter(is_training)),
            ["locationid", "weekday"],
            "left",
        )
        .select(
            "locationid",
            F.col("pickup_date").alias("forecast_date"),
            F.col("pickups").alias("actual_pickups"),
            F.coalesce("forecast_pickups", F.lit(0.0)).alias("forecast_pickups"),
        )
    )


def _drop_outlier_days(history: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("locationid").orderBy("pickup_date")
    neighbor_maxima = (
        F.max("pickups").over(date_window.rowsBetween(*bounds))
        for bounds in ((-7, -1), (1, 7))
    )
    is_outlier = (
        F.col("pickups")
        > OUTLIER_FACTOR * F.greatest(*neighbor_maxima) + OUTLIER_MARGIN
    )
    return (
        history.withColumn("is_freak", is_outlier)
        .filter("is_freak IS NOT TRUE")
        .drop("is_freak")
    )


def _filter_since_level_shift(daily_pickups: DataFrame) -> DataFrame:
    """Keep each zone's rows from its highest-scoring level shift onward, or all if it has none."""
    zone_window = Window.partitionBy("locationid")
    date_window = zone_window.orderBy("pickup_date")

    def fit_segment(start: int, end: int) -> tuple[Column, Column]:
        segment_window = date_window.rowsBetween(start, end)
        pickups = F.sum("pickups").over(segment_window)
        level = pickups / F.sum("typical_day").over(segment_window)
        return level, F.zeroifnull(pickups * F.log(level))

    old_level, old_loglik = fit_segment(Window.unboundedPreceding, -1)
    new_level, new_loglik = fit_segment(0, Window.unboundedFollowing)
    loglik_gain = (
        old_loglik
        + new_loglik
        - fit_segment(Window.unboundedPreceding, Window.unboundedFollowing)[1]
    )
    is_level_shift = (
        F.lead("pickup_date", LEVEL_SHIFT_MIN_DAYS - 1).over(date_window).isNotNull()
        & (
            F.greatest(old_level, new_level)
            >= LEVEL_SHIFT_FACTOR * F.least(old_level, new_level)
        )
        & (loglik_gain > LEVEL_SHIFT_MIN_SCORE)
    )
    return (
        daily_pickups.withColumn("evidence", F.when(is_level_shift, loglik_gain))
        .withColumn("changed_on", F.max_by("pickup_date", "evidence").over(zone_window))
        .filter("changed_on IS NULL OR pickup_date >= changed_on")
    )
