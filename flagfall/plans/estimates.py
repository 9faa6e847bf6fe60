"""Approximate metrics with bounded error, computed from bounded-size summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import nan_to_null
from flagfall.functions.wallclock import date_of, month_start
from flagfall.schemas import ROUTE

# A quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2^14 one-byte registers give a relative standard error of about 0.8%.
SKETCH_PRECISION = 14


def approx_trip_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("trip_distance", "total_amount", "tip_amount"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of each measure per service and monthly file, ignoring null and NaN."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(nan_to_null(name)).alias("value_count"),
            F.percentile_approx(
                nan_to_null(name), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    ]
    return (
        trips.groupBy("service", "file_month")
        .agg(F.array(*summaries).alias("summaries"))
        .select("service", "file_month", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percent_level", F.get(F.lit(list(percentiles)), "position"))
        .select(
            "service",
            "file_month",
            "measure",
            "percent_level",
            "value_count",
            "estimate",
        )
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes per pickup date."""
    return (
        trips.dropna(subset=["pickup_at", *ROUTE])
        .groupBy(date_of("pickup_at").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), SKETCH_PRECISION).alias("routes"),
        )
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day and per month from the daily sketches alone."""
    periods = [
        F.col("pickup_date").alias("day"),
        month_start("pickup_date").alias("month"),
    ]
    # Union the sketch with itself: a raw sketch's estimate depends on input order, a union's doesn't.
    estimate = F.hll_sketch_estimate(F.hll_union("routes", "routes"))
    return (
        sketches.unpivot(["trips", "routes"], periods, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"))
        .select("grain", "period_start", "trips", estimate.alias("distinct_routes"))
    )


def busiest_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of their service's trips.

    This implementation gives exact counts. Each task's aggregation state grows with the number of
    zones rather than trips, so it is already bounded, and it is cheaper to update than a sketch.
    """
    route_counts = (
        trips.dropna(subset=ROUTE)
        .groupBy("service", *ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    service_totals = route_counts.groupBy("service").agg(
        F.sum("estimated_trips").alias("service_trips")
    )
    meets_min_share = F.col("estimated_trips") >= min_share * F.col("service_trips")
    # The totals have one row per service, so they are safe to broadcast.
    return route_counts.join(F.broadcast(service_totals), "service").filter(
        meets_min_share
    )
