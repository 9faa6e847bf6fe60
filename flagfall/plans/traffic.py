"""Traffic reports: trip distances, durations, demand and origin-destination flows."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.amounts import nan_to_null
from flagfall.functions.wallclock import (
    DAY_SECONDS,
    date_of,
    hour_start,
    month_label,
    month_start,
    in_date_range,
    trip_seconds,
)
from flagfall.operators.ranking import exact_percentiles, top_n_per_key
from flagfall.operators.zones import with_route
from flagfall.schemas import ROUTE


def distance_band_counts(trips: DataFrame) -> DataFrame:
    """Count trips by service, pickup month and distance band, with each band's monthly share."""
    distance = nan_to_null("trip_distance")
    band = (
        F.when(distance.isNull(), "unknown")
        .when(distance <= 1, "up_to_1")
        .when(distance <= 3, "up_to_3")
        .when(distance <= 10, "up_to_10")
        .when(distance < 100, "under_100")
        .otherwise("from_100")
    )
    monthly_total = F.sum("trips").over(Window.partitionBy("service", "month"))
    return (
        trips.filter(F.col("pickup_at").isNotNull())
        .groupBy("service", month_start("pickup_at").alias("month"), band.alias("band"))
        .agg(F.count("*").alias("trips"))
        .select(
            "service",
            month_label("month").alias("pickup_month"),
            "band",
            "trips",
            (F.col("trips") / monthly_total).alias("share"),
        )
    )


def borough_flows_by_service(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's trips by pickup and dropoff borough, with the net flow between them."""
    route_counts = trips.groupBy(*ROUTE).agg(
        F.count_if(F.col("service") == "yellow").alias("yellow_count"),
        F.count_if(F.col("service") == "green").alias("green_count"),
    )
    borough_keys = ["pickup_borough", "dropoff_borough"]
    flows = (
        with_route(route_counts, zones)
        .groupBy(*borough_keys)
        .agg(*(F.sum(name).alias(name) for name in ("yellow_count", "green_count")))
    )
    outbound_count = F.col("yellow_count") + F.col("green_count")
    two_way_count = F.sum(outbound_count).over(
        Window.partitionBy(F.sort_array(F.array(*borough_keys)))
    )
    is_same_borough = F.col("pickup_borough").eqNullSafe(F.col("dropoff_borough"))
    return flows.select(
        "*",
        (F.col("green_count") / outbound_count).alias("green_share"),
        F.when(is_same_borough, 0)
        .otherwise(2 * outbound_count - two_way_count)
        .alias("net_trips"),
    )


def weekday_hour_demand(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count trips and passengers in a date range by pickup zone id, weekday (1 is Monday) and hour.

    ``trips_per_day`` averages over every occurrence of the weekday in the range, including dates
    with no trips.
    """
    days = (first_day + timedelta(n) for n in range((last_day - first_day).days + 1))
    weekday_counts = Counter(day.weekday() for day in days)
    num_days = F.element_at(
        F.lit([weekday_counts[n] for n in range(7)]), F.col("pickup_weekday")
    )
    return (
        trips.filter(
            in_date_range("pickup_at", first_day, last_day)
            & F.col("pulocationid").isNotNull()
        )
        .groupBy(
            "pulocationid",
            (F.weekday("pickup_at") + 1).alias("pickup_weekday"),
            F.hour("pickup_at").alias("pickup_hour"),
        )
        .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
        .withColumn("trips_per_day", F.col("trips") / num_days)
    )


def hourly_zone_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals by zone id and hour, with cumulative net arrivals per day."""

    def build_event(zone_column: str, time_column: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(zone_column).alias("locationid"),
            hour_start(time_column).alias("hour_start"),
            F.lit(is_arrival).alias("is_arrival"),
        )

    events = F.array(
        build_event("pulocationid", "pickup_at", False),
        build_event("dolocationid", "dropoff_at", True),
    )
    daily_window = Window.partitionBy("locationid", date_of("hour_start")).orderBy(
        "hour_start"
    )
    net_arrivals = F.col("arrivals") - F.col("departures")
    return (
        trips.select(F.inline(events))
        .dropna()
        .groupBy("locationid", "hour_start")
        .agg(
            F.count_if(~F.col("is_arrival")).alias("departures"),
            F.count_if("is_arrival").alias("arrivals"),
        )
        .withColumn("day_balance", F.sum(net_arrivals).over(daily_window))
    )


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 durations per route, for trips lasting up to one day."""
    durations = trips.select(*ROUTE, trip_seconds().alias("seconds"))
    valid_durations = durations.dropna(subset=ROUTE).filter(
        F.col("seconds").between(1, DAY_SECONDS)
    )
    percents = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(
        valid_durations, ROUTE, "seconds", percents, few_values=True
    )
    return percentiles.withColumnRenamed("n", "trips")


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trips per service and date, and when it first occurs.

    Uses a sweep line: each trip lasting up to one day emits +1 at pickup and -1 at dropoff. A trip
    that ends on the next date emits another +1 at midnight, so each date can be processed
    independently. Deltas are pre-aggregated per second, which limits each window partition to
    86,400 rows.
    """

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    dropoff_day_start = date_of("dropoff_at").cast("timestamp_ntz")
    events = F.array(
        build_event(F.col("pickup_at"), 1),
        build_event(
            F.when(F.col("pickup_at") < dropoff_day_start, dropoff_day_start), 1
        ),
        build_event(F.col("dropoff_at"), -1),
    )
    day_keys = ["service", "trip_date"]
    concurrent_counts = (
        trips.filter(trip_seconds().between(1, DAY_SECONDS))
        .select("service", F.inline(events))
        .filter(F.col("at").isNotNull())
        .groupBy("service", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("trip_date", date_of("at"))
        .withColumn(
            "peak_trips",
            F.sum("change").over(Window.partitionBy(*day_keys).orderBy("at")),
        )
        .filter(F.col("peak_trips") > 0)
    )
    peaks = top_n_per_key(concurrent_counts, day_keys, [F.desc("peak_trips"), "at"])
    return peaks.select(*day_keys, "peak_trips", F.col("at").alias("peak_at"))
