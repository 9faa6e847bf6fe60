"""Job entry points that run the reports on the tables in a data directory.

Jobs that persist tables write them under ``output_dir``, which defaults to a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall import defaults
from flagfall.operators.columns import normalize_column_names
from flagfall.plans import estimates, questions, revenue, tips, traffic
from flagfall.sinks.parquet import ParquetStore
from flagfall.sources.dataset import Dataset

_QUESTION_PERIOD = (defaults.QUERY_START, defaults.QUERY_END)
_COVERED_DAYS = (defaults.FIRST_DAY, defaults.LAST_DAY)


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green taxi trips of at most one mile in the query month."""
    return questions.short_trip_count(
        _read_green_month(Dataset(spark, data_dir)), *_QUESTION_PERIOD
    )


def daily_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's longest plausible green taxi trip in the query month, longest first."""
    return questions.daily_longest_trip(_read_green_month(Dataset(spark, data_dir)))


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day with the longest plausible green taxi trip in the query month."""
    return questions.longest_trip_day(_read_green_month(Dataset(spark, data_dir)))


def daily_route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report green taxi revenue per day and route in the query month, highest first."""
    dataset = Dataset(spark, data_dir)
    return questions.daily_route_revenue(_read_green_month(dataset), dataset.zones())


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup zone with the highest green taxi revenue on the query day."""
    dataset = Dataset(spark, data_dir)
    return questions.top_pickup_zone(
        _read_green_month(dataset), dataset.zones(), defaults.QUERY_DAY
    )


def daily_route_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one pickup zone's daily green taxi tips by route in the query month, highest first."""
    dataset = Dataset(spark, data_dir)
    return questions.daily_route_tips(
        _read_green_month(dataset),
        dataset.zones(),
        defaults.QUERY_ZONE_LABEL,
        *_QUESTION_PERIOD,
    )


def largest_tip_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dropoff zone for one pickup zone's largest green taxi tip in the query month."""
    dataset = Dataset(spark, data_dir)
    return questions.largest_tip_dropoff(
        _read_green_month(dataset),
        dataset.zones(),
        defaults.QUERY_ZONE,
        *_QUESTION_PERIOD,
    )


def daily_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three pickup zones by revenue for each day and service."""
    dataset = Dataset(spark, data_dir)
    return revenue.daily_top_pickup_zones(dataset.all_trips(), dataset.zones())


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue per service and pickup zone, with the month-over-month change."""
    dataset = Dataset(spark, data_dir)
    report = revenue.monthly_zone_revenue(dataset.all_trips(), dataset.zones())
    return ParquetStore.at(spark, output_dir).save("monthly_zone_revenue", report)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by service, borough and zone, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_subtotals(dataset.all_trips(), dataset.zones())


def route_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all yellow taxi routes by revenue, with their cumulative revenue share."""
    dataset = Dataset(spark, data_dir)
    return revenue.route_revenue_ranking(dataset.trips("yellow"), dataset.zones())


def rolling_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per zone with a seven-day rolling total."""
    dataset = Dataset(spark, data_dir)
    return revenue.rolling_zone_revenue(
        dataset.all_trips(), dataset.zones(), *_COVERED_DAYS
    )


def largest_tip_dropoff_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the yellow taxi trip with the largest tip for each pickup zone and month."""
    dataset = Dataset(spark, data_dir)
    return tips.largest_tip_dropoff_by_zone(dataset.trips("yellow"), dataset.zones())


def tip_rates_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tip rates by payment type and borough, since cash tips are rarely recorded."""
    dataset = Dataset(spark, data_dir)
    return tips.tip_rates_by_payment(dataset.all_trips(), dataset.zones())


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per distance band, month and service."""
    return traffic.distance_band_counts(Dataset(spark, data_dir).all_trips())


def borough_flows_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip volumes between boroughs by service, and show which direction is busier."""
    dataset = Dataset(spark, data_dir)
    return traffic.borough_flows_by_service(dataset.all_trips(), dataset.zones())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's typical trip and passenger counts by weekday and hour."""
    return traffic.weekday_hour_demand(
        Dataset(spark, data_dir).all_trips(), *_COVERED_DAYS
    )


def hourly_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's hourly surplus or deficit of yellow taxis over each day."""
    return traffic.hourly_zone_balance(Dataset(spark, data_dir).trips("yellow"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles per route."""
    return traffic.route_duration_percentiles(Dataset(spark, data_dir).all_trips())


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per service and day."""
    return traffic.peak_trips_under_way(Dataset(spark, data_dir).all_trips())


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of distance, total and tip per monthly file."""
    return estimates.approx_trip_quantiles(Dataset(spark, data_dir).all_trips())


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per day and month."""
    sketches = estimates.daily_route_sketches(Dataset(spark, data_dir).all_trips())
    saved_sketches = ParquetStore.at(spark, output_dir).save(
        "daily_route_sketches", sketches
    )
    return estimates.distinct_routes(saved_sketches)


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least a minimum share of their service's trips."""
    return estimates.busiest_routes(Dataset(spark, data_dir).all_trips())


def _read_green_month(dataset: Dataset) -> DataFrame:
    return normalize_column_names(
        dataset.monthly_file("green", defaults.QUERY_FILE_MONTH)
    )
