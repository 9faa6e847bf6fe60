"""Live feed latency metrics, used to choose how long hourly windows wait for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.wallclock import date_of, seconds_between
from flagfall.operators.ranking import exact_percentiles

_PERCENTS = {"p01_seconds": 1, "p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute exact delay percentiles (dropoff to ``received_at``) per vendor and received date.

    A negative delay means the meter's clock is ahead. A long delay means the clock is behind or
    the trip was sent late. Duplicate messages are counted; messages without a dropoff are excluded.
    """
    delays = feed.filter(F.col("dropoff_at").isNotNull()).select(
        "vendorid",
        date_of("received_at").alias("received_date"),
        seconds_between("dropoff_at", "received_at").alias("seconds"),
    )
    percentiles = exact_percentiles(
        delays, ["vendorid", "received_date"], "seconds", _PERCENTS
    )
    return percentiles.withColumnRenamed("n", "messages")
