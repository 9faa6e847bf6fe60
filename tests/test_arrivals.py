"""Test the feed's arrival delay metrics on synthetic trips."""

from datetime import date, datetime, timedelta

from flagfall.functions.wallclock import midnight
from flagfall.quality.arrivals import arrival_delays
from tests.support import make_trips, sorted_rows


def test_delays_are_measured_from_dropoff_to_arrival_and_may_be_negative(spark):
    day = date(2026, 3, 9)
    dropoffs = [
        {"dropoff_at": datetime(2026, 3, 9) - timedelta(seconds=n)}
        for n in range(-1, 99)
    ]
    late_trip = {"vendorid": None, "dropoff_at": "2026-03-08 00:00"}
    trips_df = make_trips(spark, *dropoffs, late_trip, late_trip, {"dropoff_at": None})
    assert sorted_rows(
        arrival_delays(trips_df.withColumn("received_at", midnight(day)))
    ) == [
        (None, day, 2, 86_400, 86_400, 86_400, 86_400),
        (1, day, 100, -1, 48, 88, 97),
    ]
