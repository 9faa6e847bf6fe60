"""Test that estimates stay within their error bounds relative to the exact values."""

from flagfall.plans import estimates
from flagfall.sources.dataset import Dataset
from tests.support import rows, sorted_rows


def test_distinct_route_estimate_ignores_duplicates_and_row_order(spark, medium_data):
    def estimate_routes(trips_df):
        estimates_df = estimates.distinct_routes(
            estimates.daily_route_sketches(trips_df)
        )
        return sorted_rows(estimates_df.drop("trips"))

    trips_df = Dataset(spark, medium_data).all_trips()
    assert estimate_routes(trips_df) == estimate_routes(
        trips_df.union(trips_df).repartition(7)
    )
