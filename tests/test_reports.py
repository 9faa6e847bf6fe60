"""Example-based tests for the reports."""

from datetime import date, datetime
from math import nan

import pytest

from flagfall.maintenance.derived import deduplicate_trips
from flagfall.plans import revenue, tips, traffic
from tests.support import make_trips, make_zones, get_query_plan, sorted_rows


@pytest.fixture(scope="module")
def zones(spark):
    return make_zones(
        spark, (1, "A", "a"), (2, "B", "b"), (3, None, "c"), (4, "B", "d")
    )


def test_overnight_trips_count_on_both_days_and_back_to_back_trips_do_not_overlap(
    spark,
):
    times = [
        ("2025-11-01 22:00", "2025-11-01 23:00"),
        ("2025-11-01 23:00", "2025-11-02 00:30"),
        ("2025-11-01 23:30", "2025-11-02 00:10"),
        ("2025-11-02 23:00", "2025-11-03 00:00"),
    ]
    trips = make_trips(
        spark, *({"pickup_at": start, "dropoff_at": end} for start, end in times)
    )
    assert sorted_rows(
        traffic.peak_trips_under_way(trips), "peak_at", "peak_trips"
    ) == [
        (datetime(2025, 11, 1, 23, 30), 2),
        (datetime(2025, 11, 2), 2),
    ]


def test_tied_routes_have_same_rank_and_cumulative_share(spark, zones):
    totals = {1: 30.0, 2: 50.0, 3: 30.0, 4: -10.0}
    trips = make_trips(
        spark, *({"dolocationid": n, "total_amount": totals[n]} for n in totals)
    )
    ranking = revenue.route_revenue_ranking(trips, zones)
    assert sorted_rows(ranking, "revenue_rank", "total_amount", "cumulative_share") == [
        (1, 50.0, 0.5),
        (2, 30.0, 1.1),
        (2, 30.0, 1.1),
        (4, -10.0, 1.0),
    ]


def test_month_over_month_change_is_null_after_missing_month(spark, zones):
    pickups = ["2024-12-31", "2025-01-01", "2025-01-31", "2025-03-01"]
    trips = make_trips(spark, *({"pickup_at": pickup} for pickup in pickups))
    report = revenue.monthly_zone_revenue(trips, zones)
    assert sorted_rows(report, "pickup_month", "total_change") == [
        ("2024-12", None),
        ("2025-01", 12.0),
        ("2025-03", None),
    ]


def test_rolling_revenue_uses_trailing_seven_day_window(spark, zones):
    trips = make_trips(spark, {"pickup_at": "2025-10-31"}, {"pickup_at": "2025-11-02"})
    series = revenue.rolling_zone_revenue(
        trips, zones, date(2025, 11, 1), date(2025, 11, 9)
    )
    assert series.count() == 4 * 9
    totals = sorted_rows(
        series.filter("locationid = 1"), "pickup_date", "total_amount_7d"
    )
    assert [total for _, total in totals] == [0.0, *[12.0] * 7, 0.0]


def test_net_trips_include_reverse_flow_for_null_borough(spark, zones):
    routes = [(1, 3), (1, 3), (3, 1), (2, 4)]
    trips = make_trips(
        spark, *({"pulocationid": a, "dolocationid": b} for a, b in routes)
    )
    flows = traffic.borough_flows_by_service(trips, zones)
    assert sorted_rows(flows, "pickup_borough", "dropoff_borough", "net_trips") == [
        (None, "A", -1),
        ("A", None, 1),
        ("B", "B", 0),
    ]


def test_zone_balance_resets_at_midnight(spark):
    return_trip = {
        "pulocationid": 2,
        "dolocationid": 1,
        "pickup_at": "2025-11-18 23:50",
    }
    trips = make_trips(
        spark, {}, {"dolocationid": None}, {**return_trip, "dropoff_at": "2025-11-19"}
    )
    assert sorted_rows(traffic.hourly_zone_balance(trips)) == [
        (1, datetime(2025, 11, 18, 8), 2, 0, -2),
        (1, datetime(2025, 11, 19, 0), 0, 1, 1),
        (2, datetime(2025, 11, 18, 8), 0, 1, 1),
        (2, datetime(2025, 11, 18, 23), 1, 0, 0),
    ]


def test_depth_distinguishes_subtotals_from_null_names(spark, zones):
    trips = make_trips(spark, *({"pulocationid": zone} for zone in (2, 3, 4, 99)))
    assert sorted_rows(revenue.revenue_subtotals(trips, zones)) == [
        (0, None, None, None, 3, 36.0),
        (1, "yellow", None, None, 3, 36.0),
        (2, "yellow", None, None, 1, 12.0),
        (2, "yellow", "B", None, 2, 24.0),
        (3, "yellow", None, "c", 1, 12.0),
        (3, "yellow", "B", "b", 1, 12.0),
        (3, "yellow", "B", "d", 1, 12.0),
    ]


def test_demand_is_averaged_over_all_weekday_occurrences(spark):
    sunday = {"pickup_at": "2025-11-30 23:59:59", "passenger_count": None}
    trips = make_trips(
        spark, {}, {"passenger_count": 3}, sunday, {"pickup_at": "2025-12-01"}
    )
    demand = traffic.weekday_hour_demand(trips, date(2025, 11, 1), date(2025, 11, 30))
    assert sorted_rows(demand) == [(1, 2, 8, 2, 4, 0.5), (1, 7, 23, 1, None, 0.2)]


def test_tip_rates_are_weighted_by_fare(spark, zones):
    invalid_trips = [{"fare_amount": 0.0}, {"tip_amount": -1.0}, {"tip_amount": nan}]
    trips = make_trips(
        spark, {}, {"fare_amount": 30.0, "tip_amount": 0.0}, *invalid_trips
    )
    rates = tips.tip_rates_by_payment(trips, zones)
    assert sorted_rows(rates) == [("yellow", "A", 1, 2, 1, 0.05, 2.0)]


def test_boundary_distance_falls_in_exactly_one_band(spark):
    distances = [-1.0, 1.0, 1.01, 3.0, 10.0, 99.99, 100.0, 100.0, nan, None]
    trips = make_trips(spark, *({"trip_distance": distance} for distance in distances))
    bands = traffic.distance_band_counts(trips)
    assert sorted_rows(bands, "band", "trips", "share") == [
        ("from_100", 2, 0.2),
        ("under_100", 1, 0.1),
        ("unknown", 2, 0.2),
        ("up_to_1", 2, 0.2),
        ("up_to_10", 1, 0.1),
        ("up_to_3", 2, 0.2),
    ]


def test_top_zones_break_ties_by_label_and_rank_null_revenue_last(spark, zones):
    totals = [(1, None), (2, 5.0), (3, -1.0), (4, 2.0), (4, 3.0)]
    trips = make_trips(
        spark, *({"pulocationid": z, "total_amount": t} for z, t in totals)
    )
    top_zones = revenue.daily_top_pickup_zones(trips, zones)
    assert sorted_rows(top_zones, "place", "pickup_loc", "trips", "total_amount") == [
        (1, "B | b", 1, 5.0),
        (2, "B | d", 2, 5.0),
        (3, " | c", 1, -1.0),
    ]


def test_largest_tip_breaks_ties_by_label_then_pickup_time(spark, zones):
    records = [
        (4, 9.0, 1),
        (2, 9.0, 3),
        (2, 9.0, 2),
        (1, 8.0, 1),
        (1, nan, 1),
        (99, 50.0, 1),
    ]
    overrides = [
        {"dolocationid": zone, "tip_amount": tip, "pickup_at": datetime(2025, 11, day)}
        for zone, tip, day in records
    ]
    largest_tips = tips.largest_tip_dropoff_by_zone(
        make_trips(spark, *overrides), zones
    )
    assert "SortAggregate" not in get_query_plan(largest_tips)
    assert sorted_rows(largest_tips) == [
        ("2025-11", "A | a", "B | b", 9.0, datetime(2025, 11, 2))
    ]


def test_deduplication_keeps_first_file_month_without_sorting(spark):
    deduplicated = deduplicate_trips(
        make_trips(spark, {}, {"file_month": "2025-09"}, {"vendorid": 2})
    )
    assert "Sort" not in get_query_plan(deduplicated)
    actual = sorted_rows(deduplicated, "vendorid", "copies", "first_file_month")
    assert actual == [(1, 2, "2025-09"), (2, 1, "2025-11")]
