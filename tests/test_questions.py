"""Tests for boundary conditions, sort order and query plans of the four standard queries."""

import math
from datetime import date

import pytest

from flagfall.plans import jobs, questions
from tests.support import make_trips, make_zones, get_query_plan, rows

START = date(2025, 11, 1)
DAY = date(2025, 11, 18)
END = date(2025, 12, 1)


@pytest.fixture(scope="module")
def zones(spark):
    return make_zones(
        spark, (1, "A", "Quay"), (2, "B", "Hill"), (3, "C", None), (4, "B", "Hill")
    )


def test_short_trip_count_includes_zero_and_negative_distances(spark):
    distances = [-1.0, 0.0, 1.0, 1.01, None, math.nan]
    trips = make_trips(spark, *({"trip_distance": distance} for distance in distances))
    assert rows(questions.short_trip_count(trips, START, END)) == [(3,)]


def test_end_date_is_inclusive_only_for_tip_report(spark, zones):
    pickups = ["2025-11-01", "2025-12-01", "2025-12-01 23:59:59", "2025-12-02", None]
    trips = make_trips(
        spark, *({"pickup_at": ts, "trip_distance": 1.0} for ts in pickups)
    )
    assert rows(questions.short_trip_count(trips, START, END)) == [(1,)]
    tips = questions.daily_route_tips(trips, zones, "A | Quay", START, END)
    assert rows(tips, "pickup_date", "total_tip_amount") == [(END, 4.0), (START, 2.0)]


def test_longest_trips_sort_descending_and_exclude_upper_bound(spark):
    trips = make_trips(
        spark,
        {"pickup_at": "2025-11-01", "trip_distance": 5.0},
        {"pickup_at": "2025-11-01", "trip_distance": 100.0},
        {"pickup_at": "2025-12-01", "trip_distance": 9.0},
        {"pickup_at": "2025-11-18", "trip_distance": 9.0},
        {"pickup_at": None, "trip_distance": 99.99},
    )
    expected = [(None, 99.99), (DAY, 9.0), (END, 9.0), (START, 5.0)]
    assert rows(questions.daily_longest_trip(trips)) == expected
    assert rows(questions.longest_trip_day(trips)) == [(DAY, 9.0)]


def test_revenue_groups_by_label_drops_unknown_zones_and_sorts_nulls_first(
    spark, zones
):
    trips = make_trips(
        spark,
        {"dolocationid": 1},
        {"dolocationid": 2},
        {"dolocationid": 4},
        {"dolocationid": 99},
        {"dolocationid": None},
        {"pulocationid": 3, "total_amount": math.nan},
    )
    assert rows(questions.daily_route_revenue(trips, zones)) == [
        (DAY, None, "C | ", "B | Hill"),
        (DAY, 24.0, "A | Quay", "B | Hill"),
        (DAY, 12.0, "A | Quay", "A | Quay"),
    ]
    assert rows(questions.top_pickup_zone(trips, zones, DAY)) == [("A | Quay", 60.0)]


def test_largest_tip_dropoff_ranks_by_single_tip_not_total(spark, zones):
    tips = [(2, 6.0), (2, 6.0), (3, 10.0), (1, None)]
    trips = make_trips(
        spark, *({"dolocationid": zone, "tip_amount": tip} for zone, tip in tips)
    )
    report = questions.daily_route_tips(trips, zones, "A | Quay", START, END)
    assert rows(report, "total_tip_amount") == [(None,), (12.0,), (10.0,)]
    assert rows(questions.largest_tip_dropoff(trips, zones, "Quay", START, END)) == [
        ("C | ", 10.0)
    ]


def test_answer_questions_returns_one_row_for_empty_input(spark, zones):
    answers = questions.answer_questions(
        make_trips(spark), zones, START, END, DAY, "Quay"
    )
    assert rows(answers) == [(0, None, None, None)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(jobs.short_trip_count(spark, small_data))
    assert "LessThanOrEqual(trip_distance,1.0)" in plan
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "total_amount" not in plan


def test_zones_are_broadcast_and_top_one_queries_avoid_full_sort(spark, small_data):
    assert "SortMergeJoin" not in get_query_plan(
        jobs.daily_route_revenue(spark, small_data)
    )
    for job in (jobs.longest_trip_day, jobs.top_pickup_zone, jobs.largest_tip_dropoff):
        assert "TakeOrderedAndProject" in get_query_plan(job(spark, small_data))
