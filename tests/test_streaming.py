"""Tests that streams match batch results when every micro-batch is replayed after a crash."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.definitions import prepend_ctes
from flagfall.sources.dataset import Dataset
from flagfall.sources.local import create_local_dataframe
from flagfall.streaming import reports
from flagfall.streaming.closed_hours import (
    StreamClock,
    ClosedHourTotals,
    FeedHourTotals,
)
from flagfall.streaming.progress import StreamConfig, read_parquet_stream
from tests.support import assert_matches_sql, make_trips, sorted_rows


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


@pytest.fixture
def feed(base):
    """Return a runner that streams each batch, deletes its checkpoint commit and replays it."""

    def run_with_replay(batches, start_query):
        config = StreamConfig(base / "checkpoint")
        stream = None
        for batch_id, batch in enumerate(batches):
            batch.write.parquet((base / "landed" / str(batch_id)).path)
            stream = stream or read_parquet_stream(base / "landed", batch.schema)
            start_query(stream, config).awaitTermination()
            for commit_file in Path(config.checkpoint.path, "commits").glob(
                f"*{batch_id}*"
            ):
                commit_file.unlink()
            start_query(stream, config).awaitTermination()

    return run_with_replay


def split_by_condition(df, condition):
    return [df.filter(condition), df.filter(f"NOT ({condition})")]


def assert_table_matches_sql(table, statement, data):
    assert_matches_sql(
        table.read().drop(*table.partition_by), prepend_ctes(statement), data.folder
    )


def test_pickup_counts_in_four_sliding_windows_after_far_future_timestamp(
    spark, store, feed
):
    report = store.table("report", reports.BY_REPORT_MONTH)
    short_trip = {"pickup_at": "2025-03-09 02:15", "trip_distance": 1.0}
    batches = [
        make_trips(
            spark, {"pickup_at": "2025-03-09 02:14:59"}, {"pickup_at": "2071-01-01"}
        ),
        make_trips(spark, short_trip, {"pickup_at": None}),
    ]
    feed(
        batches,
        lambda trips, config: reports.start_sliding_hour_pickups_stream(
            trips, report, config
        ),
    )
    windows = sorted_rows(report.read().drop(*report.partition_by))
    assert len(windows) == 9
    assert [(f"{start:%H:%M}", *metrics) for start, *metrics in windows[:5]] == [
        ("01:15", 1, 0, 2.0),
        ("01:30", 2, 1, 2.0),
        ("01:45", 2, 1, 2.0),
        ("02:00", 2, 1, 2.0),
        ("02:15", 1, 1, 1.0),
    ]


def test_closed_hour_is_published_once_and_late_trips_are_quarantined(
    spark, store, feed
):
    def make_batch(*times):
        pickups = [
            f"2025-11-18 {time}" if time and len(time) == 5 else time for time in times
        ]
        return make_trips(spark, *({"pickup_at": pickup} for pickup in pickups))

    totals = ClosedHourTotals(store, quorum=3)
    batches = [
        make_batch("07:10", "08:10", "2071-01-01", "10:57", "10:58", "10:59"),
        make_batch("07:20", "08:20", "11:00", "11:01", "11:02", None),
        make_batch("08:30", "09:00", "09:01"),
    ]
    feed(batches, totals.start)
    totals_by_status = totals.account()
    assert sorted_rows(
        totals_by_status, "status", F.hour("hour_start"), "trips", "total_amount"
    ) == [
        ("clock_ahead", 0, 1, 12.0),
        ("closed", 7, 1, 12.0),
        ("closed", 8, 2, 24.0),
        ("hour_closed", 7, 1, 12.0),
        ("hour_closed", 8, 1, 12.0),
        ("no_pickup", None, 1, 12.0),
        ("open", 9, 2, 24.0),
        ("open", 10, 3, 36.0),
        ("open", 11, 3, 36.0),
    ]


def test_duplicated_future_timestamp_does_not_close_hours(spark, store):
    def make_valid_trips(offset, count):
        start = datetime(2025, 11, 2)
        return [
            {"pickup_at": start + timedelta(minutes=10 * (offset + n))}
            for n in range(count)
        ]

    future_trips = [{"pickup_at": "2025-11-30 12:00"}]
    totals = ClosedHourTotals(store)
    for batch_id, trips in enumerate(
        [
            make_valid_trips(0, 50) + future_trips,
            future_trips * 500,
            make_valid_trips(50, 28),
        ]
    ):
        totals.write_batch(make_trips(spark, *trips), batch_id)
    assert totals.late.read().isEmpty()
    published = sorted_rows(totals.closed.read(), F.hour("hour_start"), "trips")
    assert published == [(hour, 6) for hour in range(8)]


def test_stream_clock_requires_quorum_and_is_monotonic():
    clock = StreamClock().after({"08": 1, "23": 1}, quorum=3)
    assert clock.hour is None
    clock = clock.after({"09": 1}, quorum=3)
    assert clock == StreamClock("09") == clock.after({"01": 100}, quorum=3)


def create_trip_messages(spark, *times):
    """Create a DataFrame of same-day trips from ``(pickup, arrival)`` time pairs."""

    def parse_time(time):
        return time and datetime.fromisoformat(f"2026-03-08 {time}")

    schema = "pickup_at timestamp_ntz, received_at timestamp_ntz"
    trips = create_local_dataframe(
        spark, [tuple(map(parse_time, pair)) for pair in times], schema
    )
    return trips.withColumns({"pulocationid": F.lit(1), "total_amount": F.lit(12.0)})


@pytest.mark.parametrize("cut", [0, 3])
def test_arrival_time_determines_status_regardless_of_batch_boundaries(
    spark, store, feed, cut
):
    times = [
        ("02:10", "02:30"),
        ("02:59", "04:59:59"),
        (None, "04:59:59"),
        ("02:59:59", "05:00"),
        ("03:00", "05:00"),
        ("05:15", "05:00"),
        ("05:15:01", "05:00"),
    ]
    totals = FeedHourTotals(store)
    feed(
        [
            create_trip_messages(spark, *times[:cut]),
            create_trip_messages(spark, *times[cut:]),
        ],
        totals.start,
    )
    assert sorted_rows(totals.account(), "status", F.hour("hour_start"), "trips") == [
        ("clock_ahead", 5, 1),
        ("closed", 2, 2),
        ("hour_closed", 2, 1),
        ("no_pickup", None, 1),
        ("open", 3, 1),
        ("open", 5, 1),
    ]


def test_out_of_order_batch_does_not_reopen_closed_hour(spark, store):
    totals = FeedHourTotals(store)
    batches = [
        [("02:10", "02:30"), ("09:00", "09:10")],
        [("02:20", "02:40")],
        [("02:30", "02:50")],
    ]
    for batch_id, times in enumerate(batches):
        totals.write_batch(create_trip_messages(spark, *times), batch_id)
    totals_by_status = sorted_rows(
        totals.account(), "status", F.hour("hour_start"), "trips"
    )
    assert totals_by_status == [("closed", 2, 1), ("hour_closed", 2, 2), ("open", 9, 1)]
