"""Test that table and report updates are idempotent and independent of arrival order."""

from datetime import date

from pyspark.sql import functions as F
from flagfall.maintenance.appends import append_new_months
from flagfall.maintenance.resends import merge_resends, store_base_trips
from flagfall.maintenance.route_revenue import RouteRevenueReport
from flagfall.operators.partitioning import BY_PICKUP_MONTH
from flagfall.sinks.parquet import ParquetTable
from flagfall.sources.dataset import Dataset
from tests.support import (
    list_data_files,
    make_trips,
    make_zones,
    rows,
    sorted_rows,
    simulate_crash,
)


def test_new_batch_rewrites_only_affected_date_partitions(spark, store):
    report = RouteRevenueReport(store, make_zones(spark, (1, "A", "a"), (2, "B", "b")))
    october_df = make_trips(
        spark, {"pickup_at": "2025-10-30"}, {"pickup_at": "2025-10-31"}
    )
    report.add_trips("10", october_df)
    original_files = list_data_files(report.report)
    report.add_trips(
        "11", make_trips(spark, {"pickup_at": "2025-10-31"}, {"pickup_at": None})
    )

    (unchanged_file,) = original_files & list_data_files(report.report)
    assert "pickup_date=2025-10-30" in unchanged_file
    assert sorted_rows(report.read(), "pickup_date", "trips") == [
        (None, 1),
        (date(2025, 10, 30), 1),
        (date(2025, 10, 31), 2),
    ]


def test_append_skips_existing_trips_but_keeps_duplicates_within_a_file(spark, store):
    first_df = make_trips(spark, {}, {}, {"pickup_at": None, "tip_amount": None})
    second_df = make_trips(
        spark,
        {},
        {"pickup_at": None, "tip_amount": float("nan")},
        {"vendorid": 2},
        {"vendorid": 2},
    )
    batches = [("10", first_df), ("11", second_df), ("11", second_df)]
    log_df = append_new_months(store.table("trips", BY_PICKUP_MONTH), batches)
    assert rows(log_df) == [(1, "10", 3, 0, 3), (2, "11", 2, 2, 5), (3, "11", 0, 4, 5)]


def test_duplicate_and_stale_resends_do_not_rewrite_files(spark, awkward_data, store):
    resends_df = Dataset(spark, awkward_data).table("green_resends")
    table = store.table("resends", BY_PICKUP_MONTH)
    merge_resends(table, resends_df)
    original_files = list_data_files(table)
    merge_resends(table, resends_df)
    merge_resends(table, resends_df.filter(F.dayofmonth("issued_at") == 1))
    assert original_files and list_data_files(table) == original_files


def test_reloading_changed_batch_removes_stale_date_partitions(spark, store):
    report = RouteRevenueReport(store, make_zones(spark, (1, "A", "a"), (2, "B", "b")))
    pickups = ["2025-11-01", "2025-11-02", "2025-10-31", None]
    report.add_trips(
        "11", make_trips(spark, *({"pickup_at": pickup} for pickup in pickups))
    )
    updated_df = make_trips(spark, {"pickup_at": pickups[0]})
    with simulate_crash(ParquetTable, "rewrite", 1):
        report.add_trips("11", updated_df)
    report.add_trips("11", updated_df)
    assert rows(report.read(), "pickup_date", "trips") == [(date(2025, 11, 1), 1)]
    assert report.trips.read().count() == 1
