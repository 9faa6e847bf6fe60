"""Test multi-file loads and exports. All input data, including malformed lines, is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.loading import backfill, exports
from flagfall.loading.requests import LoadRequest, load, read_requests, run_requests
from flagfall.loading.star import load_and_query
from flagfall.quality.deliveries import validate_files
from flagfall.sinks.parquet import ParquetTable
from flagfall.sources.dataset import TABLE_SCHEMAS
from flagfall.sources.local import create_local_dataframe
from flagfall.sources.naming import ZONE_LOOKUP_PATH, monthly_path
from tests.support import (
    count_jobs,
    list_data_files,
    make_trips,
    rows,
    sorted_rows,
    write_csv,
)

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime"


def test_requests_run_in_order_and_continue_after_failures(
    spark, tmp_path, base, store
):
    files = {
        monthly_path(2021, 1): [HEADER, "1", "2"],
        monthly_path(2021, 2): [HEADER, "3"],
        monthly_path(2021, 3): [HEADER, "bad"],
    }
    for path, lines in files.items():
        write_csv(tmp_path / path, *lines)
    request_rows = [
        (30, None, 3, None, False, None, None),
        (20, None, 2, None, False, None, 1),
        (10, None, None, None, False, None, None),
        (40, 2019, 7, None, False, None, None),
        (50, 2019, 7, monthly_path(2021, 3), True, "zones", None),
        (60, None, None, "landing", False, "zones", None),
    ]
    requests = read_requests(
        create_local_dataframe(spark, request_rows, TABLE_SCHEMAS["load_requests"])
    )
    assert requests[10] == LoadRequest()

    default_table = "yellow_taxi_data"
    assert rows(run_requests(requests, base, files, store)) == [
        (10, monthly_path(2021, 1), "csv", "yellow", default_table, "loaded", 2, False),
        (20, monthly_path(2021, 2), "csv", "yellow", default_table, "loaded", 1, True),
        (
            30,
            monthly_path(2021, 3),
            "csv",
            "yellow",
            default_table,
            "refused",
            None,
            False,
        ),
        (
            40,
            monthly_path(2019, 7),
            "csv",
            "yellow",
            default_table,
            "absent",
            None,
            False,
        ),
        (50, monthly_path(2021, 3), "csv", "zones", "zones", "loaded", 1, True),
        (60, "landing", "csv", "yellow", "zones", "absent", None, False),
    ]
    assert rows(store.table(default_table).read(), "VendorID") == [(3,)]


@pytest.mark.parametrize("records", [[], ["1", "1", ",,", "NA"]])
def test_logging_target_row_count_triggers_no_extra_job(
    spark, tmp_path, base, store, records
):
    request, logs = LoadRequest(), []
    write_csv(tmp_path / request.path, HEADER, *records)

    def run():
        logs.append(run_requests({1: request}, base, [request.path], store))

    assert count_jobs(spark, run) == count_jobs(
        spark, lambda: load(request, base, store)
    )
    assert rows(logs[0], "status", "row_count") == [("loaded", len(records))]


def test_backfill_handles_schema_drift_and_skips_invalid_months(tmp_path, base, store):
    write_csv(tmp_path / monthly_path(2020, 11), f"{HEADER},note", "1,,,007")
    write_csv(tmp_path / monthly_path(2020, 12), f"meter,note,{HEADER}", "5,text,2")
    write_csv(tmp_path / monthly_path(2021, 1), HEADER, "bad")
    write_csv(tmp_path / monthly_path(2021, 3), f"{HEADER},meter")
    table = store.table("trips", backfill.FILE_MONTH_PARTITION_COLS)

    outcomes = backfill.backfill_csv_months(
        base, table, date(2020, 11, 1), date(2021, 3, 1)
    )
    statuses = [outcome.status for outcome in outcomes.values()]
    assert statuses == ["loaded", "loaded", "refused", "absent", "loaded"]
    assert sorted_rows(
        table.read(), "file_month", "index", "VendorID", "note", "meter"
    ) == [
        ("2020-11", 0, 1, "007", None),
        ("2020-12", 0, 2, "text", 5),
    ]


def test_backfill_handles_column_case_changes_large_integers_and_truncated_file(
    tmp_path, base, store
):
    large_int = 2**53 + 1
    january_row = f"0,{large_int},{large_int}"
    write_csv(
        tmp_path / monthly_path(2021, 1),
        f"airport_fee,meter,code,{HEADER}",
        january_row,
    )
    write_csv(
        tmp_path / monthly_path(2021, 2),
        f"Airport_fee,METER,code,{HEADER}",
        "1.25,NA,0.5",
    )
    write_csv(truncated_file := tmp_path / monthly_path(2021, 3), HEADER, "1")
    truncated_file.write_bytes(truncated_file.read_bytes()[:-12])
    table = store.table("trips", backfill.FILE_MONTH_PARTITION_COLS)

    outcomes = backfill.backfill_csv_months(
        base, table, date(2021, 1, 1), date(2021, 3, 1)
    )
    assert [outcome.status for outcome in outcomes.values()] == [
        "loaded",
        "loaded",
        "refused",
    ]
    assert sorted_rows(table.read(), "airport_fee", "meter", "code") == [
        (0.0, large_int, str(large_int)),
        (1.25, None, "0.5"),
    ]


def test_backfill_overwrites_only_requested_months(tmp_path, base, store):
    table = store.table("trips", backfill.FILE_MONTH_PARTITION_COLS)
    for month in (1, 2, 3):
        write_csv(tmp_path / monthly_path(2021, month), HEADER, str(month))
    backfill.backfill_csv_months(base, table, date(2021, 1, 1), date(2021, 3, 1))
    write_csv(tmp_path / monthly_path(2021, 2), f"{HEADER},note", "9,,,new")
    write_csv(tmp_path / monthly_path(2021, 3), HEADER)
    backfill.backfill_csv_months(base, table, date(2021, 2, 1), date(2021, 3, 1))
    assert sorted_rows(table.read(), "VendorID", "note") == [(1, None), (9, "new")]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, base, store):
    class OctoberFailingTable(ParquetTable):
        def replace_partitions(self, df):
            super().replace_partitions(df.filter("file_month != '2025-10' OR id < 4"))
            if df.first().file_month == "2025-10":
                raise InterruptedError

    files = {
        month: base / f"{month}.parquet" for month in ("2025-11", "2025-10", "2025-09")
    }
    for file in files.values():
        spark.range(10).write.parquet(file.path)
    table = store.table("trips", backfill.FILE_MONTH_PARTITION_COLS)

    with pytest.raises(InterruptedError):
        backfill.resume_parquet_months(
            files, OctoberFailingTable(table.location, table.partition_by)
        )
    assert table.read().count() == 14
    assert backfill.resume_parquet_months(files, table) == ["2025-10", "2025-11"]
    committed_files = list_data_files(table)
    assert backfill.resume_parquet_months(files, table) == []
    assert list_data_files(table) == committed_files
    assert sorted_rows(table.read()) == [
        (n, month) for n in range(10) for month in sorted(files)
    ]


def test_reexporting_month_overwrites_only_that_month(spark, tmp_path, base):
    daily_df = create_local_dataframe(
        spark, [(1, 3), (2, 4)], "day bigint, num_passengers bigint"
    )
    october_df = exports.export_month(daily_df, base, 10)
    exports.export_month(daily_df, base, 9)
    assert rows(exports.export_month(daily_df.filter("day = 2"), base, 9)) == [
        (2, 4, 9)
    ]
    assert sorted_rows(october_df) == [(1, 3, 10), (2, 4, 10)]
    assert {path.name for path in tmp_path.iterdir()} == {
        "output_9.parquet",
        "output_10.parquet",
    }


def test_export_year_is_idempotent(spark, tmp_path, base):
    pickups = ["2025-01-01", "2025-12-31 23:59:59", "2025-12-01", "2026-01-01", None]
    trips_df = make_trips(spark, *({"pickup_at": pickup} for pickup in pickups))
    for _ in range(2):
        assert sorted_rows(
            exports.summarize_exports(exports.export_year(trips_df, base, 2025))
        ) == [
            (1, "output_1.parquet", 1, 12.0),
            (12, "output_12.parquet", 2, 24.0),
        ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "output_1.parquet",
        "output_12.parquet",
    }


def test_stale_export_is_deleted_when_month_has_no_trips(spark, tmp_path, base):
    trips_df = make_trips(
        spark, {"pickup_at": "2025-09-01"}, {"pickup_at": "2025-10-01"}
    )
    exports.export_year(trips_df, base, 2025)
    exports.export_year(trips_df.filter("month(pickup_at) = 9"), base, 2025)
    assert [path.name for path in tmp_path.glob("output_*")] == ["output_9.parquet"]


def test_queries_run_against_loaded_tables(spark, tmp_path, base, store):
    trips_df = make_trips(
        spark, {"trip_distance": 1.0}, {"pulocationid": 2, "total_amount": 20.0}
    )
    trips_df = trips_df.withColumn("lpep_pickup_datetime", F.col("pickup_at")).drop(
        "pickup_at"
    )
    trips_df.write.parquet((base / "green.parquet").path)
    lookup_lines = [
        "LocationID,Borough,Zone",
        "1,A,Tarrow Quay",
        "1,A,Tarrow Quay",
        '2,B,"NA"',
    ]

    write_csv(tmp_path / ZONE_LOOKUP_PATH, *lookup_lines)
    result_df = load_and_query(base, store, "green.parquet", "trips")
    assert rows(result_df) == [(1, date(2025, 11, 18), "A | Tarrow Quay", "B | ")]

    write_csv(tmp_path / ZONE_LOOKUP_PATH, *lookup_lines, "bad")
    result_df = load_and_query(base, store, "green.parquet", "trips")
    assert rows(result_df) == [(1, date(2025, 11, 18), None, None)]
