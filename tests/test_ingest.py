"""Test single-file ingestion. All input files, including the corrupt ones, are synthetic."""

import gzip
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.loading.ingest import ingest
from flagfall.operators.columns import take_first_rows
from flagfall.schemas import GREEN, YELLOW, ZONES
from flagfall.sources.csv_lines import read_csv_lines
from flagfall.sources.files import read_month, read_zones
from flagfall.sources.naming import infer_format, monthly_path, infer_profile
from flagfall.workspace import ScratchDir, get_checkpoint_folder
from tests.support import (
    count_jobs,
    get_query_plan,
    rows,
    override_setting,
    sorted_rows,
    write_csv,
)

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime"


@pytest.fixture
def table(store):
    return store.table("target")


@pytest.mark.parametrize(
    "name", ["trips.csv", "trips.csv.gz", "odd [1] {a,b} 100%*.csv"]
)
def test_columns_resolve_by_name_and_keep_original_names(tmp_path, base, table, name):
    write_csv(
        tmp_path / name,
        'fare_amount,"tpep_dropoff_datetime",my.note,VendorID,tpep_pickup_datetime,meter,seats',
        '.5,2021-03-14 02:30:00,"a ""b"", c\\",1.0,NA,7,4',
        "",
        'NaN,"2021-01-01 00:00:00", Na ,"N/A",,8',
    )
    assert ingest(base, name, table).status == "loaded"
    assert table.read().dtypes == [
        ("index", "bigint"),
        ("fare_amount", "double"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("my.note", "string"),
        ("VendorID", "bigint"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("meter", "bigint"),
        ("seats", "double"),
    ]
    assert sorted_rows(table.read()) == [
        (0, 0.5, datetime(2021, 3, 14, 2, 30), 'a "b", c\\', 1, None, 7, 4.0),
        (1, None, datetime(2021, 1, 1), " Na ", None, None, 8, None),
    ]


def test_index_follows_file_order_across_splits_without_a_shuffle(
    spark, tmp_path, base
):
    lines = [line for n in range(5_000) for line in [str(n), *[""] * (n % 3)]]
    write_csv(tmp_path / "zones.csv", *[""] * 3_000, "LocationID", *lines)
    with override_setting(
        spark, "spark.sql.files.maxPartitionBytes", 1_000
    ), ScratchDir(spark) as scratch:
        zones_df = read_zones(base / "zones.csv", scratch)
        assert sorted_rows(zones_df) == [(n, n) for n in range(5_000)]
        assert ") Exchange" not in get_query_plan(zones_df)
        assert rows(take_first_rows(zones_df, n=2)) == [(0, 0), (1, 1)]


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path, base):
    month_dir = tmp_path / monthly_path(2020, 7)
    write_csv(month_dir / "part-1.gz", HEADER, "2", "3")
    write_csv(month_dir / "part-0.gz", HEADER, "0", "1")
    write_csv(month_dir / "part-2.gz", HEADER)
    write_csv(month_dir / "part-3.gz", "4")
    with ScratchDir(spark) as scratch:
        trips_df = read_month(base, scratch, 2020, 7)
        assert sorted_rows(trips_df, "index", "VendorID") == [(n, n) for n in range(5)]


@pytest.mark.parametrize("tasks", [1, 2, 6])
def test_part_file_order_is_independent_of_task_count(spark, tmp_path, base, tasks):
    header = "LocationID,Zone"
    parts = [
        [],
        ["", header, "1,a"],
        [header, ",", ",", "", "NA,b"],
        [""],
        ["1,a"],
        [header],
    ]
    for part_index, lines in enumerate(parts):
        write_csv(tmp_path / "zones.csv" / f"part-{part_index}", *lines)
    with override_setting(spark, "spark.sql.files.maxPartitionNum", tasks), ScratchDir(
        spark
    ) as scratch:
        zones = sorted_rows(read_zones(base / "zones.csv", scratch))
    assert zones == [
        (0, 1, "a"),
        (1, None, None),
        (2, None, None),
        (3, None, "b"),
        (4, 1, "a"),
    ]


def test_gzip_file_is_materialized_and_indexed_in_one_job(spark, tmp_path, base):
    write_csv(tmp_path / "trips.csv.gz", "", HEADER, "1", "", "1")
    with ScratchDir(spark) as scratch:
        job_count = count_jobs(
            spark, lambda: read_csv_lines(base / "trips.csv.gz", YELLOW, scratch)
        )
    assert job_count == 1


def test_invalid_header_skips_record_validation(spark, tmp_path, base, table):
    write_csv(tmp_path / "trips.csv", HEADER, "1")
    assert count_jobs(spark, lambda: ingest(base, "trips.csv", table, GREEN)) == 1
    assert not table.exists()


@pytest.mark.parametrize("lines", [[], ["", ""]])
def test_file_without_header_is_rejected(tmp_path, base, table, lines):
    write_csv(tmp_path / "zones.csv", *lines)
    assert ingest(base, "zones.csv", table, ZONES).reason == "it has no line at all"
    assert "lacks a time column" in ingest(base, "zones.csv", table, YELLOW).reason


def test_crlf_line_endings_and_bom_are_stripped(tmp_path, base, table):
    (tmp_path / "zones.csv").write_bytes("\ufeffLocationID,Zone\r\n1,Quay\r\n".encode())
    ingest(base, "zones.csv", table, ZONES)
    assert [row.asDict() for row in table.read().collect()] == [
        {"index": 0, "LocationID": 1, "Zone": "Quay"}
    ]


def test_source_column_named_index_is_preserved(tmp_path, base, table):
    write_csv(tmp_path / "zones.csv", "index,LocationID", "9,1")
    ingest(base, "zones.csv", table, ZONES)
    assert table.read().first().asDict() == {"level_0": 0, "index": 9, "LocationID": 1}


def test_header_only_file_produces_empty_table(tmp_path, base, table):
    write_csv(tmp_path / "full.csv", HEADER, "1")
    write_csv(tmp_path / "empty.csv", f"{HEADER},note")
    ingest(base, "full.csv", table)
    ingest(base, "empty.csv", table)
    assert table.read().count() == 0
    assert table.read().dtypes[-1] == ("note", "string")


def test_append_duplicates_rows_and_replace_overwrites_them(tmp_path, base, table):
    write_csv(tmp_path / "trips.csv", HEADER, "1", "1")
    ingest(base, "trips.csv", table, mode="append")
    ingest(base, "trips.csv", table, mode="append")
    assert sorted_rows(table.read(), "index") == [(0,), (0,), (1,), (1,)]
    ingest(base, "trips.csv", table)
    assert sorted_rows(table.read(), "index") == [(0,), (1,)]


@pytest.mark.parametrize(
    ("name", "content", "reason"),
    [
        ("fraction.csv", f"{HEADER}\n1\n1.5\n".encode(), "1 a bad value"),
        ("blank.csv", f"{HEADER}\n \n".encode(), "1 a bad value"),
        ("twice.csv", f"{HEADER}\n{HEADER}\n".encode(), "1 a bad value"),
        ("long.csv", f"{HEADER}\n1,,,\n".encode(), "1 lines have a bad shape"),
        (
            "evergreen.csv",
            f"{HEADER}\n1\n".encode(),
            "lacks a time column of the green",
        ),
        ("names.csv", f"{HEADER},vendorid\n".encode(), "repeats a name"),
        (
            "cut.csv.gz",
            gzip.compress(f"{HEADER}\n1\n".encode())[:-12],
            "cannot be read",
        ),
        ("text.parquet", b"this is not a Parquet file", "cannot be read"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejected_file_has_no_side_effects(
    spark, tmp_path, base, table, name, content, reason
):
    table.replace(spark.range(1))
    (tmp_path / name).write_bytes(content)
    original_checkpoints = get_checkpoint_folder(spark).children()
    outcome = ingest(base, name, table)
    assert outcome.status == "refused"
    assert reason in outcome.reason
    assert rows(table.read()) == [(0,)]
    assert get_checkpoint_folder(spark).children() == original_checkpoints


def test_profile_inference_ignores_base_location(tmp_path, base, table):
    file = tmp_path / "evergreen" / "trips.csv"
    write_csv(file, HEADER, "1")
    assert ingest(base / "evergreen", file.name, table).status == "loaded"
    assert ingest(base / "elsewhere", file.as_uri(), table).status == "refused"
    assert ingest(base / "elsewhere", str(file), table, YELLOW).status == "loaded"


def test_missing_file_does_not_create_table(base, table):
    assert ingest(base, "nothing.csv", table).status == "absent"
    assert ingest(base, "nothing.parquet", table).status == "absent"
    assert not table.exists()


def test_parquet_ingest_preserves_schema_and_converts_nan_to_null(
    tmp_path, base, table
):
    columns = {
        "VendorID": pa.array([1, 2], pa.int32()),
        "a.b": pa.array([float("nan"), 1.5], pa.float32()),
        "tip": [2.5, float("nan")],
    }
    pq.write_table(pa.table(columns), tmp_path / "trips.PARQUET")
    ingest(base, "trips.PARQUET", table)
    assert table.read().dtypes == [
        ("VendorID", "int"),
        ("a.b", "float"),
        ("tip", "double"),
    ]
    assert sorted_rows(table.read()) == [(1, None, 2.5), (2, 1.5, None)]


def test_parquet_with_corrupt_page_is_rejected(spark, tmp_path, base, table):
    table.replace(spark.range(1))
    file = tmp_path / "trips.parquet"
    pq.write_table(pa.table({"n": range(10_000)}), file)
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 100 + content[104:])
    assert ingest(base, file.name, table).status == "refused"
    assert rows(table.read()) == [(0,)]


def test_format_and_profile_are_inferred_from_path():
    assert monthly_path() == "landing/yellow_tripdata_2021-01.csv.gz"
    assert [infer_format(path) for path in ("a.PARQUET", "a.parquet.gz")] == [
        "parquet",
        "csv",
    ]
    assert infer_profile("EverGreen/yellow.csv") is GREEN
    assert infer_profile("green.csv", is_zones=True) is ZONES
    assert infer_profile("trips.csv") is YELLOW
