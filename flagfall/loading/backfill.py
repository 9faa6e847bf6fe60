"""Backfill monthly files into a single table partitioned by ``file_month``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import map_concurrently
from flagfall.loading.ingest import LoadResult, report_missing_file, report_load_result
from flagfall.operators.csv_records import select_header_columns, with_file_months
from flagfall.schemas import YELLOW
from flagfall.sinks.parquet import ParquetTable
from flagfall.sources.csv_archive import CsvArchive
from flagfall.sources.csv_lines import read_csv_lines
from flagfall.sources.csv_verdicts import (
    FileValidationResult,
    validate_archive,
    merge_column_types,
)
from flagfall.sources.files import (
    InvalidFileError,
    get_index_column_name,
    read_parquet,
    translate_read_errors,
)
from flagfall.sources.naming import monthly_path
from flagfall.storage import Location
from flagfall.workspace import ScratchDir

FILE_MONTH_PARTITION_COLS = ("file_month",)

_COMPLETION_MARKERS = "_finished"


def backfill_csv_months(
    base: Location, table: ParquetTable, first_month: date, last_month: date
) -> dict[str, LoadResult]:
    """Convert a range of monthly yellow CSV files to Parquet and return each month's load result.

    Each valid file overwrites its own partition; rejected, corrupt or missing files do not block the
    others. Columns are merged by case-insensitive name to allow schema drift. Gzip is not
    splittable, so files are decompressed concurrently, then share one validation and one write pass.
    """
    paths = _monthly_paths(first_month, last_month)
    results = {
        month: report_missing_file(path)
        for month, path in paths.items()
        if not (base / path).exists()
    }
    months = [month for month in paths if month not in results]

    def read_month(month: str) -> CsvArchive | None:
        try:
            with translate_read_errors(base / paths[month]):
                return read_csv_lines(
                    base / paths[month], YELLOW, scratch, months.index(month)
                )
        except InvalidFileError as error:
            results[month] = report_load_result(paths[month], str(error))
            return None

    with ScratchDir(base.spark) as scratch:
        files = zip(
            months, map_concurrently(base.spark, read_month, months), strict=True
        )
        if readable := {month: file for month, file in files if file}:
            lines = reduce(DataFrame.union, (file.lines for file in readable.values()))
            archive = CsvArchive([file.files[0] for file in readable.values()], lines)
            validations = dict(zip(readable, validate_archive(archive), strict=True))
            _write_months(
                archive, {m: v for m, v in validations.items() if not v.refusal}, table
            )
            results |= {
                month: report_load_result(paths[month], v.refusal)
                for month, v in validations.items()
            }
    return dict(sorted(results.items()))


def resume_parquet_months(
    files: Mapping[str, Location], table: ParquetTable
) -> list[str]:
    """Load the monthly Parquet files not completed by a previous run and return their months.

    A file's completion marker is written to the table directory only after its rows are committed.
    Each load overwrites its month's partition, removing any partial output of an interrupted run.
    """
    newly_loaded = []
    for month, file in sorted(files.items()):
        marker = table.location / _COMPLETION_MARKERS / quote(month, safe="")
        if marker.exists():
            continue
        table.replace_partitions(
            read_parquet(file).withColumn("file_month", F.lit(month))
        )
        marker.write_text(file.path)
        newly_loaded.append(month)
    return newly_loaded


def _write_months(
    archive: CsvArchive,
    validations: Mapping[str, FileValidationResult],
    table: ParquetTable,
) -> None:
    nonempty_months = {
        result.file: month for month, result in validations.items() if result.records
    }
    if nonempty_months:
        archive = archive.only(nonempty_months)
        records = with_file_months(archive.records(), nonempty_months)
        types = merge_column_types(
            result for result in validations.values() if result.records
        )
        leading_cols = [
            "file_month",
            F.col("line_id").alias(get_index_column_name(types)),
        ]
        table.replace_partitions(
            select_header_columns(records, archive, leading_cols, types)
        )
    for month in validations.keys() - nonempty_months.values():
        table.empty_partition(month)


def _monthly_paths(first_month: date, last_month: date) -> dict[str, str]:
    first, last = (day.year * 12 + day.month - 1 for day in (first_month, last_month))
    months = ((index // 12, index % 12 + 1) for index in range(first, last + 1))
    return {f"{year}-{month:02d}": monthly_path(year, month) for year, month in months}
