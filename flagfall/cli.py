"""Validate and load delivered files, maintain tables, or run a job on a data directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Collection, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from flagfall.cli_options import (
    connect_jdbc_store,
    add_job_arguments,
    add_jdbc_arguments,
    build_job_kwargs,
)
from flagfall.jobs import all_jobs
from flagfall.loading.archive import BY_ARCHIVE_MONTH, archive_months
from flagfall.loading.backfill import FILE_MONTH_PARTITION_COLS, backfill_csv_months
from flagfall.loading.ingest import LoadResult
from flagfall.loading.requests import LoadRequest, load
from flagfall.operators.csv_records import get_invalid_records
from flagfall.session import build_session
from flagfall.sinks.catalog import CatalogStore
from flagfall.sinks.compaction import MAX_FILE_ROWS, compact
from flagfall.sinks.parquet import ParquetStore, ParquetTable
from flagfall.sinks.table import Store
from flagfall.sources.csv_lines import read_csv_lines
from flagfall.sources.csv_verdicts import validate_archive
from flagfall.sources.naming import infer_profile
from flagfall.storage import Location
from flagfall.workspace import ScratchDir


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 1 if a file was missing or rejected."""
    parser = ArgumentParser(prog="flagfall", description=__doc__)
    commands = parser.add_subparsers(required=True)
    _add_load_arguments(
        commands.add_parser("load", help="load one CSV or Parquet file into a table")
    )
    _add_backfill_arguments(
        commands.add_parser("backfill", help="load a range of yellow CSV months")
    )
    _add_check_arguments(
        commands.add_parser("check", help="show why a CSV file would be refused")
    )
    _add_archive_arguments(
        commands.add_parser("archive", help="move old months out of a database")
    )
    _add_compact_arguments(
        commands.add_parser("compact", help="gather the small files of a table")
    )
    _add_run_arguments(commands.add_parser("run", help="run a job on a data folder"))
    commands.add_parser("jobs", help="list the jobs").set_defaults(
        command=_handle_list_jobs
    )
    options = parser.parse_args(argv)
    return options.command(options)


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_load, **vars(LoadRequest()))
    parser.add_argument("deliveries", help="the folder that files are delivered to")
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--warehouse", help="keep the table as Parquet in this folder"
    )
    store_group.add_argument(
        "--database", help="keep the table in this database of Spark's catalog"
    )
    store_group.add_argument(
        "--jdbc-url", help="keep the table in this relational database"
    )
    add_jdbc_arguments(parser)
    parser.add_argument("--year", type=int, help="the year of the yellow file to load")
    parser.add_argument(
        "--month", type=int, help="the month of the yellow file to load"
    )
    parser.add_argument(
        "--url", help="load this path, relative to the delivery folder, instead"
    )
    parser.add_argument(
        "--is-zones", action="store_true", help="read a CSV as a zone lookup"
    )
    parser.add_argument("--target-table", help="the table to load")
    parser.add_argument(
        "--batch-size", type=int, help="rows per batch sent to a database"
    )
    parser.add_argument("--mode", choices=["replace", "append"], default="replace")


def _handle_load(options: Namespace) -> int:
    spark = build_session()
    request = LoadRequest(
        *(getattr(options, field.name) for field in fields(LoadRequest))
    )
    base_dir = Location(spark, options.deliveries)
    return _report_results(
        [load(request, base_dir, _get_store(spark, options), options.mode)]
    )


def _get_store(spark: SparkSession, options: Namespace) -> Store:
    if options.jdbc_url:
        return connect_jdbc_store(spark, options)
    if options.database:
        return CatalogStore(spark, options.database)
    return ParquetStore.at(spark, options.warehouse)


def _add_backfill_arguments(parser: ArgumentParser) -> None:
    def month(text: str) -> date:
        return date.fromisoformat(f"{text}-01")

    parser.set_defaults(command=_handle_backfill)
    parser.add_argument("deliveries", help="the folder that files are delivered to")
    parser.add_argument("table", help="the folder of the table, which is kept by month")
    parser.add_argument("first", type=month, help="the first month, as YYYY-MM")
    parser.add_argument("last", type=month, help="the last month, as YYYY-MM")


def _handle_backfill(options: Namespace) -> int:
    spark = build_session()
    base_dir = Location(spark, options.deliveries)
    table = ParquetTable(Location(spark, options.table), FILE_MONTH_PARTITION_COLS)
    return _report_results(
        backfill_csv_months(base_dir, table, options.first, options.last).values()
    )


def _report_results(results: Collection[LoadResult]) -> int:
    for result in results:
        print(*filter(None, (result.path, result.status, result.reason)), sep=": ")
    return int(any(result.status != "loaded" for result in results))


def _add_check_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_check)
    parser.add_argument("path", help="the CSV file")
    parser.add_argument(
        "--is-zones", action="store_true", help="read it as a zone lookup"
    )


def _handle_check(options: Namespace) -> int:
    spark = build_session()
    profile = infer_profile(options.path, options.is_zones)
    with ScratchDir(spark) as scratch:
        archive = read_csv_lines(Location(spark, options.path), profile, scratch)
        (result,) = validate_archive(archive, infer_types=False)
        print(result.refusal or f"all {result.records} records are good")
        if result.first_bad_line_id is not None:
            get_invalid_records(archive).drop("file_id").orderBy("line_id").show(
                truncate=False
            )
    return int(result.refusal is not None)


def _add_archive_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_archive)
    parser.add_argument("table", help="the database table of trips")
    parser.add_argument(
        "archive", help="the folder of the archive, which is kept by month"
    )
    parser.add_argument("year", type=int, help="the year of the last month to move")
    parser.add_argument(
        "month", type=int, choices=range(1, 13), help="the last month to move"
    )
    parser.add_argument("--jdbc-url", required=True, help="the address of the database")
    add_jdbc_arguments(parser)


def _handle_archive(options: Namespace) -> int:
    spark = build_session()
    trips = connect_jdbc_store(spark, options).table(options.table)
    archive = ParquetTable(Location(spark, options.archive), BY_ARCHIVE_MONTH)
    archive_months(trips, archive, options.year, options.month)
    return 0


def _add_compact_arguments(parser: ArgumentParser) -> None:
    parser.set_defaults(command=_handle_compact)
    parser.add_argument("table", help="the folder of the table")
    parser.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)


def _handle_compact(options: Namespace) -> int:
    compact(
        ParquetTable.open(Location(build_session(), options.table)),
        options.max_file_rows,
    )
    return 0


def _add_run_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(
        required=True, metavar="job", help="see the jobs command"
    )
    for name, job in all_jobs().items():
        job_parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.set_defaults(command=_handle_run, job=job)
        job_parser.add_argument("data_dir", help="the folder that holds the tables")
        job_parser.add_argument(
            "--warehouse", help="the folder for the tables that the job keeps, if any"
        )
        job_parser.add_argument(
            "--output", help="store the result as a table here instead of showing it"
        )
        add_job_arguments(job_parser, job)


def _handle_run(options: Namespace) -> int:
    spark = build_session()
    result = options.job(
        spark, options.data_dir, **build_job_kwargs(spark, options.job, options)
    )
    if options.output:
        ParquetTable(Location(spark, options.output)).replace(result)
    else:
        result.show(truncate=False)
    return 0


def _handle_list_jobs(options: Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job)}")
    return 0
