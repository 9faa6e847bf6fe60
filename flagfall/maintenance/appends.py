"""Append monthly files, skipping trips that already exist in the target table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from flagfall.operators.columns import replace_nans_with_null
from flagfall.operators.partitioning import with_pickup_partitions
from flagfall.sinks.merge import append_new_rows
from flagfall.sinks.parquet import ParquetTable
from flagfall.sources.local import create_local_dataframe

_LOG_SCHEMA = (
    "load_no int, file_month string, inserted bigint, skipped bigint, table_rows bigint"
)


def append_new_months(
    table: ParquetTable, files: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Append the new rows from each ``(file_month, trips)`` pair in order and return a load log."""
    log = []
    row_count = table.read().count() if table.exists() else 0
    for load_no, (file_month, trips) in enumerate(files, start=1):
        df = with_pickup_partitions(replace_nans_with_null(trips), table.partition_by)
        inserted, skipped = append_new_rows(table, df)
        row_count += inserted
        log.append((load_no, file_month, inserted, skipped, row_count))
    return create_local_dataframe(table.location.spark, log, _LOG_SCHEMA)
