"""Compact the small files left by repeated appends into fewer, larger files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flagfall.operators.columns import count_and_checksum, require_same_rows
from flagfall.sinks.parquet import FILE_COLUMN, ParquetTable, count_rows_per_file
from flagfall.sources.local import create_local_lookup

MAX_FILE_ROWS = 1_000_000


def compact(
    table: ParquetTable, max_file_rows: int = MAX_FILE_ROWS, **partition_spec: object
) -> None:
    """Compact each partition so it has at most one small file and no empty or oversized files.

    A file is small if it has fewer than half of ``max_file_rows`` rows. Already compacted
    partitions and well-sized files are not rewritten. The new files are read back and validated
    against the originals before replacing them. Keyword arguments, such as
    ``file_month="2025-11"``, restrict compaction to the matching partitions.
    """
    if unknown_columns := partition_spec.keys() - set(table.partition_by):
        raise ValueError(f"{min(unknown_columns)} is not a partition column")
    table.finish_stopped_rewrite()
    table_df = table.scan()
    file_stats = {
        table.file_path(uri): (uri, n)
        for uri, n in count_rows_per_file(table_df).items()
    }
    target_dirs = table.partition_path(
        [partition_spec.get(name) for name in table.partition_by]
    ).split("/")
    target_dirs = {
        folder
        for name, folder in zip(table.partition_by, target_dirs)
        if name in partition_spec
    }

    replaced_paths, row_offsets = [], []
    for folder, paths in _group_files_by_partition(
        map(table.file_path, table_df.inputFiles())
    ).items():
        if target_dirs <= set(folder.split("/")):
            row_counts = {
                path: file_stats[path][1] if path in file_stats else 0 for path in paths
            }
            paths_to_compact = _select_files_to_compact(row_counts, max_file_rows)
            non_empty_files = [
                file_stats[path] for path in paths_to_compact if path in file_stats
            ]
            offsets = accumulate(
                (row_count for _, row_count in non_empty_files), initial=0
            )
            row_offsets += [
                (uri, offset) for (uri, _), offset in zip(non_empty_files, offsets)
            ]
            replaced_paths += paths_to_compact
    if not replaced_paths:
        return

    source_df = table_df.filter(
        F.col(FILE_COLUMN).isin([uri for uri, _ in row_offsets])
    )
    expected_df = source_df.drop(FILE_COLUMN)
    observation = Observation()
    # Number rows consecutively within each partition so that all but one of its new files are full.
    indexed_df = source_df.withColumn("_row", F.col("_metadata.row_index"))
    indexed_df = indexed_df.observe(
        observation, *count_and_checksum(expected_df.columns)
    ).join(
        create_local_lookup(
            table_df.sparkSession,
            row_offsets,
            f"{FILE_COLUMN} string, _first_row bigint",
        ),
        FILE_COLUMN,
    )
    output_file_index = F.expr(f"(_first_row + _row) DIV {max_file_rows}")

    def validate_staged(staged_table: ParquetTable) -> None:
        copied_count = require_same_rows(
            expected_df, staged_table.scan().drop(FILE_COLUMN), observation
        )
        if copied_count != sum(
            file_stats[path][1] for path in replaced_paths if path in file_stats
        ):
            raise RuntimeError(
                f"the copy of {copied_count} rows differs from the old files' footers"
            )

    table.rewrite(
        replaced_paths,
        indexed_df.repartition(*table.partition_by, output_file_index).drop(
            FILE_COLUMN, "_row", "_first_row"
        ),
        check=validate_staged,
        maxRecordsPerFile=max_file_rows,
    )


def with_file_numbers(table: ParquetTable) -> DataFrame:
    """Return the table with ``file_no``, the 1-based index of each row's file in its partition."""
    table_df = table.scan()
    files_by_partition = _group_files_by_partition(count_rows_per_file(table_df))
    file_numbers = [
        (uri, number)
        for uris in files_by_partition.values()
        for number, uri in enumerate(uris, 1)
    ]
    file_numbers = create_local_lookup(
        table_df.sparkSession, file_numbers, f"{FILE_COLUMN} string, file_no int"
    )
    return table_df.join(file_numbers, FILE_COLUMN).drop(FILE_COLUMN)


def _group_files_by_partition(files: Iterable[str]) -> dict[str, list[str]]:
    partitions = defaultdict(list)
    for file in sorted(files):
        partitions[file.rpartition("/")[0]].append(file)
    return partitions


def _select_files_to_compact(row_counts: dict[str, int], max_rows: int) -> list[str]:
    """Return the files in one partition that need to be rewritten."""
    files = [
        path
        for path, row_count in row_counts.items()
        if not max_rows <= 2 * row_count <= 2 * max_rows
    ]
    return [] if len(files) == 1 and 0 < row_counts[files[0]] <= max_rows else files
