"""Read a plain or compressed CSV file into lines numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.schemas import CsvProfile
from flagfall.sources.csv_archive import CsvArchive, CsvFile, CsvLayout
from flagfall.sources.local import create_local_lookup
from flagfall.storage import Location
from flagfall.workspace import ScratchDir

# Small row groups allow parallel parsing even when a single task had to decompress the input.
_SPOOL_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

_SPLIT_KEYS = ["part", "split_start"]

# ``monotonically_increasing_id`` starts each task at a multiple of this.
_POSITIONS_PER_TASK = 2**33


def read_csv_lines(
    file: Location, profile: CsvProfile, scratch: ScratchDir, file_id: int = 0
) -> CsvArchive:
    """Read one CSV file into an archive whose ``line_id`` is the record index.

    The index numbers the non-empty data lines consecutively from 0. A directory is treated as one
    multipart file: parts are ordered by name, and each may start with the header. The archive
    remains readable for as long as ``scratch`` exists.

    Lines are never shuffled or sorted. They are numbered within each input split and materialized
    once, so the IDs are stable across task retries. A per-split offset then makes them contiguous.
    """
    spooled_df, splits, lines_by_position = _spool_lines(_scan_lines(file), scratch)
    header, offsets = _get_header_and_offsets(spooled_df, splits, lines_by_position)

    offset_schema = "part string, split_start bigint, first bigint, shift bigint"
    lines_df = (
        spooled_df.join(
            create_local_lookup(file.spark, offsets, offset_schema), _SPLIT_KEYS
        )
        .filter(F.col("position") >= F.col("first"))
        .selectExpr(f"{file_id}L AS file_id", "position + shift AS line_id", "line")
    )
    return CsvArchive(
        [CsvFile(file_id, file.path, CsvLayout.of(profile, header))], lines_df
    )


def _scan_lines(file: Location) -> DataFrame:
    """Read non-empty lines with their input split and a ``position`` consecutive within it."""
    return (
        file.spark.read.text(file.pattern)
        .filter("value != ''")
        .selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )


def _spool_lines(
    lines_df: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[tuple], dict[int, str]]:
    """Materialize the lines and return them with split statistics and each task's first line.

    The statistics are each split's first position and line count. This collects one row per input
    split to the driver, comparable to what Spark needs to plan the scan.
    """
    is_first_in_task = F.col("position") % _POSITIONS_PER_TASK == 0
    spooled_df, metrics = scratch.store_observed(
        lines_df,
        _SPOOL_OPTIONS,
        lines=F.count("*"),
        last_split=F.max("split_start"),
        openings=F.collect_list(
            F.when(is_first_in_task, F.struct("part", "position", "line"))
        ),
    )
    first_rows = metrics["openings"]
    if metrics["last_split"] == 0 and len(lines_df.inputFiles()) == 1:
        # For a single-split file, such as gzip, reuse the observed line count.
        splits = [(first_rows[0].part, 0, first_rows[0].position, metrics["lines"])]
    else:
        splits = sorted(
            spooled_df.groupBy(*_SPLIT_KEYS)
            .agg(F.min("position"), F.count("*"))
            .collect()
        )
    return spooled_df, splits, {row.position: row.line for row in first_rows}


def _get_header_and_offsets(
    spooled_df: DataFrame, splits: list[tuple], lines_by_position: dict[int, str]
) -> tuple[str | None, list[tuple]]:
    """Return the header and each split's first record position and position-to-index offset."""
    part_starts = {part: start for part, _, start, _ in reversed(splits)}
    # A part's first line only needs a lookup if the part followed another within the same task.
    if missing_positions := set(part_starts.values()) - lines_by_position.keys():
        first_lines_df = spooled_df.filter(F.col("position").isin(missing_positions))
        lines_by_position = lines_by_position | dict(
            first_lines_df.select("position", "line").collect()
        )
    first_lines = {
        part: lines_by_position[start] for part, start in part_starts.items()
    }

    header = first_lines[min(first_lines)] if first_lines else None
    records_before, offsets = 0, []
    for part, split_start, start, line_count in splits:
        header_count = int(start == part_starts[part] and first_lines[part] == header)
        first_position = start + header_count
        offsets.append(
            (part, split_start, first_position, records_before - first_position)
        )
        records_before += line_count - header_count
    return header, offsets
