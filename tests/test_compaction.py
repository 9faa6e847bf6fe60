"""Test that compaction rewrites a table's files without changing its rows."""

from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flagfall.operators.columns import count_and_checksum, require_same_rows
from flagfall.sinks.compaction import compact, with_file_numbers
from flagfall.sinks.parquet import ParquetTable
from flagfall.storage import Location
from tests.support import count_jobs, list_data_files, sorted_rows, simulate_crash

FILE_ROWS = {
    "many": [3] * 8 + [7],
    "too large": [23],
    "in order": [10, 5, 4],
    None: [1, 1],
}


@pytest.fixture
def table(spark, store):
    table = store.table("trips", ["part"])
    files = [
        (part, row_count) for part, sizes in FILE_ROWS.items() for row_count in sizes
    ]
    part, row_count = (
        F.get(F.lit(list(column)), F.col("id").cast("int")) for column in zip(*files)
    )
    task_per_file_df = spark.range(len(files), numPartitions=len(files))
    row_numbers = F.explode(F.sequence(F.lit(1), row_count))
    table.append(task_per_file_df.select(part.alias("part"), row_numbers.alias("n")))
    return table


def get_file_row_counts(table):
    counts_by_partition = defaultdict(list)
    counts_df = with_file_numbers(table).groupBy("part", "file_no").count()
    for part, file_no, row_count in sorted_rows(counts_df):
        counts_by_partition[part].append(row_count)
        assert file_no == len(counts_by_partition[part])
    return {
        part: sorted(row_counts) for part, row_counts in counts_by_partition.items()
    }


def test_compaction_rewrites_only_poorly_sized_files_and_is_idempotent(spark, table):
    empty_df = table.read().drop("part").limit(0)
    empty_df.write.parquet((table.location / table.partition_path(["none"])).path)
    original_rows = sorted_rows(table.read())
    original_files = list_data_files(table)
    compact(table, max_file_rows=10)
    assert sorted_rows(table.read()) == original_rows
    assert get_file_row_counts(table) == {
        "many": [4, 7, 10, 10],
        "too large": [3, 10, 10],
        "in order": [4, 5, 10],
        None: [2],
    }
    compacted_files = list_data_files(table)
    assert (len(compacted_files), len(compacted_files & original_files)) == (11, 4)
    compact(table, max_file_rows=10)
    assert list_data_files(table) == compacted_files


def test_compaction_supports_partition_filters(table):
    with pytest.raises(ValueError, match="not a partition column"):
        compact(table, n=1)
    compact(ParquetTable.open(table.location), part=None)
    original_counts = {
        part: sorted(row_counts) for part, row_counts in FILE_ROWS.items()
    }
    assert get_file_row_counts(table) == original_counts | {None: [2]}


def test_compaction_aborts_when_staged_rows_are_missing(table):
    class RowDroppingTable(ParquetTable):
        def stage(self, df, **options):
            return super().stage(df.filter("n > 1"), **options)

    original_files = list_data_files(table)
    with pytest.raises(RuntimeError, match="differs"):
        compact(RowDroppingTable(table.location, table.partition_by))
    assert list_data_files(table) == original_files


def test_compaction_aborts_when_staged_values_differ(table):
    class ValueCorruptingTable(ParquetTable):
        def stage(self, df, **options):
            return super().stage(
                df.withColumn("n", F.nullif("n", F.lit(23))), **options
            )

    original_files = list_data_files(table)
    with pytest.raises(RuntimeError, match="differs"):
        compact(
            ValueCorruptingTable(table.location, table.partition_by), max_file_rows=10
        )
    assert list_data_files(table) == original_files


def test_compaction_aborts_when_scan_misses_files(table, monkeypatch):
    get_original_uri = Location.uri.fget
    original_files = list_data_files(table)
    monkeypatch.setattr(
        Location, "uri", property(lambda file: f"other-{get_original_uri(file)}")
    )
    with pytest.raises(RuntimeError, match="differs"):
        compact(table)
    assert list_data_files(table) == original_files


def test_valid_copy_passes_when_observation_double_counts_rows(spark):
    original_df = spark.range(5)
    observation = Observation()
    original_df.union(spark.range(2)).observe(
        observation, *count_and_checksum(["id"])
    ).collect()
    assert require_same_rows(original_df, original_df, observation) == 5


def test_only_rewrite_and_validation_trigger_jobs(spark, table):
    # The rewrite needs a broadcast, a shuffle and a write; validation needs a two-stage aggregate.
    assert count_jobs(spark, lambda: compact(table)) == 5
    assert count_jobs(spark, lambda: compact(table)) == 0
    assert count_jobs(spark, lambda: with_file_numbers(table)) == 0


def test_compaction_handles_special_characters_nulls_duplicates_and_empty_files(
    spark, base
):
    table, part = ParquetTable(base / "a b%20[1]é#", ["part"]), "x y/%:é+"
    expected_rows = [
        (None, None),
        (None, None),
        (part, None),
        (part, None),
        (part, 1),
        (part, 1),
    ]
    df = spark.createDataFrame(expected_rows[::2], "part string, n bigint").coalesce(1)
    table.admit(df)
    compact(table)
    assert sorted_rows(with_file_numbers(table)) == []

    table.append(df)
    table.append(df)
    partition_dir = table.location / table.partition_path([part])
    df.drop("part").limit(0).write.parquet(partition_dir.path, mode="append")
    assert get_file_row_counts(table) == {None: [1, 1], part: [2, 2]}
    compact(table)
    assert sorted_rows(with_file_numbers(table)) == [(*row, 1) for row in expected_rows]

    df.drop("part").limit(0).write.parquet((table.location / "part=none").path)
    compact(table)
    assert len(list_data_files(table)) == 2


@pytest.mark.parametrize("moves", [0, 5, 17])
def test_interrupted_compaction_can_be_retried(table, moves):
    original_rows = sorted_rows(table.read())
    with simulate_crash(Location, "move_to", moves) as crash:
        compact(table)
    compact(table)
    assert (
        crash.happened
        and sorted_rows(table.read()) == original_rows
        and len(list_data_files(table)) == 4
    )
