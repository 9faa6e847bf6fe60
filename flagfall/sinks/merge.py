"""Idempotent merges into a partitioned table, safe to retry after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flagfall.functions.quoting import quote_identifier
from flagfall.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from flagfall.operators.partitioning import (
    repartition_for_write,
    partition_filter,
    partition_filter_from_rows,
)
from flagfall.sinks.parquet import FILE_COLUMN, FINGERPRINT_COLUMN, ParquetTable
from flagfall.workspace import ScratchDir

# The smallest partitions, up to this total size, skip the fingerprint lookup and are read in full.
MAX_UNSEARCHED_BYTES = 2**18

# An existing row with more copies than this is a hot key and is deduplicated before joining.
MAX_COPIES = 100

# Shuffle a hash instead of the long file path. A collision only causes an extra file to be read.
_FILE_HASH = f"xxhash64({FILE_COLUMN})"


def upsert(table: ParquetTable, rows: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``rows``, replacing all existing rows with the same key (using null-safe equality).

    The key must determine the partition. Matches are found by scanning only the key columns of the
    affected partitions, and only files that contain a matching key are rewritten.
    """
    with ScratchDir(table.location.spark) as scratch:
        updates_df = table.admit(scratch.store(rows))
        if updates_df.isEmpty():
            return
        existing_df = table.scan().filter(
            partition_filter_from_rows(updates_df, table.partition_by)
        )
        update_keys_df = updates_df.select(*keys)
        matched_df = join_lookup(
            existing_df, update_keys_df, keys, "left_semi", nulls_match=True
        )
        affected_files = [
            file for (file,) in matched_df.select(FILE_COLUMN).distinct().collect()
        ]

        output_df = repartition_for_write(updates_df, table.partition_by)
        if affected_files:
            affected_df = existing_df.filter(
                F.col(FILE_COLUMN).isin(affected_files)
            ).drop(FILE_COLUMN)
            unchanged_df = join_lookup(
                affected_df, update_keys_df, keys, "left_anti", nulls_match=True
            )
            output_df = unchanged_df.unionByName(output_df)
        table.rewrite(map(table.file_path, affected_files), output_df)


def append_new_rows(
    table: ParquetTable, rows: DataFrame, keep_duplicates: bool = True
) -> tuple[int, int]:
    """Append rows that are not already in the table and return the inserted and skipped counts.

    Row comparison is null-safe. Duplicates within the input are all appended or all skipped; set
    ``keep_duplicates`` to False to deduplicate them. Each row is stored with a fingerprint, so
    later appends scan only eight bytes per row, and only in the affected partitions.
    """
    rows = table.admit(
        rows.withColumn(FINGERPRINT_COLUMN, F.lit(None).cast("bigint"))
    ).drop(FINGERPRINT_COLUMN)
    incoming_df = rows.withColumn(
        FINGERPRINT_COLUMN, F.xxhash64(*map(quote_identifier, rows.columns))
    )
    existing_df = table.scan()
    if keep_duplicates and not existing_df.inputFiles():
        return _append_and_count(table, incoming_df), 0

    needs_lookup = _in_large_partitions(table)
    lookup_fingerprint = F.when(needs_lookup, F.col(FINGERPRINT_COLUMN)).alias(
        FINGERPRINT_COLUMN
    )
    with ScratchDir(rows.sparkSession) as scratch:
        # Compute the row count, affected partitions and lookup fingerprints in a single pass.
        lookup_df, metrics = scratch.store_observed(
            incoming_df.groupBy(*table.partition_by, lookup_fingerprint).agg(
                F.count("*").alias("_rows")
            ),
            rows=F.zeroifnull(F.sum("_rows")),
            partitions=F.collect_set(F.struct(*table.partition_by)),
            fingerprints=F.count(FINGERPRINT_COLUMN),
        )
        existing_df = existing_df.filter(
            partition_filter(metrics["partitions"], table.partition_by)
        )
        use_broadcast = metrics["fingerprints"] <= MAX_BROADCAST_ROWS
        matches_df = find_matching_fingerprints(
            lookup_df, existing_df, needs_lookup, use_broadcast
        )
        new_df = _exclude_existing_rows(
            incoming_df, metrics["rows"], existing_df, matches_df, scratch
        )
        inserted_count = _append_and_count(
            table, new_df if keep_duplicates else new_df.distinct()
        )
    return inserted_count, metrics["rows"] - inserted_count


def find_matching_fingerprints(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    needs_lookup: Column | bool = True,
    use_broadcast: bool = False,
) -> DataFrame:
    """Return each existing file's matching fingerprints, plus null if any of its rows lack one.

    Fingerprints in ``incoming_df`` must be unique. With ``use_broadcast``, they are broadcast and
    only the matches are shuffled. Existing rows where ``needs_lookup`` is false count as matches.
    """
    fingerprints_df = existing_df.select(
        FINGERPRINT_COLUMN,
        F.expr(_FILE_HASH).alias("file_hash"),
        F.lit(needs_lookup).alias("is_searched"),
    )
    lookup_df = incoming_df.select(F.col(FINGERPRINT_COLUMN).alias("wanted"))
    join_condition = F.col(FINGERPRINT_COLUMN) == F.col("wanted")
    is_match = join_condition | F.isnull(FINGERPRINT_COLUMN) | ~F.col("is_searched")
    if use_broadcast:
        matches_df = (
            fingerprints_df.join(F.broadcast(lookup_df), join_condition, "left")
            .filter(is_match)
            .distinct()
        )
    else:
        matches_df = (
            fingerprints_df.distinct()
            .join(lookup_df, join_condition, "left")
            .filter(is_match)
        )
    return matches_df.select(FINGERPRINT_COLUMN, "file_hash")


def _in_large_partitions(table: ParquetTable) -> Column:
    """Return a non-null predicate for partitions large enough to justify a fingerprint lookup.

    A new month rarely qualifies, since it contains only a few early-arriving trips.
    """
    sizes = table.partition_sizes()
    sorted_partitions = sorted(sizes, key=sizes.get)
    large_partitions = [
        "/".join(filter(None, values))
        for values, cumulative_bytes in zip(
            sorted_partitions, accumulate(map(sizes.get, sorted_partitions))
        )
        if cumulative_bytes > MAX_UNSEARCHED_BYTES
    ]
    partition_values = (F.col(name).cast("string") for name in table.partition_by)
    return F.concat_ws("/", *partition_values).isin(large_partitions)


def _exclude_existing_rows(
    incoming_df: DataFrame,
    incoming_count: int,
    existing_df: DataFrame,
    matches_df: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Return incoming rows not already in the table. Only files with a match are read in full."""
    matches_df, metrics = scratch.store_observed(
        matches_df,
        rows=F.count("*"),
        files=F.collect_set("file_hash"),
        lacks_fingerprints=F.bool_or(F.isnull(FINGERPRINT_COLUMN)),
    )
    if not metrics["files"]:
        return incoming_df

    columns = [
        quote_identifier(name)
        for name in incoming_df.columns
        if name != FINGERPRINT_COLUMN
    ]
    pruned_df = existing_df.filter(F.expr(_FILE_HASH).isin(metrics["files"]))
    hashed_df = pruned_df.select(
        F.struct(*columns).alias("row"), F.xxhash64(*columns).alias(FINGERPRINT_COLUMN)
    )
    row_exists = F.array_contains("_seen", F.struct(*columns))
    lookup_df = matches_df.select(FINGERPRINT_COLUMN)
    lookup_count = metrics["rows"]
    if metrics["lacks_fingerprints"]:
        # Files added by other writers have no fingerprints, so they may contain any incoming row.
        lookup_df = incoming_df.select(FINGERPRINT_COLUMN).distinct()
        lookup_count = None
    elif (
        lookup_count > max(MAX_BROADCAST_ROWS, incoming_count / 2)
        and _max_duplicate_count(pruned_df) <= MAX_COPIES
    ):
        # A large batch was redelivered. Prefiltering its rows would add two shuffles.
        seen_df = hashed_df.select(FINGERPRINT_COLUMN, F.array("row").alias("_seen"))
        return join_lookup(
            incoming_df,
            seen_df,
            [FINGERPRINT_COLUMN],
            "left_anti",
            only_if=row_exists,
            narrow_rows=lookup_count,
        )

    candidates_df = join_lookup(
        hashed_df,
        lookup_df,
        [FINGERPRINT_COLUMN],
        "left_semi",
        narrow_rows=lookup_count,
    )
    seen_df = scratch.store(
        candidates_df.groupBy(FINGERPRINT_COLUMN).agg(
            F.collect_set("row").alias("_seen")
        )
    )
    return join_lookup(
        incoming_df, seen_df, [FINGERPRINT_COLUMN], "left_anti", only_if=row_exists
    )


def _max_duplicate_count(df: DataFrame) -> int:
    return df.groupBy(FINGERPRINT_COLUMN).count().agg(F.max("count")).first()[0]


def _append_and_count(table: ParquetTable, rows: DataFrame) -> int:
    observation = Observation()
    table.append(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]
