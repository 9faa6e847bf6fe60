"""Merge resent trips: duplicates, corrections, and records missing from their monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.columns import resolve_column_names, replace_nans_with_null
from flagfall.operators.joins import join_lookup
from flagfall.operators.partitioning import with_pickup_partitions
from flagfall.operators.ranking import top_n_per_key
from flagfall.schemas import TRIP_KEY
from flagfall.sinks.merge import upsert
from flagfall.sinks.parquet import ParquetTable
from flagfall.workspace import ScratchDir

# Version columns, in order of sort precedence. Both are null until a trip is resent.
VERSION_TYPES = {"issued_at": "timestamp_ntz", "resend_id": "bigint"}


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the latest resend per trip key by ``issued_at``, breaking ties by highest id."""
    latest_first = [F.desc(name) for name in VERSION_TYPES]
    return top_n_per_key(
        resends, resolve_column_names(resends, TRIP_KEY), latest_first
    ).drop("place")


def store_base_trips(table: ParquetTable, trips: DataFrame) -> None:
    """Overwrite a table with original trips, adding null version columns for ``merge_resends``."""
    null_versions = {
        name: F.lit(None).cast(data_type) for name, data_type in VERSION_TYPES.items()
    }
    base_trips = replace_nans_with_null(trips).withColumns(null_versions)
    table.replace(with_pickup_partitions(base_trips, table.partition_by))


def merge_resends(table: ParquetTable, resends: DataFrame) -> None:
    """Upsert the latest resend for each trip key, replacing all existing rows with that key.

    Only resends newer than the stored version are upserted, so merges are idempotent and
    order-independent, and stale or duplicate resends do not rewrite any files.
    The table must be partitioned by pickup month or date.
    """
    table.finish_stopped_rewrite()
    key_cols = resolve_column_names(resends, TRIP_KEY)
    with ScratchDir(resends.sparkSession) as scratch:
        latest = get_latest_resends(replace_nans_with_null(resends))
        updates = scratch.store(with_pickup_partitions(latest, table.partition_by))
        existing = table.read_partitions_of(updates).filter(
            F.col("resend_id").isNotNull()
        )
        existing = join_lookup(
            existing, updates.select(*key_cols), key_cols, "left_semi", nulls_match=True
        )

        # Each side has one row per key, so the join is not skewed.
        key = F.struct(*key_cols)
        version = F.struct(*VERSION_TYPES)
        existing_versions = existing.select(
            key.alias("held_key"), version.alias("held_version")
        )
        is_stale = (key == F.col("held_key")) & (version <= F.col("held_version"))
        upsert(table, updates.join(existing_versions, is_stale, "left_anti"), key_cols)
