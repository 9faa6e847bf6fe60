"""Test that appending new rows needs few scans and gives the same result with any lookup strategy."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from flagfall.operators import joins
from flagfall.sinks import merge
from flagfall.sinks.merge import append_new_rows
from flagfall.sinks.parquet import FINGERPRINT_COLUMN
from flagfall.sources.local import create_local_dataframe
from flagfall.workspace import ScratchDir
from tests.support import list_data_files, rows, with_read_counter

SCHEMA = "part string, day date, key bigint, value bigint, fare double"
DAY = date(2025, 11, 18)

# Batches are appended in order. Swapping a null and a 1 causes a fingerprint collision.
DELIVERIES = [
    [],
    [("a/b 1%", DAY, None, 1, 0.0)] * 2 + [(None,) * 5, ("b", DAY, 2, 2, None)],
    [("a/b 1%", DAY, 1, None, 0.0)] * 2 + [(None,) * 5, ("c", None, 3, 3, 1.5)],
    [],
    [
        ("a/b 1%", DAY, None, 1, -0.0),
        (None,) * 5,
        ("b", DAY, 2, 2, None),
        ("c", None, 3, 4, 1.5),
    ],
]

LIMITS = {
    "small partitions": {},
    "few fingerprints": {"MAX_UNSEARCHED_BYTES": 0},
    "both sizes": {"MAX_UNSEARCHED_BYTES": 3_000},
    "many fingerprints": {"MAX_UNSEARCHED_BYTES": 0, "MAX_BROADCAST_ROWS": 1},
    "many copies": {
        "MAX_UNSEARCHED_BYTES": 3_000,
        "MAX_BROADCAST_ROWS": 1,
        "MAX_COPIES": 1,
    },
}


def set_limits(monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(merge, name, limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", merge.MAX_BROADCAST_ROWS)


def make_range_df(spark, part, start, end):
    return spark.range(start, end).select(
        F.lit(part).alias("part"), F.col("id").alias("key")
    )


@pytest.fixture
def intermediates(monkeypatch):
    """Record the columns and row count of every intermediate table."""
    tables, original_store = [], ScratchDir.store

    def store_and_record(scratch, df):
        stored_df = original_store(scratch, df)
        tables.append((stored_df.columns, stored_df.count()))
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_and_record)
    return tables


@pytest.mark.parametrize(
    ("limits", "partition_by", "keep_copies"),
    [
        *((limits, ["part"], True) for limits in LIMITS),
        ("both sizes", ["part", "day"], False),
        ("few fingerprints", [], True),
    ],
)
def test_every_lookup_strategy_appends_only_new_rows(
    spark, store, monkeypatch, limits, partition_by, keep_copies
):
    set_limits(monkeypatch, LIMITS[limits])
    table, stored_rows = store.table("trips", partition_by), []
    for batch in DELIVERIES:
        files = list_data_files(table) if table.exists() else set()
        new_rows = [
            row
            for row in (batch if keep_copies else set(batch))
            if row not in stored_rows
        ]
        counts = append_new_rows(
            table, create_local_dataframe(spark, batch, SCHEMA), keep_copies
        )
        assert counts == (len(new_rows), len(batch) - len(new_rows))
        assert files <= list_data_files(table)
        stored_rows += new_rows
    assert Counter(rows(table.read())) == Counter(stored_rows)


def test_first_batch_is_read_once_and_later_batch_twice(spark, store):
    table = store.table("trips", ["part"])
    first_df, rows_read = with_read_counter(make_range_df(spark, "a", 0, 10))
    assert (append_new_rows(table, first_df), rows_read.value) == ((10, 0), 10)
    second_df, rows_read = with_read_counter(make_range_df(spark, "a", 7, 17))
    assert (append_new_rows(table, second_df), rows_read.value) == ((7, 3), 20)


def test_loading_new_partition_looks_up_only_late_rows(spark, store, intermediates):
    table = store.table("trips", ["part"])
    append_new_rows(
        table,
        make_range_df(spark, "old", 0, 50_000).union(make_range_df(spark, "new", 0, 1)),
    )
    batch_df = make_range_df(spark, "new", 0, 50_000).union(
        make_range_df(spark, "old", 49_998, 50_003)
    )
    assert append_new_rows(table, batch_df) == (50_002, 3)
    # Five late-arriving rows, plus one placeholder row for the new partition.
    assert intermediates[0] == (["part", FINGERPRINT_COLUMN, "_rows"], 6)


@pytest.mark.parametrize(("copies", "are_gathered"), [(1, False), (150, True)])
def test_replayed_batch_is_aggregated_only_when_skewed(
    spark, store, monkeypatch, intermediates, copies, are_gathered
):
    set_limits(monkeypatch, LIMITS["many fingerprints"])
    table = store.table("trips", ["part"])
    hot_key_df = make_range_df(spark, "a", 0, copies).withColumn("key", F.lit(-1))
    batch_df = make_range_df(spark, "a", 0, 400).union(hot_key_df)
    append_new_rows(table, batch_df)
    assert append_new_rows(table, batch_df) == (0, 400 + copies)
    assert any("_seen" in columns for columns, _ in intermediates) == are_gathered
