"""Test that deduplication keeps task size bounded regardless of table size or skew."""

import pytest
from pyspark.sql import functions as F

from flagfall.maintenance.derived import deduplicate_trips
from tests.support import get_query_plan, rows, sorted_rows


@pytest.fixture
def trips(spark):
    """Build 20,000 trips, plus duplicates of the first 5,000 with -0.0 for 0.0 and NaN for null."""
    return spark.range(25_000).selectExpr(
        "IF(id < 20000, '2025-11', '2025-10') AS file_month",
        "id % 20000 AS vendorid",
        "(19999 - id) * 0D AS extra",
        "IF(id < 20000, NULL, double('NaN')) AS tip_amount",
    )


def get_pre_shuffle_operators(df):
    plan_lines = get_query_plan(df).partition("\n\n")[0].splitlines()
    return [
        child
        for operator, child in zip(plan_lines, plan_lines[1:])
        if "Exchange" in operator
    ]


def test_unskewed_trips_are_shuffled_once_without_partial_aggregation(trips):
    (operator,) = get_pre_shuffle_operators(deduplicate_trips(trips))
    assert "Aggregate" not in operator


@pytest.mark.parametrize("size", [10_000, 20_000])
def test_rows_per_task_stay_bounded_as_input_grows(trips, size):
    deduped_df = deduplicate_trips(
        trips.filter(F.col("vendorid") < size), rows_per_task=1_000
    )
    task_row_counts = [
        count for _, count in rows(deduped_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(task_row_counts) == size and max(task_row_counts) <= 1_000


def test_heavily_duplicated_trip_is_aggregated_before_shuffle(spark, trips):
    duplicates_df = spark.range(30_000).selectExpr(
        "'2025-09'", "7L", "0D", "double(NULL)"
    )
    deduped_df = deduplicate_trips(trips.union(duplicates_df))
    assert [
        "Aggregate" in operator for operator in get_pre_shuffle_operators(deduped_df)
    ] == [False, True]

    expected = {
        n: (2, "2025-10") if n < 5_000 else (1, "2025-11") for n in range(20_000)
    }
    expected[7] = (30_002, "2025-09")
    assert sorted_rows(deduped_df) == [
        (n, 0.0, None, *aggregates) for n, aggregates in expected.items()
    ]
