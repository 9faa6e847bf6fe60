"""Derive the partition columns of trip tables, and cluster and prune by them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flagfall.functions.wallclock import date_of, month_label
from flagfall.operators.columns import resolve_column_names

BY_PICKUP_MONTH = ("pickup_month",)
BY_PICKUP_DATE = ("pickup_date",)

WRITERS_PER_PARTITION = 16


def with_pickup_partitions(trips: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add whichever of ``pickup_month`` and ``pickup_date`` appear in ``partition_by``.

    A null pickup time yields the month ``unknown`` and a null date. Partition by date when monthly
    partitions become too large to rewrite in a merge.
    """
    (pickup_col,) = resolve_column_names(trips, ["pickup_at"])
    partition_exprs = {
        "pickup_month": F.coalesce(month_label(pickup_col), F.lit("unknown")),
        "pickup_date": date_of(pickup_col),
    }
    return trips.withColumns(
        {
            name: partition_exprs[name]
            for name in partition_by
            if name in partition_exprs
        }
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a few tasks write each table partition, rather than all or one."""
    salted_df = df.withColumn("_writer", F.spark_partition_id() % WRITERS_PER_PARTITION)
    return salted_df.hint("rebalance", *partition_by, "_writer").drop("_writer")


def partition_filter_from_rows(df: DataFrame, partition_cols: Sequence[str]) -> Column:
    """Build a filter matching the partition values in ``df``, including null.

    The distinct values are collected and inlined as literals to enable partition pruning.
    """
    return partition_filter(
        df.select(*partition_cols).distinct().collect(), partition_cols
    )


def partition_filter(
    partitions: Sequence[Row], partition_cols: Sequence[str]
) -> Column:
    """Build the same filter as ``partition_filter_from_rows`` from already collected values."""
    condition = F.lit(True)
    for name in partition_cols:
        values = {partition[name] for partition in partitions}
        in_values = F.col(name).isin(sorted(values - {None}))
        condition &= (in_values | F.isnull(name)) if None in values else in_values
    return condition
