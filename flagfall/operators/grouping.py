"""Aggregate by high-cardinality keys with a bounded task size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.columns import row_hash

ROWS_PER_TASK = 500_000

# Keys are hashed into buckets to detect skew. A bucket with over HOT_KEY_SHARE of all rows is hot.
KEY_BUCKETS = 2**12
HOT_KEY_SHARE = 0.001


def aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` for keys that are nearly unique.

    With such keys, Spark's map-side partial aggregation holds almost all of a task's input in
    memory, so rows are first repartitioned in proportion to the row count. Only hot buckets still
    use map-side aggregation, so that no task receives all rows of a large group.
    """
    bucket = F.pmod(row_hash(keys), KEY_BUCKETS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > HOT_KEY_SHARE * total_rows
    ]
    is_hot = bucket.isin(hot_buckets) if hot_buckets else F.lit(False)

    num_partitions = max(
        math.ceil(total_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    small_groups_df = (
        df.filter(~is_hot)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return small_groups_df.union(df.filter(is_hot).groupBy(*keys).agg(*aggregates))
