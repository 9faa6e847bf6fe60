"""Range-partition records into size-balanced shards, using sampling as in a sample sort.

A size-weighted sample of the keys gives quantile boundaries for many more ranges than shards. Exact
range sizes are then computed, and oversized ranges are resampled and split again. Each shard is a
run of consecutive ranges, so no task ever sorts a whole shard or a hot key.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flagfall.llm.frames import materialize, deterministic_uniform

# Sampled keys per range. Together with the range count, this bounds what the driver collects.
OVERSAMPLING = 8

# Records sort by key and then by id, nulls first. A splitter is a range's inclusive lower bound.
Position = tuple[int | str | None, int | None]
_MAX_ID = 2**63 - 1


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.02,
    max_range_size: int = 2**34,
) -> DataFrame:
    """Return each input ``record`` with its ``shard`` and a contiguous, 0-based ``slot`` in it.

    ``key`` is an integer or a string, and slots are ordered by key and ``doc_id``. A shard's total
    ``size`` deviates from the mean by at most ``tolerance`` times the mean or the largest record,
    whichever is greater. Records with equal keys share a shard unless their combined size exceeds
    that bound. Each record is shuffled once, and a task sorts at most about ``max_range_size`` per
    range.

    Null keys and ids sort first, and a null or non-positive size counts as 1. Rows with the same
    key and id always get consecutive slots in one shard. Small inputs may leave shards empty, and
    empty input produces empty output. The result does not depend on the input partitioning.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    keyed = records.select(
        F.struct("*").alias("record"),
        F.struct(key.alias("key"), F.col("doc_id").cast("long").alias("id")).alias(
            "position"
        ),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    weights, _ = materialize(
        keyed.groupBy("position").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.max("size").alias("largest"),
        )
    )
    total, max_record_size = weights.agg(
        F.zeroifnull(F.sum("size")), F.max("largest")
    ).first()
    size_limit = min(tolerance * total / n_shards, max_range_size)
    splitters, ranges = _compute_splitters(weights, size_limit, max_record_size)

    targets = _constant_array(
        keyed,
        _assign_ranges_to_shards(ranges, n_shards, total),
        "struct<shard int, first_slot long>",
    )
    offset = F.row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    target = F.get(targets, "range")
    return _with_range(keyed, splitters).select(
        "record",
        target["shard"].alias("shard"),
        (target["first_slot"] + offset).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_splitters(
    weights: DataFrame, size_limit: float, max_record_size: int
) -> tuple[list[Position], list[Row]]:
    """Return splitters that leave no range oversized, and exact statistics for each range."""

    def is_oversized(stats: Row) -> bool:
        limit = (
            max(size_limit, max_record_size)
            if stats.low.key == stats.high.key
            else size_limit
        )
        return stats.low != stats.high and stats.size > limit

    splitters: list[Position] = []
    for iteration in count():
        bucketed = _with_range(weights, splitters)
        range_stats = bucketed.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        ranges = sorted(range_stats.collect())
        oversized = {stats.range: stats for stats in ranges if is_oversized(stats)}
        if not oversized:
            break
        # Target half the size limit so that sampling error rarely makes a new range oversized.
        sample_weight = size_limit / 2 / OVERSAMPLING
        is_sampled = deterministic_uniform(
            "position", F.lit(iteration)
        ) * sample_weight < F.col("size")
        needs_split = _constant_array(
            bucketed, [i in oversized for i in range(len(splitters) + 1)], "boolean"
        )
        sample = bucketed.filter(is_sampled & F.get(needs_split, "range")).collect()
        sample.sort(key=lambda row: _nulls_first_sort_key(row.position))
        range_samples = {
            i: list(rows) for i, rows in groupby(sample, lambda row: row.range)
        }
        new_splitters = (
            s
            for i, stats in oversized.items()
            for s in _split_range(stats, range_samples.get(i, []), sample_weight)
        )
        splitters = sorted({*splitters, *new_splitters}, key=_nulls_first_sort_key)
    return splitters, ranges


def _split_range(
    stats: Row, sample: Iterable[Row], sample_weight: float
) -> Iterator[Position]:
    """Yield splitters at the weighted quantiles of a range's sample and at its last position.

    A key at a quantile gets its own range. Only single-key ranges are split by id.
    """
    quantiles, running_weight = [stats.high], 0.0
    for row in sample:
        running_weight += max(row.size, sample_weight)
        if running_weight > OVERSAMPLING * sample_weight:
            quantiles.append(row.position)
            running_weight = sample_weight
    for key, doc_id in quantiles:
        ids = [doc_id] if stats.low.key == stats.high.key else [None, _MAX_ID]
        yield from ((key, first_id) for first_id in ids)


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int, total: int
) -> list[dict[str, int] | None]:
    """Map each range index to the shard containing its midpoint and its first slot there."""
    targets: list[dict[str, int] | None] = [None] * (
        ranges[-1].range + 1 if ranges else 0
    )
    cumulative_size, next_slots = 0, [0] * n_shards
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total)
        targets[stats.range] = {"shard": shard, "first_slot": next_slots[shard]}
        cumulative_size += stats.size
        next_slots[shard] += stats.rows
    return targets


def _with_range(rows: DataFrame, splitters: Sequence[Position]) -> DataFrame:
    """Add ``range``, the number of splitters at or before the row's position, by binary search."""
    position_type = rows.schema["position"].dataType.simpleString()
    splitter_array = _constant_array(
        rows,
        [{"key": key, "id": first_id} for key, first_id in splitters],
        position_type,
    )
    strides = F.array(
        *(F.lit(2**bit) for bit in range(len(splitters).bit_length(), -1, -1))
    )

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get("splitters", index + stride - 1) <= F.col("position")
        return F.when(can_advance, index + stride).otherwise(index)

    range_index = F.aggregate(strides, F.lit(0), advance).alias("range")
    return rows.withColumn("splitters", splitter_array).select(
        *rows.columns, range_index
    )


def _constant_array(
    rows: DataFrame, values: Sequence[object], element_type: str
) -> Column:
    """Return an array for use with ``rows``, as a scalar subquery built once whatever its size."""
    array = F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
    return rows.sparkSession.range(1, numPartitions=1).select(array).scalar()


def _nulls_first_sort_key(position: Position) -> list[tuple]:
    return [(part is not None, part) for part in position]
