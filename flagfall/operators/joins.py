"""Lookup joins that handle data skew with broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.quoting import array_literal, quote_identifier
from flagfall.storage import Location

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 100_000

# Keys are hashed into buckets. A bucket gets one salt per SHARE_PER_SALT of the total row count.
KEY_BUCKETS = 2**16
SHARE_PER_SALT = 0.001

# A stream's hot keys are not known in advance, so every key gets a small, fixed salt count.
STREAM_SALTS = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    only_if: Column | bool = True,
    narrow_rows: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup must be a projection, filter or aggregate of a single table. It is broadcast if it
    fits the broadcast thresholds. Otherwise it is shuffled, and the hot keys of ``rows`` are
    salted so that no task receives all rows for one key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``only_if`` is a join condition
    applied in addition to key equality. Join keys appear once in the result. If the lookup has only
    a few short columns and a known row count, pass it as ``narrow_rows`` to skip size estimation.
    """
    right_keys = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    can_broadcast = (
        _is_broadcastable(lookup)
        if narrow_rows is None
        else narrow_rows <= MAX_BROADCAST_ROWS
    )
    if can_broadcast:
        lookup = F.broadcast(lookup)
    else:
        salt_count = _salts_per_key(rows, keys)
        # Unlike a random salt, the partition ID stays the same when a task is retried.
        rows = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        right_keys["_salt"] = "_lookup_salt"

    equality_op = "<=>" if nulls_match else "="
    key_condition = " AND ".join(
        f"{quote_identifier(a)} {equality_op} {b}" for a, b in right_keys.items()
    )
    joined = rows.join(
        lookup.withColumnsRenamed(right_keys), F.expr(key_condition) & only_if, how
    )
    return joined.drop("_salt", *right_keys.values())


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Check the broadcast row and byte limits, avoiding a Spark job if the source files are small."""
    if _has_small_source_files(lookup):
        return True
    size = F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))
    row_count, size = (
        lookup.limit(MAX_BROADCAST_ROWS + 1).agg(F.count("*"), size).first()
    )
    return row_count <= MAX_BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES


def _has_small_source_files(lookup: DataFrame) -> bool:
    total_rows = total_bytes = 0
    for uri in lookup.inputFiles():
        if not uri.endswith(".parquet"):
            return False
        file_rows, file_bytes = Location(
            lookup.sparkSession, unquote(uri)
        ).parquet_totals()
        total_rows = total_rows + file_rows
        total_bytes = total_bytes + file_bytes
        if total_rows > MAX_BROADCAST_ROWS or total_bytes > MAX_BROADCAST_BYTES:
            return False
    return total_rows > 0


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for each key's salt count, valid on either side of the join.

    Fewer than ``1 / SHARE_PER_SALT`` buckets can need multiple salts, which limits lookup replication.
    """
    if rows.isStreaming:
        return F.lit(STREAM_SALTS)
    # Equal numbers of different widths hash differently, so cast both sides to the left key types.
    key_types = rows.select(*map(quote_identifier, keys)).dtypes
    key_hash = F.xxhash64(
        *(F.col(quote_identifier(key)).try_cast(dtype) for key, dtype in key_types)
    )
    bucket = F.pmod(key_hash, KEY_BUCKETS).cast("int")

    counts = rows.groupBy(bucket.alias("bucket")).count()
    salt_count = F.ceil(
        F.col("count") / counts.agg(F.sum("count")).scalar() / SHARE_PER_SALT
    )
    hot_buckets = dict(
        counts.select("bucket", salt_count.alias("salts")).filter("salts > 1").collect()
    )
    salt_map = F.map_from_arrays(
        array_literal(hot_buckets, "int"), array_literal(hot_buckets.values(), "int")
    )
    return F.coalesce(F.try_element_at(salt_map, bucket), F.lit(1))
