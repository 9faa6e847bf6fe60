"""Shared helpers for operators that compute on narrow tables, then join back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators import joins
from flagfall.workspace import checkpoint

NARROW_ROWS_PER_TASK = 1_000_000


def row_key() -> Column:
    """Build the join ``key`` from the document ID and a text hash that disambiguates shared IDs.

    Struct comparison is null-safe, so rows with a null ID or text still match in joins.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_records(docs: DataFrame) -> DataFrame:
    """Return ``key`` and the full row as a ``record`` struct to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("record"))


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame to the shared directory and return it with its row count."""
    checkpointed = checkpoint(df)
    n_rows = checkpointed.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed.coalesce(max(parallelism, n_rows // NARROW_ROWS_PER_TASK)),
        n_rows,
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a narrow lookup on possibly skewed keys, broadcasting it if small or else salting."""
    lookup, n_rows = materialize(lookup)
    return joins.join_lookup(
        df, lookup, join_keys, how, nulls_match, narrow_rows=n_rows
    )


def with_join_hint(df: DataFrame, n_entries: int) -> DataFrame:
    """Add a strategy hint for joining a narrow DataFrame to the documents.

    Assumes ``n_entries`` fixed-width entries and no hot keys. Small tables are broadcast; larger
    ones use a shuffle hash join to avoid sorting the documents.
    """
    return df.hint(
        "broadcast" if n_entries <= joins.MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def replicate_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to ``plan`` (``key``, ``copies``), defaulting to one copy.

    For duplicate keys in the plan, the smallest ``copies`` value other than 1 is used.
    """
    overrides = (
        plan.filter("copies != 1").groupBy("key").agg(F.min("copies").alias("copies"))
    )
    with_copies = to_keyed_records(docs).join(
        with_join_hint(*materialize(overrides)), "key", "left"
    )
    repeats = F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)).cast("int"))
    return with_copies.select("record", F.explode(repeats)).select("record.*")


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labels for the given documents, selected by ``doc_id`` hash."""
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise, Spark re-evaluates an array referenced inside a lambda for every element processed.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
