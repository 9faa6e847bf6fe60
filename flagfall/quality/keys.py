"""Dry-run checks for upserts on the trips' natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths, to_hundredths
from flagfall.functions.wallclock import month_label
from flagfall.maintenance.resends import VERSION_TYPES, get_latest_resends
from flagfall.operators.columns import row_hash, replace_nans_with_null
from flagfall.operators.joins import join_lookup
from flagfall.schemas import TRIP_KEY
from flagfall.sources.dataset import FILE_COLUMNS


def trip_key_conflicts(trips: DataFrame) -> DataFrame:
    """Count duplicate and conflicting trip keys by service and pickup month.

    A key is duplicated if it has multiple rows, and conflicting if those rows differ, such as a
    charge and its reversal. In both cases a merge by key would keep only one row. Rows are compared
    by a 64-bit hash, so only the key and three numbers are shuffled.
    """
    content_hash = row_hash(name for name in trips.columns if name not in FILE_COLUMNS)
    return (
        replace_nans_with_null(trips)
        .select("service", *TRIP_KEY, content_hash.alias("content"))
        .groupBy("service", *TRIP_KEY)
        .agg(
            F.count("*").alias("trips"),
            (F.min("content") != F.max("content")).alias("differ"),
        )
        .groupBy("service", month_label("pickup_at").alias("pickup_month"))
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("trip_keys"),
            F.count_if(F.col("trips") > 1).alias("repeated_keys"),
            F.count_if("differ").alias("conflicting_keys"),
        )
    )


def resend_effects(trips: DataFrame, resends: DataFrame) -> DataFrame:
    """Summarize resent keys, replaced rows and revenue change by pickup month and ``effect``.

    The latest resend for a key is ``inserted`` if no existing trip has that key, ``unchanged`` if
    all trips with that key equal the resend, and ``corrected`` otherwise.
    """
    data_columns = [name for name in resends.columns if name not in VERSION_TYPES]
    resent_keys = resends.select(*TRIP_KEY).distinct()
    matched_trips = join_lookup(
        trips, resent_keys, TRIP_KEY, "left_semi", nulls_match=True
    )
    old_rows = matched_trips.selectExpr(*data_columns, "1 AS old", "0 AS new")
    new_rows = get_latest_resends(resends).selectExpr(
        *data_columns, "0 AS old", "1 AS new"
    )

    delta_cents = (F.col("new") - F.col("old")) * F.coalesce(
        to_hundredths("total_amount"), F.lit(0)
    )
    effect = (
        F.when(F.sum("old") == 0, "inserted")
        .when(F.count("*") == 1, "unchanged")
        .otherwise("corrected")
    )
    return (
        replace_nans_with_null(old_rows.union(new_rows))
        .groupBy(*data_columns)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy(*TRIP_KEY)
        .agg(
            effect.alias("effect"),
            F.sum("old").alias("old"),
            F.sum(delta_cents).alias("change"),
        )
        .groupBy(month_label("pickup_at").alias("pickup_month"), "effect")
        .agg(
            F.count("*").alias("trip_keys"),
            F.sum("old").alias("replaced_rows"),
            from_hundredths(F.sum("change")).alias("total_change"),
        )
    )
