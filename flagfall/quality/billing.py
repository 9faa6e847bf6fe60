"""Billing reconciliation checks for mismatched totals and unmatched reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import to_hundredths, residual_cents
from flagfall.schemas import ROUTE, TRIP_KEY


def total_amount_mismatches(trips: DataFrame) -> DataFrame:
    """Count trips whose total is not the sum of its charges, by service, vendor and difference."""
    return (
        trips.withColumn("difference_cents", residual_cents(trips.columns))
        .filter(F.col("difference_cents") != 0)
        .groupBy("service", "vendorid", "difference_cents")
        .agg(F.count("*").alias("trips"))
    )


def match_reversed_trips(trips: DataFrame) -> DataFrame:
    """Count reversals (negative totals) with and without a matching charge, by trip key and amount.

    Charges and reversals are aggregated rather than joined, to avoid fan-out on duplicate trips.
    """
    cents = to_hundredths("total_amount")
    matched_count = F.least("charges", "reversals")
    return (
        trips.filter(cents != 0)
        .groupBy(*TRIP_KEY, F.abs(cents).alias("amount_cents"))
        .agg(
            F.count_if(cents > 0).alias("charges"),
            F.count_if(cents < 0).alias("reversals"),
        )
        .filter(F.col("reversals") > 0)
        .select(
            "vendorid",
            "pickup_at",
            "dropoff_at",
            *ROUTE,
            "amount_cents",
            "charges",
            "reversals",
            matched_count.alias("cancelled"),
            (F.col("reversals") - matched_count).alias("open_reversals"),
        )
    )
