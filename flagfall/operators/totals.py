"""Trip counts and exact sums per zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import sum_cents
from flagfall.functions.wallclock import date_of, explode_date_range, in_date_range
from flagfall.operators.zones import with_zone
from flagfall.schemas import ZONE_ID_COLUMN_BY_SIDE

PICKUP = ("pickup",)
BOTH_SIDES = ("pickup", "dropoff")


def aggregate_by_zone_label(
    trips: DataFrame,
    zones: DataFrame,
    sides: Sequence[str],
    keys: Sequence[Column | str] = (),
    amount_cols: Sequence[str] = ("total_amount",),
) -> DataFrame:
    """Aggregate ``trips`` and ``<amount>_cents`` by ``keys`` and ``<side>_loc`` for known zones.

    Trips are pre-aggregated by zone id. The small result is then joined to the zone labels and
    aggregated again, because several ids can share a label.
    """
    key_names = trips.select(*keys).columns
    measures = ["trips", *(f"{name}_cents" for name in amount_cols)]
    totals = trips.groupBy(
        *keys, *(ZONE_ID_COLUMN_BY_SIDE[side] for side in sides)
    ).agg(
        F.count("*").alias("trips"),
        *(sum_cents(name).alias(f"{name}_cents") for name in amount_cols),
    )
    for side in sides:
        totals = with_zone(totals, zones, side)
    return totals.groupBy(*key_names, *(f"{side}_loc" for side in sides)).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def build_daily_zone_series(
    trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_day: date,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by ``locationid`` and ``pickup_date`` over a date range, filling gaps with 0."""
    daily_totals = (
        trips.filter(in_date_range("pickup_at", first_day, last_day))
        .groupBy(
            F.col("pulocationid").alias("locationid"),
            date_of("pickup_at").alias("pickup_date"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    date_spine = zones.select(
        "locationid", explode_date_range(first_day, last_day).alias("pickup_date")
    )
    return date_spine.join(daily_totals, ["locationid", "pickup_date"], "left").fillna(
        0, list(measures)
    )
