"""Join trips, or aggregates by zone id, to the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.labels import zone_label
from flagfall.operators.joins import join_lookup
from flagfall.schemas import ZONE_ID_COLUMN_BY_SIDE


def with_zone(
    df: DataFrame, zones: DataFrame, side: str, how: str = "inner"
) -> DataFrame:
    """Join the ``pickup`` or ``dropoff`` zone; an inner join drops null and unmatched ids.

    Adds ``<side>_loc`` (the label), ``<side>_borough``, ``<side>_zone`` and
    ``<side>_service_zone``.
    """
    zone_id_col = ZONE_ID_COLUMN_BY_SIDE[side]
    lookup_df = zones.select(
        F.col("locationid").alias(zone_id_col),
        zone_label().alias(f"{side}_loc"),
        *(
            F.col(name).alias(f"{side}_{name}")
            for name in ("borough", "zone", "service_zone")
        ),
    )
    return join_lookup(df, lookup_df, [zone_id_col], how)


def with_route(df: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Join the pickup and dropoff zones; an inner join keeps only rows where both ids match."""
    return with_zone(with_zone(df, zones, "pickup", how), zones, "dropoff", how)


def unpivot_route_sides(routes: DataFrame) -> DataFrame:
    """Unpivot each row's two zone ids into two rows with ``side`` and ``locationid`` columns."""
    passthrough_cols = [
        name for name in routes.columns if name not in ZONE_ID_COLUMN_BY_SIDE.values()
    ]
    side_cols = [
        F.col(zone_id_col).alias(side)
        for side, zone_id_col in ZONE_ID_COLUMN_BY_SIDE.items()
    ]
    return routes.unpivot(passthrough_cols, side_cols, "side", "locationid")
