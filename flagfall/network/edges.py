"""Build graph edges between zones in the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.zones import with_route
from flagfall.schemas import ROUTE


def filter_known_zone_edges(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep routes with both zone ids in the lookup, renaming them to ``source`` and ``target``."""
    known_routes = with_route(routes, zones, "left_semi")
    return known_routes.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )


def count_trip_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` from each ``source`` zone to each ``target`` zone."""
    return filter_known_zone_edges(
        trips.groupBy(*ROUTE).agg(F.count("*").alias("trips")), zones
    )
