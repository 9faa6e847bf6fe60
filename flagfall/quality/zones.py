"""Referential integrity checks and change impact analysis for the zone lookup."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths, to_hundredths
from flagfall.functions.labels import zone_label
from flagfall.operators.csv_records import select_declared_columns, get_valid_records
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import top_n_per_key
from flagfall.operators.zones import unpivot_route_sides
from flagfall.schemas import ROUTE, ZONES
from flagfall.sources.csv_archive import CsvArchive, CsvLayout


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by service, side and unmatched zone id, including null ids."""
    zone_totals = (
        unpivot_route_sides(
            trips.select(
                "service", *ROUTE, to_hundredths("total_amount").alias("cents")
            )
        )
        .groupBy("service", "side", "locationid")
        .agg(
            F.count("*").alias("trips"),
            from_hundredths(F.sum("cents")).alias("total_amount"),
        )
    )
    return join_lookup(
        zone_totals, zones.select("locationid"), ["locationid"], "left_anti"
    )


def parse_zone_lookup(archive: CsvArchive, path: str) -> DataFrame:
    """Parse the valid records of a zone lookup file, keeping the last record for each id."""
    lookup_archive = archive.only(
        replace(file, layout=CsvLayout(ZONES, file.layout.names))
        for file in archive.files
        if file.path == path
    )
    columns = ["locationid", "borough", "zone", "service_zone"]
    zones = select_declared_columns(
        get_valid_records(lookup_archive), lookup_archive, ["line_id"], columns
    )
    latest_zones = top_n_per_key(zones, ["locationid"], [F.desc("line_id")])
    return latest_zones.filter(F.col("locationid").isNotNull()).select(columns)


def lookup_change_impact(
    trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Return the zone ids that a new lookup version adds, removes or relabels, with trip counts."""
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    changes = (
        old_zones.select("locationid", zone_label().alias("old_label"))
        .join(
            new_zones.select("locationid", zone_label().alias("new_label")),
            "locationid",
            "full",
        )
        .filter(~old_label.eqNullSafe(new_label))
    )
    trip_counts = (
        unpivot_route_sides(trips.select(*ROUTE))
        .groupBy("locationid")
        .agg(
            F.count_if(F.col("side") == "pickup").alias("pickups"),
            F.count_if(F.col("side") == "dropoff").alias("dropoffs"),
        )
    )
    return changes.join(trip_counts, "locationid", "left").select(
        "locationid",
        F.when(old_label.isNull(), "added")
        .when(new_label.isNull(), "retired")
        .otherwise("relabelled")
        .alias("change_type"),
        old_label,
        new_label,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("pickups", "dropoffs")),
    )
