"""End-to-end pipeline: load a month of trips and the zone lookup, then query both tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from flagfall import defaults
from flagfall.concurrency import run_concurrently
from flagfall.loading.ingest import ingest
from flagfall.operators.columns import conform_to_schema, normalize_column_names
from flagfall.plans.questions import answer_questions
from flagfall.schemas import ZONES
from flagfall.sinks.table import Store
from flagfall.sources.dataset import TABLE_SCHEMAS
from flagfall.sources.naming import ZONE_LOOKUP_PATH
from flagfall.storage import Location

ZONE_TABLE = "taxi_zone_lookup"


def load_and_query(
    base: Location,
    store: Store,
    trips_path: str,
    trips_table: str,
    start: date = defaults.QUERY_START,
    end: date = defaults.QUERY_END,
    day: date = defaults.QUERY_DAY,
    pickup_zone: str = defaults.QUERY_ZONE,
) -> DataFrame:
    """Overwrite the trip and zone tables from their source files and run the four standard queries.

    If the zone file is not loaded, the two zone queries return null results.
    """
    trip_table = store.table(trips_table)
    zone_table = store.table(ZONE_TABLE)
    trip_result, zone_result = run_concurrently(
        base.spark,
        lambda: ingest(base, trips_path, trip_table),
        lambda: ingest(base, ZONE_LOOKUP_PATH, zone_table, ZONES),
    )
    if trip_result.status != "loaded":
        raise ValueError(
            f"there are no trips to report on: {trips_path} is {trip_result.status}"
        )

    trips = normalize_column_names(trip_table.read())
    zones = zone_table.read() if zone_result.status == "loaded" else base.spark.range(0)
    zones = conform_to_schema(zones, TABLE_SCHEMAS["taxi_zones"])
    return answer_questions(trips, zones, start, end, day, pickup_zone)
