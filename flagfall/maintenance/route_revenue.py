"""An incrementally refreshed report of daily revenue per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import from_hundredths
from flagfall.maintenance.resends import VERSION_TYPES, get_latest_resends
from flagfall.operators.joins import join_lookup
from flagfall.operators.partitioning import (
    BY_PICKUP_DATE,
    partition_filter,
    with_pickup_partitions,
)
from flagfall.operators.totals import BOTH_SIDES, aggregate_by_zone_label
from flagfall.schemas import TRIP_KEY
from flagfall.sinks.parquet import ParquetStore, ParquetTable

_DAY_COLS = ("pickup_month", "pickup_date")


class RouteRevenueReport:
    """A materialized revenue report, backed by narrow ledgers of all ingested trips and resends.

    Each batch (the ``arrival`` column) overwrites its own ledger partitions, so loads are
    idempotent. Only dates in the batch, or in a previous load of it, are recomputed and overwritten
    in the report. To recover from an interrupted load, apply the same batch again.
    """

    def __init__(self, store: ParquetStore, zones: DataFrame) -> None:
        self.zones = zones
        self.trips = store.table("trip_ledger", ("pickup_month", "arrival"))
        self.resends = store.table("resend_ledger", ("pickup_month", "arrival"))
        self.report = store.table("route_revenue", BY_PICKUP_DATE)

    def add_trips(self, batch_id: str, trips: DataFrame) -> None:
        """Ingest a monthly file. ``batch_id`` must be unique to that file."""
        self._apply(self.trips, batch_id, _build_ledger_entries(batch_id, trips))

    def add_resends(self, batch_id: str, resends: DataFrame) -> None:
        """Ingest corrections. The latest resend per trip key supersedes all trips with that key."""
        self._apply(
            self.resends,
            batch_id,
            _build_ledger_entries(batch_id, resends, *VERSION_TYPES),
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.report.read()

    def _apply(self, ledger: ParquetTable, batch_id: str, entries: DataFrame) -> None:
        entries = ledger.admit(entries)
        in_batch = F.col("arrival") == batch_id
        affected_days = (
            ledger.read()
            .filter(in_batch)
            .union(entries)
            .select(*_DAY_COLS)
            .distinct()
            .collect()
        )

        def read_affected_days(table: ParquetTable) -> DataFrame | None:
            if not table.exists():
                return None
            df = (
                table.read().filter(~in_batch).union(entries)
                if table is ledger
                else table.read()
            )
            return df.filter(partition_filter(affected_days, _DAY_COLS))

        # Write the ledger last, so a retry can still find the dates from the batch's previous load.
        trips = read_affected_days(self.trips) or entries.limit(0)
        self.report.rewrite(
            (self.report.partition_path([day.pickup_date]) for day in affected_days),
            self._totals(trips, read_affected_days(self.resends)),
        )
        batch_partitions = {
            ledger.partition_path([day.pickup_month, batch_id]) for day in affected_days
        }
        ledger.rewrite(batch_partitions, entries)

    def _totals(self, trips: DataFrame, resends: DataFrame | None) -> DataFrame:
        if resends is not None:
            resent_keys = resends.select(*TRIP_KEY).distinct()
            trips = join_lookup(
                trips, resent_keys, TRIP_KEY, "left_anti", nulls_match=True
            )
            trips = trips.unionByName(
                get_latest_resends(resends), allowMissingColumns=True
            )

        daily_totals = aggregate_by_zone_label(
            trips, self.zones, BOTH_SIDES, ["pickup_date"]
        ).select(
            "pickup_date",
            "pickup_loc",
            "dropoff_loc",
            "trips",
            from_hundredths("total_amount_cents").alias("total_amount"),
        )
        # Each date has at most one row per route, so one task can write it as a single file.
        num_partitions = daily_totals.sparkSession.sparkContext.defaultParallelism
        return daily_totals.repartition(num_partitions, "pickup_date")


def _build_ledger_entries(batch_id: str, df: DataFrame, *extra_cols: str) -> DataFrame:
    entries = df.select(
        F.lit(batch_id).alias("arrival"), *TRIP_KEY, "total_amount", *extra_cols
    )
    return with_pickup_partitions(entries, ["pickup_date", "pickup_month"])
