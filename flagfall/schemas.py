"""Schemas for trip and zone files, and their normalized column names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Header names and types shared by yellow and green trip files, in yellow file column order.
_TRIP_TYPES = {
    "VendorID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Header names and types of the zone lookup file.
_ZONE_TYPES = {
    "LocationID": "bigint",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}


@dataclass(frozen=True, eq=False)
class CsvProfile:
    """Schema for one type of CSV file. Timestamp columns are required; the rest are optional."""

    name: str
    value_types: Mapping[str, str]
    time_columns: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of every declared column, keyed by header name."""
        return {**dict.fromkeys(self.time_columns, "timestamp_ntz"), **self.value_types}


YELLOW = CsvProfile(
    "yellow", _TRIP_TYPES, ("tpep_pickup_datetime", "tpep_dropoff_datetime")
)
GREEN = CsvProfile(
    "green", _TRIP_TYPES, ("lpep_pickup_datetime", "lpep_dropoff_datetime")
)
ZONES = CsvProfile("zones", _ZONE_TYPES)

# Each service prefixes its timestamp columns differently; reports use the same names for both.
COMMON_TIME_NAMES = {
    source_name: common_name
    for profile in (YELLOW, GREEN)
    for source_name, common_name in zip(
        profile.time_columns, ("pickup_at", "dropoff_at"), strict=True
    )
}


def normalize_column_name(name: str) -> str:
    """Return the lowercase, service-independent name of a column."""
    return COMMON_TIME_NAMES.get(name.lower(), name.lower())


# Column types across all profiles, keyed by normalized name.
DECLARED_TYPES = {
    normalize_column_name(name): data_type
    for profile in (YELLOW, GREEN, ZONES)
    for name, data_type in profile.types.items()
}

# The 18 declared columns of a trip file, in the column order of typed trip tables.
DECLARED_TRIP_COLUMNS = tuple(
    dict.fromkeys(["vendorid", *map(normalize_column_name, YELLOW.types)])
)

ROUTE = ("pulocationid", "dolocationid")
ZONE_ID_COLUMN_BY_SIDE = {"pickup": "pulocationid", "dropoff": "dolocationid"}

# Natural key for trips, which have no id. It is not guaranteed to be unique and can contain nulls.
TRIP_KEY = ("pickup_at", "dropoff_at", "vendorid", *ROUTE)

# Components of total_amount. Only yellow trips have airport_fee; only green trips have ehail_fee.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)
