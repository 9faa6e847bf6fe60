"""Path conventions that identify a source file's month, format and CSV profile."""

from __future__ import annotations

from flagfall.schemas import GREEN, YELLOW, ZONES, CsvProfile

DEFAULT_YEAR = 2021
DEFAULT_MONTH = 1

LANDING_FOLDER = "landing/"
ZONE_LOOKUP_PATH = f"{LANDING_FOLDER}taxi_zone_lookup.csv"


def monthly_path(year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> str:
    """Return the path of a monthly yellow taxi trip file, relative to the source directory."""
    return f"{LANDING_FOLDER}yellow_tripdata_{year}-{month:02d}.csv.gz"


def infer_format(path: str) -> str:
    """Return ``parquet`` if the path ends in ``.parquet`` (case-insensitive), otherwise ``csv``."""
    return "parquet" if path.lower().endswith(".parquet") else "csv"


def infer_profile(path: str, is_zones: bool = False) -> CsvProfile:
    """Return the CSV profile for a path.

    Use ``ZONES`` if ``is_zones`` is set, ``GREEN`` if the path contains "green"
    (case-insensitive), and ``YELLOW`` otherwise.
    """
    if is_zones:
        return ZONES
    return GREEN if GREEN.name in path.lower() else YELLOW
