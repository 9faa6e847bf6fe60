"""Read the tables in a data directory: trips, resends, the zone lookup and the CSV archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.columns import normalize_column_names
from flagfall.sources.csv_archive import CsvArchive, CsvFile, CsvLayout
from flagfall.sources.naming import infer_format, infer_profile
from flagfall.storage import Location

# Lineage columns that identify a trip's monthly source file rather than describe the trip.
FILE_COLUMNS = ("file_id", "file_month")

_YELLOW_TRIP_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double,
    extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double,
    airport_fee double"""

_GREEN_TRIP_SCHEMA = """
    vendorid bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,
    store_and_fwd_flag string, ratecodeid bigint, pulocationid bigint, dolocationid bigint,
    passenger_count bigint, trip_distance double, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, ehail_fee double,
    improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint,
    congestion_surcharge double"""

TABLE_SCHEMAS = {
    "yellow_trips": f"file_id bigint, file_month string, {_YELLOW_TRIP_SCHEMA}",
    "green_trips": f"file_id bigint, file_month string, {_GREEN_TRIP_SCHEMA}",
    "green_resends": f"resend_id bigint, issued_at timestamp_ntz, {_GREEN_TRIP_SCHEMA}",
    "yellow_feed": f"message_id bigint, received_at timestamp_ntz, {_YELLOW_TRIP_SCHEMA}",
    "taxi_zones": "locationid bigint, borough string, zone string, service_zone string",
    "source_files": """
        file_id bigint, path string, file_month string, is_zones boolean, header_line string,
        arrived_at timestamp_ntz""",
    "csv_lines": "line_id bigint, file_id bigint, line string",
    "load_requests": """
        request_id bigint, load_year bigint, load_month bigint, url string, is_zones boolean,
        target_table string, chunksize bigint""",
}


@dataclass(frozen=True)
class Dataset:
    """A directory with one Parquet file or subdirectory, ``<name>.parquet``, per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS`` without transforming it."""
        location = Location(self.spark, self.folder) / f"{name}.parquet"
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.pattern)

    def zones(self) -> DataFrame:
        """Return the zone lookup table, with one row per ``locationid``."""
        return self.table("taxi_zones")

    def trips(self, service: str) -> DataFrame:
        """Return ``yellow`` or ``green`` trips with normalized names and a ``service`` column."""
        trips_df = normalize_column_names(self.table(f"{service}_trips"))
        return trips_df.select(F.lit(service).alias("service"), "*")

    def all_trips(self) -> DataFrame:
        """Union yellow and green trips by column name, filling missing columns with null."""
        return self.trips("yellow").unionByName(
            self.trips("green"), allowMissingColumns=True
        )

    def feed(self) -> DataFrame:
        """Return the live feed's yellow trips with normalized column names and ``received_at``."""
        return normalize_column_names(self.table("yellow_feed"))

    def monthly_file(self, service: str, file_month: str) -> DataFrame:
        """Return the trips published for one month, without the lineage columns."""
        trips_df = self.table(f"{service}_trips")
        return trips_df.filter(F.col("file_month") == file_month).drop(*FILE_COLUMNS)

    def monthly_files(self, service: str) -> dict[str, DataFrame]:
        """Return every ``monthly_file`` for a service, keyed by month in ascending order."""
        months = (
            self.table(f"{service}_trips").select("file_month").distinct().collect()
        )
        return {month: self.monthly_file(service, month) for (month,) in sorted(months)}

    def csv_files(self) -> list[CsvFile]:
        """Return the source CSV files in arrival order, each with its inferred profile."""
        source_files = self.table("source_files").collect()
        source_files.sort(key=lambda row: (row.arrived_at, row.file_id))
        return [
            CsvFile(
                row.file_id,
                row.path,
                CsvLayout.of(infer_profile(row.path, row.is_zones), row.header_line),
                row.file_month,
            )
            for row in source_files
            if infer_format(row.path) == "csv"
        ]

    def csv_archive(self) -> CsvArchive:
        """Return an archive of the source CSV files and their lines."""
        return CsvArchive(self.csv_files(), self.table("csv_lines"))
