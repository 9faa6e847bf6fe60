"""Monthly Parquet exports, named ``output_<month>.parquet``."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import in_date_range
from flagfall.operators.columns import resolve_column_names, with_month
from flagfall.sinks.parquet import ParquetTable
from flagfall.sinks.partitioned import write_partitioned
from flagfall.sinks.swap import move_to_replaced
from flagfall.storage import Location
from flagfall.workspace import ScratchDir


def monthly_output_location(output_dir: Location, month: int) -> Location:
    """Return the export location for a month. The month number is not zero-padded."""
    return output_dir / f"output_{month}.parquet"


def passengers_per_day(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Sum passengers by pickup day for a calendar month, omitting days without trips."""
    _, last_day = monthrange(year, month)
    return (
        trips.filter(
            in_date_range(
                "pickup_at", date(year, month, 1), date(year, month, last_day)
            )
        )
        .groupBy(F.dayofmonth("pickup_at").cast("bigint").alias("day"))
        .agg(F.sum("passenger_count").alias("num_passengers"))
    )


def export_month(df: DataFrame, output_dir: Location, month: int) -> DataFrame:
    """Add a month column, create or overwrite that month's output, and read it back."""
    output = ParquetTable(monthly_output_location(output_dir, month))
    output.replace(with_month(df, month))
    return output.read()


def export_year(trips: DataFrame, output_dir: Location, year: int) -> DataFrame:
    """Export a year's trips by pickup month, and read them back with their ``output_name``.

    The trips are scanned once for all months. Months without trips produce no output, and any stale
    output from a previous export of those months is moved aside.
    """
    (pickup_col,) = resolve_column_names(trips, ["pickup_at"])
    year_trips = trips.filter(
        in_date_range(pickup_col, date(year, 1, 1), date(year, 12, 31))
    )
    trips_with_month = year_trips.withColumn(
        "month", F.month(pickup_col).cast("bigint")
    )

    def read_output(location: Location) -> DataFrame:
        return output_dir.spark.read.schema(trips_with_month.schema).parquet(
            location.pattern
        )

    exported = trips_with_month.limit(0).withColumn("output_name", F.lit(""))
    with ScratchDir(output_dir.spark, parent=output_dir) as scratch:
        write_partitioned(
            trips_with_month.withColumn("output", F.col("month")),
            scratch.folder,
            ["output"],
        )
        for month in range(1, 13):
            staged, output = (
                scratch.folder / f"output={month}",
                monthly_output_location(output_dir, month),
            )
            if not staged.exists():
                move_to_replaced(output_dir, output.name)
                continue
            if output.exists():
                ParquetTable(output).replace(read_output(staged))
            else:
                staged.move_to(output)
            exported = exported.union(
                read_output(output).withColumn("output_name", F.lit(output.name))
            )
    return exported


def summarize_exports(exported: DataFrame) -> DataFrame:
    """Return the row count and revenue for each output of ``export_year``."""
    return exported.groupBy("month", "output_name").agg(
        F.count("*").alias("row_count"), sum_amount("total_amount")
    )
