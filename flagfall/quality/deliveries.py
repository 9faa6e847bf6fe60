"""Inspect and validate delivered CSV files without loading them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.csv_text import is_missing
from flagfall.functions.quoting import array_literal
from flagfall.operators.csv_records import (
    select_declared_columns,
    get_valid_records,
    is_good,
    count_records_per_file,
    with_fields,
)
from flagfall.operators.ranking import top_n_per_key
from flagfall.schemas import DECLARED_TRIP_COLUMNS, ROUTE
from flagfall.sources.csv_archive import CsvArchive
from flagfall.sources.local import create_local_dataframe, create_local_lookup

_PREVIEW_COLUMNS = ("pickup_at", "dropoff_at", *ROUTE, "trip_distance", "total_amount")


def validate_files(archive: CsvArchive) -> DataFrame:
    """Report each file's invalid line counts, first invalid line and whether a load would reject it."""
    files = create_local_dataframe(
        archive.lines.sparkSession,
        [
            (file.file_id, file.path, file.layout.profile.name, not file.layout.fault)
            for file in archive.files
        ],
        "file_id bigint, path string, profile string, header_ok boolean",
    )
    return (
        files.join(count_records_per_file(archive), "file_id", "left")
        .fillna(0, ["records", "bad_shape", "bad_value"])
        .withColumn(
            "refused", ~F.col("header_ok") | F.col("first_bad_line_id").isNotNull()
        )
    )


def preview_trip_files(archive: CsvArchive, n: int = 5) -> DataFrame:
    """Return the first ``n`` records of each trip file, with typed values for the valid ones.

    The remaining records are not parsed.
    """
    archive = archive.trip_files()
    records = (
        top_n_per_key(archive.records(), ["file_id"], ["line_id"], n)
        .withColumn("is_good", is_good(archive))
        .withColumn("line", F.when(F.col("is_good"), F.col("line")))
    )
    metadata_columns = [
        "file_id",
        (F.col("place") - 1).cast("bigint").alias("index"),
        "is_good",
    ]
    return select_declared_columns(records, archive, metadata_columns, _PREVIEW_COLUMNS)


def count_missing_value_tokens(archive: CsvArchive) -> DataFrame:
    """Count occurrences of each missing-value token in valid records, by file and column."""
    column_names = archive.per_layout(
        lambda layout: array_literal(layout.names, "string")
    )
    return (
        with_fields(get_valid_records(archive))
        .select(
            "file_id",
            "fields",
            F.posexplode(column_names).alias("position", "column_name"),
        )
        .withColumn("token", F.coalesce(F.get("fields", "position"), F.lit("")))
        .filter(is_missing("token"))
        .groupBy("file_id", "column_name", "token")
        .agg(F.count("*").alias("occurrences"))
    )


def diff_resent_files(archive: CsvArchive) -> DataFrame:
    """Compare the first and last delivery of each service and month as multisets of typed records.

    Both files' records are counted in one aggregation, which avoids join fan-out on duplicates.
    """
    deliveries = defaultdict(list)
    for file in archive.trip_files().files:
        if file.file_month is not None:
            deliveries[file.layout.profile.name, file.file_month].append(file)
    file_pairs = {
        key: (files[0], files[-1])
        for key, files in deliveries.items()
        if len(files) > 1
    }

    spark = archive.lines.sparkSession
    id_mapping = [
        (file.file_id, pair[0].file_id) for pair in file_pairs.values() for file in pair
    ]
    diff_archive = archive.only(file for pair in file_pairs.values() for file in pair)
    is_old = F.col("file_id") == F.col("old_file_id")
    unchanged_count = F.least("old", "new")
    changes = (
        select_declared_columns(
            get_valid_records(diff_archive),
            diff_archive,
            ["file_id"],
            DECLARED_TRIP_COLUMNS,
        )
        .join(
            create_local_lookup(
                spark, id_mapping, "file_id bigint, old_file_id bigint"
            ),
            "file_id",
        )
        .groupBy("old_file_id", *DECLARED_TRIP_COLUMNS)
        .agg(F.count_if(is_old).alias("old"), F.count_if(~is_old).alias("new"))
        .groupBy("old_file_id")
        .agg(
            F.sum(unchanged_count).alias("unchanged"),
            F.sum(F.col("old") - unchanged_count).alias("removed"),
            F.sum(F.col("new") - unchanged_count).alias("added"),
        )
    )
    resent_months = create_local_dataframe(
        spark,
        [(*key, old.file_id, new.file_id) for key, (old, new) in file_pairs.items()],
        "service string, file_month string, old_file_id bigint, new_file_id bigint",
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("unchanged", "removed", "added")
    ]
    return resent_months.join(changes, "old_file_id", "left").select(
        *resent_months.columns, *counts
    )
