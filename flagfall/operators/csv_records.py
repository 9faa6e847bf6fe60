"""Validate and parse records from many CSV files in one pass, using each file's own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions import csv_text
from flagfall.functions.codegen import unfused
from flagfall.functions.quoting import array_literal
from flagfall.schemas import DECLARED_TYPES
from flagfall.sources.csv_archive import CsvArchive, CsvFile, CsvLayout
from flagfall.sources.local import create_local_lookup

LeadingColumns = Sequence[Column | str]


def is_good(archive: CsvArchive) -> Column:
    """Check that a record is well-formed and has no malformed value in a declared column."""
    return archive.per_layout(
        lambda layout: csv_text.is_valid_record("line", layout.declared_types)
    )


def get_valid_records(archive: CsvArchive) -> DataFrame:
    """Return the records that pass validation."""
    return archive.records().filter(is_good(archive))


def get_invalid_records(archive: CsvArchive) -> DataFrame:
    """Return invalid records with a ``reason`` of ``bad_shape`` or ``bad_value``.

    ``bad_shape`` means a stray quote or more fields than the header has. For ``bad_value``,
    ``bad_column`` names the first column with a malformed value.
    """

    def get_first_malformed_column(layout: CsvLayout) -> Column:
        position = csv_text.first_malformed_index("line", layout.declared_types)
        return F.get(array_literal(layout.names, "string"), position)

    is_well_formed = _is_well_formed(archive)
    return (
        archive.records()
        .filter(~is_good(archive))
        .select(
            "*",
            F.when(is_well_formed, "bad_value").otherwise("bad_shape").alias("reason"),
            F.when(
                is_well_formed, archive.per_layout(get_first_malformed_column)
            ).alias("bad_column"),
        )
    )


def count_records_per_file(
    archive: CsvArchive, include_field_kinds: bool = False
) -> DataFrame:
    """Return the record count, invalid counts by reason and first invalid line per non-empty file.

    With ``include_field_kinds``, ``contents`` lists the ``csv_text.FieldKind`` flags of each
    undeclared column.
    """
    outcome = (
        F.when(is_good(archive), "good")
        .when(_is_well_formed(archive), "value")
        .otherwise("shape")
    )
    records = archive.records().withColumn("outcome", outcome)
    aggregates = [
        F.count("*").alias("records"),
        F.expr("count_if(outcome = 'shape') AS bad_shape"),
        F.expr("count_if(outcome = 'value') AS bad_value"),
        F.expr("min(IF(outcome = 'good', NULL, line_id)) AS first_bad_line_id"),
    ]
    if include_field_kinds:
        undeclared_positions = archive.per_layout(
            lambda layout: array_literal(
                map(layout.position, layout.undeclared_names), "int"
            )
        )
        records = with_fields(records.withColumn("undeclared", undeclared_positions))
        max_undeclared = max(
            (len(file.layout.undeclared_names) for file in archive.files), default=0
        )
        field_kinds = (
            csv_text.classify_field(f"get(fields, get(undeclared, {n}))")
            for n in range(max_undeclared)
        )
        aggregates.append(F.array(*map(F.bit_or, field_kinds)).alias("contents"))
    return records.groupBy("file_id").agg(*aggregates)


def with_fields(records: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array. Records must be well-formed."""
    return records.withColumn("fields", csv_text.split_fields("line"))


def with_file_months(
    records: DataFrame, month_by_file: Mapping[CsvFile, str | None]
) -> DataFrame:
    """Add ``file_month``, the reporting month of each record's source file."""
    rows = [(file.file_id, month) for file, month in month_by_file.items()]
    lookup_df = create_local_lookup(
        records.sparkSession, rows, "file_id bigint, file_month string"
    )
    return records.join(lookup_df, "file_id")


def select_declared_columns(
    records: DataFrame,
    archive: CsvArchive,
    leading_cols: LeadingColumns,
    names: Sequence[str],
) -> DataFrame:
    """Select ``leading_cols`` from valid records, then declared columns by normalized name."""
    types = {name: DECLARED_TYPES[name] for name in names}
    positions = archive.per_layout(
        lambda layout: array_literal(map(layout.declared_position, names), "int")
    )
    return _cast_fields(records, leading_cols, types, positions)


def select_header_columns(
    records: DataFrame,
    archive: CsvArchive,
    leading_cols: LeadingColumns,
    types: Mapping[str, str],
) -> DataFrame:
    """Select ``leading_cols`` from valid records, then a typed column per entry in ``types``.

    Header names are matched case-insensitively.
    """
    positions = archive.per_layout(
        lambda layout: array_literal(map(layout.position_in_any_case, types), "int")
    )
    return _cast_fields(records, leading_cols, types, positions)


def _cast_fields(
    records: DataFrame,
    leading_cols: LeadingColumns,
    types: Mapping[str, str],
    positions: Column,
) -> DataFrame:
    """Cast the fields at ``positions``; a missing column has position -1 and becomes null."""
    values = [
        csv_text.parse_field(f"get(fields, get(positions, {n}))", data_type)
        for n, data_type in enumerate(types.values())
    ]
    values[:1] = map(unfused, values[:1])
    typed_cols = [value.alias(name) for name, value in zip(types, values, strict=True)]
    return with_fields(records.withColumn("positions", positions)).select(
        *leading_cols, *typed_cols
    )


def _is_well_formed(archive: CsvArchive) -> Column:
    return archive.per_layout(
        lambda layout: csv_text.is_well_formed("line", len(layout.names))
    )
