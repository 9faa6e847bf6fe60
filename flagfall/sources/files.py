"""Typed readers for CSV and Parquet source files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.columns import replace_nans_with_null
from flagfall.operators.csv_records import select_header_columns
from flagfall.schemas import YELLOW, ZONES, CsvProfile
from flagfall.sources.csv_lines import read_csv_lines
from flagfall.sources.csv_verdicts import validate_archive
from flagfall.sources.naming import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    infer_format,
    monthly_path,
)
from flagfall.storage import Location
from flagfall.workspace import ScratchDir

# Spark error conditions for a file that is truncated, corrupt or in the wrong format.
_UNREADABLE_FILE_ERRORS = (
    "CANNOT_READ_FILE_FOOTER",
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
)


class InvalidFileError(ValueError):
    """Raised when a source file is corrupt or fails validation against its profile."""


def read_csv(file: Location, profile: CsvProfile, scratch: ScratchDir) -> DataFrame:
    """Read and validate a CSV file.

    The result has an ``index`` column followed by the header columns, with their original names
    and order. It is only readable while ``scratch`` exists.
    """
    _require_file_exists(file)
    archive = read_csv_lines(file, profile, scratch)
    if layout_error := archive.files[0].layout.fault:
        raise InvalidFileError(layout_error)
    (validation,) = validate_archive(archive)
    header_names = validation.file.layout.names
    if validation.refusal:
        raise InvalidFileError(validation.refusal)
    if not header_names:
        raise InvalidFileError("it has no line at all")
    index = F.col("line_id").alias(get_index_column_name(header_names))
    return select_header_columns(archive.records(), archive, [index], validation.types)


def read_parquet(file: Location) -> DataFrame:
    """Read a Parquet file using its embedded schema, replacing NaN with null."""
    _require_file_exists(file)
    return replace_nans_with_null(file.spark.read.parquet(file.pattern))


def read_month(
    base: Location,
    scratch: ScratchDir,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Read one month of yellow taxi trips from the source directory ``base``."""
    return read_csv(base / monthly_path(year, month), YELLOW, scratch)


def read_zones(file: Location, scratch: ScratchDir) -> DataFrame:
    """Read a zone lookup CSV."""
    return read_csv(file, ZONES, scratch)


def read_source(file: Location, profile: CsvProfile, scratch: ScratchDir) -> DataFrame:
    """Read a file, inferring the format from its extension. ``profile`` is ignored for Parquet.

    Corrupt Parquet data is only detected when an action reads it; see ``translate_read_errors``.
    """
    return (
        read_csv(file, profile, scratch)
        if infer_format(file.name) == "csv"
        else read_parquet(file)
    )


@contextmanager
def translate_read_errors(file: Location) -> Iterator[None]:
    """Re-raise Spark's file decoding errors as ``InvalidFileError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if any(condition in str(error) for condition in _UNREADABLE_FILE_ERRORS):
            raise InvalidFileError(
                f"it cannot be read as {infer_format(file.name)}"
            ) from error
        raise


def get_index_column_name(header_names: Iterable[str]) -> str:
    """Return the index column name: ``index``, or ``level_0`` if the header already uses it."""
    return "level_0" if "index" in map(str.lower, header_names) else "index"


def _require_file_exists(file: Location) -> None:
    if not file.exists():
        raise FileNotFoundError(file.path)
