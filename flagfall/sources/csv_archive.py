"""Represent a collection of CSV files as per-file headers and a single DataFrame of lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.schemas import ZONES, CsvProfile, normalize_column_name


@dataclass(frozen=True)
class CsvLayout:
    """A CSV header and the profile used to interpret it."""

    profile: CsvProfile
    names: tuple[str, ...]

    @classmethod
    def of(cls, profile: CsvProfile, header_line: str | None) -> CsvLayout:
        return cls(profile, tuple(next(csv.reader([header_line or ""]))))

    @property
    def fault(self) -> str | None:
        """The header validation error, if any. Column names must be unique, ignoring case."""
        if not set(self.profile.time_columns) <= set(self.names):
            return f"the header lacks a time column of the {self.profile.name} profile"
        if len({name.lower() for name in self.names}) < len(self.names):
            return "the header repeats a name"
        return None

    @property
    def declared_types(self) -> list[str]:
        """The required type of each column. Undeclared columns default to string."""
        return [self.profile.types.get(name, "string") for name in self.names]

    @property
    def undeclared_names(self) -> list[str]:
        return [name for name in self.names if name not in self.profile.types]

    def position(self, name: str | None) -> int:
        """Return the 0-based index of a column in the header, or -1 if it is absent."""
        return self.names.index(name) if name in self.names else -1

    def position_in_any_case(self, name: str) -> int:
        return self.position(
            {column.lower(): column for column in self.names}.get(name.lower())
        )

    def declared_position(self, normalized_name: str) -> int:
        """Return the ``position`` of the declared column with the given normalized name."""
        return self.position(
            {normalize_column_name(name): name for name in self.profile.types}.get(
                normalized_name
            )
        )


@dataclass(frozen=True)
class CsvFile:
    file_id: int
    path: str
    layout: CsvLayout
    file_month: str | None = None


@dataclass(frozen=True)
class CsvArchive:
    """CSV files in arrival order, with their data lines (excluding headers).

    ``lines`` has the columns ``file_id``, ``line`` and ``line_id``, which increases in file order.
    Lines from files not listed in ``files`` are ignored.
    """

    files: Sequence[CsvFile]
    lines: DataFrame

    def only(self, files: Iterable[CsvFile]) -> CsvArchive:
        return CsvArchive(list(files), self.lines)

    def trip_files(self) -> CsvArchive:
        return self.only(
            file for file in self.files if file.layout.profile is not ZONES
        )

    def records(self) -> DataFrame:
        """Return the files' non-empty lines. Predicate pushdown lets the scan skip other files."""
        return self.lines.filter(_belongs_to_files(self.files) & (F.col("line") != ""))

    def per_layout(self, build_expr: Callable[[CsvLayout], Column]) -> Column:
        """Return a column that evaluates, for each record, the expression for its file's layout.

        Headers rarely change, so any number of files needs only a few branches and no join.
        """
        files_by_layout = defaultdict(list)
        for file in self.files:
            files_by_layout[file.layout].append(file)
        default_layout, *other_layouts = files_by_layout or [CsvLayout(ZONES, ())]
        column = build_expr(default_layout)
        for layout in other_layouts:
            column = F.when(
                _belongs_to_files(files_by_layout[layout]), build_expr(layout)
            ).otherwise(column)
        return column


def _belongs_to_files(files: Sequence[CsvFile]) -> Column:
    file_ids = ", ".join(f"{file.file_id}L" for file in files)
    return F.expr(f"file_id IN ({file_ids})") if files else F.lit(False)
