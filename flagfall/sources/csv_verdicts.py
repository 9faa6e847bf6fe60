"""Validate CSV files before loading and infer their column types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from flagfall.functions.csv_text import INFERRED_TYPES, FieldKind
from flagfall.operators.csv_records import count_records_per_file
from flagfall.sources.csv_archive import CsvArchive, CsvFile


@dataclass(frozen=True)
class FileValidationResult:
    """The result of validating every line of one file.

    ``contents`` maps each undeclared column to the kinds of values found in it.
    """

    file: CsvFile
    records: int = 0
    bad_shape: int = 0
    bad_value: int = 0
    first_bad_line_id: int | None = None
    contents: Mapping[str, FieldKind] = field(default_factory=dict)

    @property
    def refusal(self) -> str | None:
        """The reason the file is rejected, or None if it is valid."""
        if self.file.layout.fault or self.first_bad_line_id is None:
            return self.file.layout.fault
        return (
            f"{self.bad_shape} lines have a bad shape and {self.bad_value} a bad value;"
            f" the first has line id {self.first_bad_line_id}"
        )

    @property
    def types(self) -> dict[str, str]:
        """Column types by header name. Undeclared types are inferred, or string for empty files."""
        layout = self.file.layout
        inferred_types = {name: kind.data_type for name, kind in self.contents.items()}
        return (
            dict(zip(layout.names, layout.declared_types, strict=True)) | inferred_types
        )


def validate_archive(
    archive: CsvArchive, infer_types: bool = True
) -> list[FileValidationResult]:
    """Validate all lines in a single pass and return one result per file, in archive order."""
    infer_types = infer_types and any(
        file.layout.undeclared_names for file in archive.files
    )
    stats_by_file_id = {
        row.file_id: row
        for row in count_records_per_file(archive, infer_types).collect()
    }

    def build_result(file: CsvFile) -> FileValidationResult:
        if (row := stats_by_file_id.get(file.file_id)) is None:
            return FileValidationResult(file)
        field_kinds = map(FieldKind, row.contents if infer_types else ())
        counts = row.records, row.bad_shape, row.bad_value, row.first_bad_line_id
        return FileValidationResult(
            file, *counts, dict(zip(file.layout.undeclared_names, field_kinds))
        )

    return [build_result(file) for file in archive.files]


def merge_column_types(results: Iterable[FileValidationResult]) -> dict[str, str]:
    """Merge column types across files by case-insensitive name, keeping the first casing seen.

    Conflicting types resolve to the widest, unless that is a double that would round an integer.
    """
    canonical_names = {}
    types = defaultdict(set)
    field_kinds = defaultdict(lambda: FieldKind(0))
    for result in results:
        for header_name, data_type in result.types.items():
            name = canonical_names.setdefault(header_name.lower(), header_name)
            types[name].add(data_type)
            field_kinds[name] |= result.contents.get(header_name, FieldKind(0))

    def resolve_type(name: str) -> str:
        (widest,) = [t for t in INFERRED_TYPES if t in types[name]][-1:] or types[name]
        if widest == "double" and FieldKind.HUGE in field_kinds[name]:
            return "string" if FieldKind.DECIMAL in field_kinds[name] else "bigint"
        return widest

    return {name: resolve_type(name) for name in types}
