"""Tables stored as plain, optionally partitioned Parquet directories that any engine can read."""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.concurrency import map_concurrently
from flagfall.operators.columns import conform_to_schema, widen_schema
from flagfall.operators.partitioning import partition_filter_from_rows
from flagfall.sinks import swap
from flagfall.sinks.partitioned import write_partitioned
from flagfall.sinks.table import DEFAULT_BATCH_SIZE
from flagfall.storage import Location
from flagfall.workspace import ScratchDir, new_output_path

# Metadata columns exposed by ``scan`` but not ``read``: the source file and the stored row hash.
FILE_COLUMN = "_file"
FINGERPRINT_COLUMN = "_row_fingerprint"

_SCHEMA_FILE = "_schema.json"

# Entries Spark creates in an output directory: data files, partitions and hidden metadata.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|[^=]+=.*|_.*|\..*\.crc|\.spark-staging-.*")

# Spark's encoding of partition values in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with a sidecar schema file.

    The schema file preserves column order and partition types, lets later loads add columns
    without every reader merging all footers, and keeps an empty table readable.
    """

    location: Location
    partition_by: Sequence[str] = ()

    @classmethod
    def open(cls, location: Location) -> ParquetTable:
        """Open an existing table, inferring its partition columns from the directory layout."""
        partition_by, folder = [], location
        while partition_dirs := [
            entry for entry in folder.visible_children() if "=" in entry.name
        ]:
            folder = partition_dirs[0]
            partition_by.append(unquote(folder.name.partition("=")[0]))
        return cls(location, partition_by)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._noted_schema() is not None or bool(
            self.location.visible_children()
        )

    def read(self) -> DataFrame:
        """Read the table. Without a schema file, the schema is merged from the Parquet footers."""
        return self._read_all_columns().drop(FINGERPRINT_COLUMN)

    def scan(self) -> DataFrame:
        """Read the table with ``FILE_COLUMN`` and, if stored, ``FINGERPRINT_COLUMN``."""
        return self._read_all_columns().withColumn(
            FILE_COLUMN, F.col("_metadata.file_path")
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions present in ``rows``, without opening any other files."""
        if not self.exists():
            return rows.limit(0)
        return self.read().filter(partition_filter_from_rows(rows, self.partition_by))

    def row_count(self) -> int:
        """Return the row count from the Parquet footers."""
        return sum(count_rows_per_file(self.read()).values())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the data and schema, keeping the old version until the write completes.

        Raises ``FileExistsError`` if the directory contains anything other than a table.
        """
        self.finish_stopped_rewrite()
        names = {entry.name for entry in self.location.children()} - {
            swap.STAGED_DIR,
            swap.REPLACED_DIR,
        }
        if unexpected := sorted(
            name for name in names if not _TABLE_ENTRY_PATTERN.fullmatch(name)
        ):
            raise FileExistsError(
                f"{self.location.path} is not a table: it holds {unexpected[0]}"
            )
        self._swap_in(rows, names)

    def append(self, rows: DataFrame) -> None:
        """Append by column name, widening types as needed. New columns are null in older rows."""
        rows = self.admit(rows)
        # Appends with the same attempt ID share a temporary directory and commit everything in it.
        # Use a random ID to avoid committing orphaned files from a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        self._write(rows, "append", **attempt_options)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.location.path} has no partition columns")
        self._write(self.admit(rows), "overwrite", partitionOverwriteMode="dynamic")

    def empty_partition(self, *values: object) -> None:
        """Remove all rows from the partition with the given values."""
        self.finish_stopped_rewrite()
        swap.move_to_replaced(self.location, self.partition_path(values))

    def rewrite(
        self,
        paths: Iterable[str],
        rows: DataFrame,
        check: Callable[[ParquetTable], None] | None = None,
        **options: object,
    ) -> None:
        """Replace the given files or partitions with ``rows``, which may derive from this table.

        The rows are written once, to a staging directory. ``check`` can validate them there and
        raise to leave the table unchanged. Call ``finish_stopped_rewrite`` before deriving them.
        """
        rows = self.admit(rows)
        existing_paths = {path for path in paths if (self.location / path).exists()}
        self._swap_in(rows, existing_paths, check, **options)

    def stage(
        self, rows: DataFrame, **options: object
    ) -> tuple[ParquetTable, ScratchDir]:
        """Write rows to a staging directory, hidden from readers until ``publish`` is called."""
        scratch = ScratchDir(self.location.spark, self.location / swap.STAGED_DIR)
        staged = ParquetTable(scratch.folder, self.partition_by)
        with scratch.removed_on_error():
            staged._write(rows, "error", **options)
            staged._note_schema(rows.schema)
        return staged, scratch

    def staged(self) -> list[ParquetTable]:
        """Return the staged tables left behind by interrupted runs."""
        folders = (self.location / swap.STAGED_DIR).children()
        return [ParquetTable(folder, self.partition_by) for folder in folders]

    def publish(self, staged: ParquetTable, replaced_paths: Iterable[str] = ()) -> None:
        """Commit the staged files to the table in place of ``replaced_paths``."""
        swap.write_manifest(staged.location, replaced_paths)
        self._complete(staged)

    def finish_stopped_rewrite(self) -> None:
        """Complete any commit that was interrupted while its files were being moved."""
        for staged in self.staged():
            if swap.is_pending(staged.location):
                self._complete(staged)

    def admit(self, rows: DataFrame) -> DataFrame:
        """Evolve the table schema to fit ``rows`` and return them conformed to that schema.

        A column must have the same type in all files, so widening one rewrites the table while
        preserving its values.
        """
        self.finish_stopped_rewrite()
        saved_schema = self._noted_schema()
        table_schema = saved_schema or (
            self.read().schema if self.exists() else StructType()
        )
        types = {field.name.lower(): field.dataType for field in table_schema}
        if any(
            types.get(f.name.lower(), f.dataType) != f.dataType for f in rows.schema
        ):
            existing_df = self.read()
            if (
                widened_schema := widen_schema(existing_df, rows)
            ) != existing_df.schema:
                all_paths = [entry.name for entry in self.location.visible_children()]
                self._swap_in(conform_to_schema(existing_df, widened_schema), all_paths)
                table_schema = saved_schema = widened_schema
        existing_names = {name.lower() for name in table_schema.names}
        new_fields = [
            field for field in rows.schema if field.name.lower() not in existing_names
        ]
        schema = StructType([*table_schema, *new_fields]).toNullable()
        if schema != saved_schema:
            self._note_schema(schema)
        return (
            rows
            if rows.schema.toNullable() == schema
            else conform_to_schema(rows, schema)
        )

    def partition_path(self, values: Sequence[object]) -> str:
        """Return the partition directory for the given values, relative to the table root."""

        def encode_value(value: object) -> str:
            text = "" if value is None else str(value)
            return (
                _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", text)
                or _NULL_PARTITION
            )

        partition_spec = zip(self.partition_by, values, strict=True)
        return "/".join(
            f"{name}={encode_value(value)}" for name, value in partition_spec
        )

    def partition_sizes(self) -> dict[tuple[str | None, ...], int]:
        """Return bytes per partition, keyed by its values as strings. No files are opened."""

        def decode_value(folder: Location) -> str | None:
            text = unquote(folder.name.partition("=")[2])
            return None if text == _NULL_PARTITION else text

        folders = {(): self.location} if self.location.visible_children() else {}
        for _ in self.partition_by:
            folders = {
                (*values, decode_value(child)): child
                for values, folder in folders.items()
                for child in folder.visible_children()
                if "=" in child.name
            }
        return {values: folder.size() for values, folder in folders.items()}

    def file_path(self, uri: str) -> str:
        """Convert a ``FILE_COLUMN`` URI to a path relative to the table root."""
        return unquote("/".join(uri.split("/")[-len(self.partition_by) - 1 :]))

    def _swap_in(
        self,
        rows: DataFrame,
        replaced_paths: Iterable[str],
        check: Callable[[ParquetTable], None] | None = None,
        **options: object,
    ) -> None:
        staged, scratch = self.stage(rows, **options)
        if check:
            with scratch.removed_on_error():
                check(staged)
        self.publish(staged, replaced_paths)
        scratch.remove()

    def _complete(self, staged: ParquetTable) -> None:
        swap.apply_manifest(staged.location, self.location)
        self._note_schema(staged._noted_schema())
        swap.mark_done(staged.location)

    def _read_all_columns(self) -> DataFrame:
        reader = self.location.spark.read
        schema = self._noted_schema()
        if schema is None:
            return reader.parquet(self.location.pattern, mergeSchema=True)
        return reader.schema(schema).parquet(self.location.pattern).to(schema)

    def _write(self, rows: DataFrame, mode: str, **options: object) -> None:
        write_partitioned(rows, self.location, self.partition_by, mode, **options)

    def _noted_schema(self) -> StructType | None:
        schema_file = self.location / _SCHEMA_FILE
        schema_json = schema_file.read_text() if schema_file.exists() else ""
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _note_schema(self, schema: StructType) -> None:
        (self.location / _SCHEMA_FILE).write_text(schema.toNullable().json())


@dataclass(frozen=True)
class ParquetStore:
    """A directory of named Parquet tables."""

    folder: Location

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> ParquetStore:
        """Return the store at ``path``, or by default a new one in the session's shared folder."""
        return cls(Location(spark, path) if path else new_output_path(spark, "tables"))

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        *,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> ParquetTable:
        """Return the named table. Names are escaped so each maps to its own direct subdirectory."""
        escaped_name = quote(name, safe="").replace(".", "%2E") or "%"
        return ParquetTable(self.folder / escaped_name, partition_by)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table, then read it back and return the result."""
        table = self.table(name, partition_by)
        table.replace(rows)
        return table.read()


def count_rows_per_file(df: DataFrame) -> dict[str, int]:
    """Return Parquet footer row counts keyed by ``FILE_COLUMN`` URI, omitting empty files.

    The driver holds one count per file, comparable to what Spark needs to plan a scan.
    """
    spark = df.sparkSession

    def read_row_count(uri: str) -> tuple[str, int]:
        file = Location(spark, unquote(uri))
        return file.uri, file.parquet_totals()[0]

    return {
        uri: count
        for uri, count in map_concurrently(spark, read_row_count, df.inputFiles())
        if count
    }
