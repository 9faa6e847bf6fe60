"""Storage-agnostic interfaces for load targets."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 100_000


class Table(Protocol):
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def row_count(self) -> int:
        """Return the number of rows in the table."""

    def replace(self, rows: DataFrame) -> None:
        """Create or overwrite the table. Existing data and schema are kept if the job fails."""

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""


class Store(Protocol):
    def table(self, name: str, *, batch_size: int = DEFAULT_BATCH_SIZE) -> Table:
        """Return the named table. ``batch_size`` applies only to database writes."""


def create_table(target: Table, template_df: DataFrame) -> None:
    """Create or replace ``target`` as an empty table with the schema of ``template_df``."""
    target.replace(template_df.limit(0))
