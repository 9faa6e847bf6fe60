"""Tables in the session's catalog, which ``spark.sql`` can query by name."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.quoting import quote_identifier
from flagfall.sinks.table import DEFAULT_BATCH_SIZE


@dataclass(frozen=True)
class CatalogTable:
    """A managed Parquet table."""

    spark: SparkSession
    database: str
    own_name: str

    @property
    def name(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.own_name)}"

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def row_count(self) -> int:
        return self.read().count()

    def replace(self, df: DataFrame) -> None:
        staging_name = CatalogTable(
            self.spark, self.database, f"staging_{uuid.uuid4().hex}"
        ).name
        df.write.saveAsTable(staging_name, format="parquet")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {self.name}")

    def append(self, df: DataFrame) -> None:
        if self.spark.catalog.tableExists(self.name):
            df = self.read().limit(0).unionByName(df, allowMissingColumns=True)
        df.write.saveAsTable(self.name, format="parquet", mode="append")


@dataclass(frozen=True)
class CatalogStore:
    """A table store backed by an existing catalog database."""

    spark: SparkSession
    database: str = "default"

    def table(self, name: str, *, batch_size: int = DEFAULT_BATCH_SIZE) -> CatalogTable:
        return CatalogTable(self.spark, self.database, name)
