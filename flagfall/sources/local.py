"""Create DataFrames from driver-side data, such as one row per file, split or load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.operators.joins import MAX_BROADCAST_BYTES

Rows = Iterable[Sequence[object]]


def create_local_dataframe(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so later plans need no Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_local_lookup(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Like ``create_local_dataframe``, but add a broadcast join hint if the data is small."""
    table = _to_arrow_table(rows, schema)
    df = spark.createDataFrame(table, schema)
    return F.broadcast(df) if table.nbytes <= MAX_BROADCAST_BYTES else df


def _to_arrow_table(rows: Rows, schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))
