"""Projections that rename columns, clean values or align DataFrames to a schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from flagfall.functions.amounts import nan_to_null
from flagfall.functions.quoting import quote_identifier
from flagfall.schemas import normalize_column_name

# Types supported by schema widening, narrowest first.
_TYPE_WIDENING_ORDER = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and rename service timestamps to ``pickup_at`` and ``dropoff_at``."""
    return df.toDF(*map(normalize_column_name, df.columns))


def resolve_column_names(df: DataFrame, normalized_names: Iterable[str]) -> list[str]:
    """Map normalized names to the DataFrame's actual column names."""
    actual_names = {normalize_column_name(name): name for name in df.columns}
    return [actual_names[name] for name in normalized_names]


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def with_month(df: DataFrame, month: int) -> DataFrame:
    """Add a constant ``month`` column with the given month number."""
    return df.withColumn("month", F.lit(month).cast("bigint"))


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns by case-insensitive name, filling missing columns with null.

    Columns are cast to the target type. A lossy cast fails the job.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.select(
        [
            _cast_or_raise(source_fields.get(f.name.lower()), f.dataType).alias(f.name)
            for f in schema
        ]
    )


def widen_schema(existing_df: DataFrame, incoming_df: DataFrame) -> StructType:
    """Return the existing schema, widened to represent both DataFrames' values losslessly.

    The wider of the two types is preferred. If it would lose precision, as a double does for a
    large integer, use the first lossless option among the narrower type, double and string. The
    chosen type does not depend on argument order.
    """
    incoming_fields = {field.name.lower(): field for field in incoming_df.schema}

    def is_lossless(data_type: DataType, df: DataFrame, field: StructField) -> bool:
        return (
            field.dataType == data_type
            or df.filter(~_is_lossless_cast(field, data_type)).isEmpty()
        )

    def widen_field(existing: StructField) -> StructField:
        incoming = incoming_fields.get(existing.name.lower(), existing)
        type_names = {
            existing.dataType.simpleString(),
            incoming.dataType.simpleString(),
        }
        if len(type_names) == 1 or not type_names <= set(_TYPE_WIDENING_ORDER):
            return existing
        candidates = [
            *sorted(type_names, key=_TYPE_WIDENING_ORDER.index, reverse=True),
            "double",
            "string",
        ]
        lossless_types = (
            data_type
            for data_type in map(DataType.fromDDL, candidates)
            if is_lossless(data_type, incoming_df, incoming)
            and is_lossless(data_type, existing_df, existing)
        )
        return StructField(existing.name, next(lossless_types))

    return StructType([widen_field(field) for field in existing_df.schema])


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike ``xxhash64``, encodes null positions."""
    values = [F.expr(quote_identifier(name)) for name in columns]
    return F.xxhash64(*(part for value in values for part in (value, value.isNull())))


def count_and_checksum(columns: Iterable[str]) -> list[Column]:
    """Return aggregates for the row count and an order-independent checksum of the columns."""
    checksum = F.sum(row_hash(columns).cast("decimal(38, 0)"))
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def require_same_rows(
    source_df: DataFrame, target_df: DataFrame, observation: Observation | None = None
) -> int:
    """Return the row count, raising if the source and target counts or checksums differ.

    ``observation`` may hold the source's ``count_and_checksum`` metrics, collected during the copy.
    If they match the target, the source is not rescanned. They can differ for a correct copy
    because retried tasks are counted twice.
    """
    metrics = count_and_checksum(source_df.columns)
    actual = target_df.agg(*metrics).first()
    # Spark collects no observed metrics for a plan it knows to be empty.
    if observation and actual.rows and actual.asDict() == observation.get:
        return actual.rows
    expected = source_df.agg(*metrics).first()
    if actual != expected:
        raise RuntimeError(
            f"the copy of {expected[0]} rows differs from them, and has {actual[0]}"
        )
    return actual[0]


def take_first_rows(df: DataFrame, order_by: str = "index", n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``; ``n=0`` keeps only the schema."""
    return df.orderBy(order_by).limit(n)


def _cast_or_raise(field: StructField | None, data_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(data_type)
    if field.dataType == data_type:
        return F.expr(quote_identifier(field.name))
    message = f"column {field.name} holds a value that is no {data_type.simpleString()}"
    error = F.raise_error(message)
    return F.when(
        _is_lossless_cast(field, data_type), _try_cast(field, data_type)
    ).otherwise(error)


def _try_cast(field: StructField, data_type: DataType) -> Column:
    value = F.expr(quote_identifier(field.name))
    if isinstance(field.dataType, FractionalType) and isinstance(data_type, StringType):
        # Format whole numbers as integers so an earlier widening to double doesn't change the text.
        as_bigint = value.try_cast("bigint")
        return F.when(as_bigint == value, as_bigint.cast("string")).otherwise(
            value.cast("string")
        )
    return value.try_cast(data_type)


def _is_lossless_cast(field: StructField, data_type: DataType) -> Column:
    round_tripped = _try_cast(field, data_type).try_cast(field.dataType)
    return round_tripped.eqNullSafe(F.expr(quote_identifier(field.name)))
