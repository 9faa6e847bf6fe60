"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable[str | int], element_type: str) -> Column:
    """Build an array literal that keeps its element type even when empty."""
    elements = (
        string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<{element_type}>)")
