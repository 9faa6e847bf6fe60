"""Strict validation and parsing of raw CSV lines.

Spark's CSV reader binds types by position, supports only one null token, repairs stray quotes and
accepts values such as ``" 3"`` or ``"1d"``. The loaders require strict parsing and must report the
line and column of an error. They therefore read raw lines, validate them with one regular
expression per header, and split and cast only the valid records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import Flag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.quoting import quote_identifier, string_literal

# Missing-value tokens (the pandas defaults), matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Types that can be inferred for an undeclared column, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


class FieldKind(Flag):
    """Kinds of value observed in an undeclared column, used for type inference."""

    MISSING = auto()
    INTEGER = auto()
    INTEGER_WITH_POINT = auto()
    DECIMAL = auto()
    TEXT = auto()
    # Additional flag for integers that may lose precision as a double.
    HUGE = auto()

    @property
    def data_type(self) -> str:
        """The inferred type; ``bigint`` only if no value is missing or formatted like ``1.0``."""
        if FieldKind.TEXT in self:
            return "string"
        return "bigint" if self in FieldKind.INTEGER | FieldKind.HUGE else "double"


def _bounded_int_pattern(limit: int) -> str:
    """Build a regex matching integers from 0 to ``limit`` inclusive, allowing leading zeros."""
    digits = str(limit)
    below_limit_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?:\d{{1,{len(digits) - 1}}}+|0*(?:{'|'.join([*below_limit_patterns, digits])}))"


_INTEGER = rf"(?:[+-]?{_bounded_int_pattern(2**63 - 1)}|-0*{2**63})"
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"

_TYPE_PATTERNS = {
    "bigint": rf"{_INTEGER}(?:\.0)?",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": rf"{_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}
_MISSING = "|".join(map(re.escape, MISSING_TOKENS))

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_FIELD_WITHOUT_ESCAPES = r'(?:"[^",]*+"|[^",]*+)'


def is_valid_record(line_col: str, types: Sequence[str]) -> Column:
    """Check that each field is missing or matches its type. Trailing fields may be omitted."""
    return _with_trailing_comma(line_col).rlike(rf"\A{_valid_prefix_pattern(types)}\z")


def is_well_formed(line_col: str, max_fields: int) -> Column:
    """Check that a line has valid quoting and at most ``max_fields`` fields."""
    return _with_trailing_comma(line_col).rlike(
        rf"\A(?:{_ANY_FIELD},){{0,{max_fields}}}+\z"
    )


def first_malformed_index(line_col: str, types: Sequence[str]) -> Column:
    """Return the zero-based index of the first field that fails validation."""
    valid_prefix = F.regexp_extract(line_col, rf"\A{_valid_prefix_pattern(types)}", 0)
    return F.regexp_count(valid_prefix, F.lit(f"{_ANY_FIELD},"))


def split_fields(line_col: str) -> Column:
    """Split a well-formed line into unquoted fields.

    Most lines can be split directly on commas. Otherwise, delimiter commas are first replaced with
    line feeds, the only character that cannot occur within a line.
    """
    line_sql = quote_identifier(line_col)
    no_escapes = string_literal(
        rf"\A{_FIELD_WITHOUT_ESCAPES}(?:,{_FIELD_WITHOUT_ESCAPES})*+\z"
    )
    delimited = f"regexp_replace(',' || {line_sql}, {string_literal(',' + _ANY_FIELD)}, '\\n$1$2')"
    return F.expr(f"""
        CASE
            WHEN NOT contains({line_sql}, '"') THEN split({line_sql}, ',')
            WHEN {line_sql} RLIKE {no_escapes} THEN split(replace({line_sql}, '"'), ',')
            ELSE split(replace(substring({delimited}, 2), '""', '"'), '\\n')
        END""")


def is_missing(field_sql: str) -> Column:
    """Check whether a field is a missing-value token or absent from its line."""
    return F.expr(f"coalesce({_is_missing_token_sql(field_sql)}, true)")


def parse_field(field_sql: str, data_type: str) -> Column:
    """Cast a field of a valid record to ``data_type``, returning null if it is missing."""
    text = (
        f"substring_index({field_sql}, '.', 1)" if data_type == "bigint" else field_sql
    )
    return F.expr(
        f"IF({_is_missing_token_sql(field_sql)}, NULL, try_cast({text} AS {data_type}))"
    )


def classify_field(field_sql: str) -> Column:
    """Return a field's ``FieldKind`` as an integer bitmask."""
    text = F.expr(field_sql)
    huge_flag = F.when(
        F.abs(text.try_cast("double")) >= 2**53, FieldKind.HUGE.value
    ).otherwise(0)
    return (
        F.when(is_missing(field_sql), FieldKind.MISSING.value)
        .when(text.rlike(rf"\A{_INTEGER}\z"), FieldKind.INTEGER.value + huge_flag)
        .when(
            text.rlike(rf"\A{_TYPE_PATTERNS['bigint']}\z"),
            FieldKind.INTEGER_WITH_POINT.value + huge_flag,
        )
        .when(text.rlike(rf"\A{_TYPE_PATTERNS['double']}\z"), FieldKind.DECIMAL.value)
        .otherwise(FieldKind.TEXT.value)
    )


def _with_trailing_comma(line_col: str) -> Column:
    return F.concat(line_col, F.lit(","))


def _valid_prefix_pattern(types: Sequence[str]) -> str:
    """Build a regex for the longest prefix of comma-terminated fields that match their types."""
    pattern = ""
    for data_type in reversed(types):
        if data_type == "string":
            field_pattern = _ANY_FIELD
        else:
            value_pattern = f"{_TYPE_PATTERNS[data_type]}|{_MISSING}"
            field_pattern = f'(?:"(?:{value_pattern})"|{value_pattern})'
        pattern = f"(?:(?>{field_pattern},){pattern})?+"
    return pattern


def _is_missing_token_sql(field_sql: str) -> str:
    return f"{field_sql} IN ({', '.join(map(string_literal, MISSING_TOKENS))})"
