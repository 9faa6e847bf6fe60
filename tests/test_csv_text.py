"""Test the CSV expressions against a reference implementation, using synthetic lines."""

import itertools
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flagfall.functions import csv_text
from flagfall.sources.local import create_local_dataframe
from tests.support import rows


def split(line):
    """Parse a line into fields, character by character. Return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def evaluate(spark, lines, column):
    df = create_local_dataframe(spark, [(line,) for line in lines], "line string")
    return dict(rows(df, "line", column))


def get_valid_values(spark, values, data_type):
    results = evaluate(spark, values, csv_text.is_valid_record("line", [data_type]))
    return {value for value, is_valid in results.items() if is_valid}


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(c) for n in range(1, 7) for c in itertools.product('",a\\', repeat=n)
    ]
    fields = F.when(csv_text.is_well_formed("line", 3), csv_text.split_fields("line"))
    expected = {
        line: split(line) if len(split(line) or ()) <= 3 else None for line in lines
    }
    assert evaluate(spark, lines, fields) == expected


def test_long_fields_are_not_truncated(spark):
    note = 'a "quoted", long note \U0001f695 ' * 20_000
    line = '1,"' + note.replace('"', '""') + '",x'
    types = ["bigint", "string", "string"]
    assert evaluate(spark, [line], csv_text.split_fields("line")) == {
        line: ["1", note, "x"]
    }
    results = evaluate(
        spark, [line, line[:-3]], csv_text.is_valid_record("line", types)
    )
    assert results == {line: True, line[:-3]: False}


def test_integers_must_fit_in_64_bits(spark):
    offsets = [sign * 10**power for power in range(20) for sign in (1, -1)]
    numbers = [
        limit + offset for limit in (2**63 - 1, -(2**63)) for offset in (0, *offsets)
    ]
    values = {
        fmt.format(n): n for n in numbers for fmt in ("{}", "{:+}", "{:030}", "{}.0")
    }
    in_range = {text for text, n in values.items() if -(2**63) <= n < 2**63}
    assert get_valid_values(spark, values, "bigint") == in_range


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            ["0", "-0", "0" * 25, "1.0", '"7"'],
            ["1.5", "1.00", "1.", "1e2", " 1", "+", "٣"],
        ),
        (
            "double",
            ["3", ".50", "5.", "-1.2e1"],
            [".", "1e", "1d", "inf", "Infinity", "1 ", "NAN"],
        ),
        (
            "timestamp_ntz",
            ["2021-03-14 02:30:00"],
            [
                "2021-03-14",
                "2021-03-14T02:30:00",
                "2021-3-14 02:30:00",
                "2021-03-14 24:00:00",
            ],
        ),
    ],
)
def test_accepts_only_strict_formats_and_null_tokens(spark, data_type, good, bad):
    null_tokens = [
        fmt.format(token) for token in csv_text.MISSING_TOKENS for fmt in ("{}", '"{}"')
    ]
    invalid_tokens = ["none", "Na", " NA", "NA "]
    assert get_valid_values(
        spark, good + bad + null_tokens + invalid_tokens, data_type
    ) == {*good, *null_tokens}


def test_accepts_only_valid_calendar_dates(spark):
    def is_valid_timestamp(text):
        try:
            return bool(datetime.fromisoformat(text))
        except ValueError:
            return False

    values = [
        f"2021-{month:02}-{day:02} 00:00:00" for month in range(14) for day in range(33)
    ]
    values += [f"{year:04}-02-29 23:59:59" for year in range(2500)]
    assert get_valid_values(spark, values, "timestamp_ntz") == set(
        filter(is_valid_timestamp, values)
    )


def test_finds_first_malformed_field(spark):
    rng = random.Random(1)
    types = ["string", "bigint", "string", "bigint", "bigint"]
    expected = {}
    for _ in range(300):
        line = ",".join(
            rng.choices(["1", "", "x", '"2"', '"3,4"', '""""'], k=rng.randint(2, 5))
        )
        malformed = [
            position
            for position, field in enumerate(split(line))
            if types[position] == "bigint" and not re.fullmatch(r"\d?", field)
        ]
        if malformed:
            expected[line] = malformed[0]
    assert (
        evaluate(spark, expected, csv_text.first_malformed_index("line", types))
        == expected
    )


def test_infers_narrowest_field_type(spark):
    expected = {"7": "bigint", str(-(2**63)): "bigint", "7 ": "string"}
    expected |= dict.fromkeys(["7.0", "NA", None, str(2**63), "1e3"], "double")
    field_kinds = evaluate(spark, expected, csv_text.classify_field("line"))
    assert {
        text: csv_text.FieldKind(n).data_type for text, n in field_kinds.items()
    } == expected
