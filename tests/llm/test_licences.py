"""Tests for licence detection across formatting variants. All copyright holders are fictional."""

import re
import textwrap
from collections import Counter

import pytest

from flagfall.llm import jobs, licences
from flagfall.llm.licence_texts import TEXTS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_docs,
    generate_text,
)
from tests.support import rows, sorted_rows


def scan_texts(spark, texts, catalogue=None):
    docs = make_docs(spark, enumerate(texts))
    findings = licences.scan_licences(
        docs, catalogue or licences.built_in_catalogue(spark)
    )
    assert_native_plan(findings)
    return [row[1:] for row in sorted_rows(findings, "doc_id", "licence", "notices")]


def format_as_comment(text, width):
    return textwrap.fill(text, width, subsequent_indent=" * ", break_long_words=False)


@pytest.mark.usefixtures("either_join")
def test_detection_ignores_formatting_spelling_and_copyright_lines(spark):
    mit = TEXTS["MIT"]
    bsd = TEXTS["BSD-3-Clause"]
    apache = TEXTS["Apache-2.0"]
    cases = [
        *TEXTS.items(),
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Jo Example\r\n{mit.upper()}",
        ),
        (
            "MIT",
            "© Example Ltd\n"
            + mit.replace("sublicense", "sub-licence").replace('"', "“"),
        ),
        *(("MIT", format_as_comment(mit, width)) for width in range(9, 60, 7)),
        (
            "BSD-3-Clause",
            "Copyright 2030 X\nAll rights reserved." + re.sub(r"\n\d\.", "\n*", bsd),
        ),
        (
            "BSD-3-Clause",
            bsd.replace("HOLDER OR", "\nOWNER OR").replace(" and ", " & "),
        ),
        (
            "Apache-2.0",
            "# Copyright [yyyy] [name]\n" + apache.replace("http:", "https:"),
        ),
    ]
    findings = scan_texts(spark, [text for _, text in cases])
    assert [licence for licence, _ in findings] == [licence for licence, _ in cases]


def test_modified_licences_and_incidental_mentions_are_not_reported(spark):
    mit = TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "for a fee"),
        mit + "The Software shall be used for good.",
        mit[:500],
        "This work is not licensed under the MIT License.",
        "We compared the MIT License with others.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert scan_texts(spark, texts) == [(None, [])] * len(texts)


def test_detects_notices_on_any_line(spark):
    texts = [
        "Released under the MIT licence",
        f"// SPDX-License-Identifier: MPL-2.0\n{generate_text(1, 60_000)}\nLicensed under CC BY-NC 4.0.",
        f"All rights reserved.\n{generate_text(2)}\nALL RIGHTS RESERVED",
    ]
    assert scan_texts(spark, texts) == [
        ("MIT", ["MIT"]),
        (None, ["CC-BY-NC-4.0", "MPL-2.0"]),
        (None, ["LicenseRef-All-Rights-Reserved"]),
    ]


def test_reads_catalogue_from_directory(spark, tmp_path):
    for name, text in {
        "Own-2.0.txt": generate_text(3),
        "Own-1.0": generate_text(3),
        "Blank": "--",
    }.items():
        (tmp_path / name).write_text(text)
    catalogue = licences.read_catalogue(spark, str(tmp_path))
    assert scan_texts(spark, [generate_text(3).title(), ""], catalogue) == [
        ("Own-1.0", []),
        (None, []),
    ]


def test_job_detects_all_notices_in_sample_documents(spark, medium_data):
    texts = rows(jobs.read_table(spark, medium_data, "documents"), "doc_id", "text")
    expected = sorted(
        (n,) for n, text in texts if re.search("(?m)^(.* under |All rights )", text)
    )
    findings = jobs.scan_licences(spark, medium_data).filter("notices != ''")
    assert sorted_rows(findings, "doc_id") == expected != []


def test_preserves_edge_case_rows(spark, odd_docs):
    findings = licences.scan_licences(
        odd_docs, licences.built_in_catalogue(spark)
    ).collect()
    expected = [
        (doc_id, bool(text and text.strip())) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter((row.doc_id, row.digest is not None) for row in findings) == Counter(
        expected
    )
    assert not any(row.licence or row.notices for row in findings)


def test_empty_input_returns_no_rows(spark):
    assert scan_texts(spark, []) == []
