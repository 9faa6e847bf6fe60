"""Tests for text quality signals and risk-controlled cutoffs. Low-quality texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from flagfall.llm import quality
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_docs,
    make_labels,
    generate_text,
)
from tests.support import rows, sorted_rows

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SCORE_RULE = quality.Rule("score", "value", top=1, risk=0.1)


def reference_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + n for i, t in enumerate(trigrams) if counts[t] > 1 for n in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def calibrated(spark, holdout, rules=(SCORE_RULE,)):
    """Return cutoffs by stratum, calibrated on ``(stratum, value, quality)`` holdout rows."""
    indexed_rows = [(n, {"text_hash": n}, *row, False) for n, row in enumerate(holdout)]
    columns = "key struct<text_hash long>, stratum string, value double, quality int"
    df = create_local_dataframe(
        spark, indexed_rows, f"doc_id long, {columns}, base_failed boolean"
    )
    cutoffs = quality.calibrate_cutoffs(df.drop("quality"), df, rules)
    return {row.stratum: row for row in cutoffs.collect()}


def test_signals_match_reference(spark):
    rng = random.Random(1)
    parts = ["a", "b", "A", "#", "é😀", " ", " ", " ", "\n", "\t", "\r\n", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        *(text or "" for _, text, _ in EDGE_CASE_DOCUMENTS),
    ]
    unique_words = [str(n) for n in range(100)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[:75] + unique_words[:n]) for n in (25, 26)]
    signals_df = quality.measure(
        make_docs(spark, enumerate(texts)).repartition(2), "lang"
    )
    assert_native_plan(signals_df)
    expected = [(n, *reference_signals(text)) for n, text in enumerate(texts)]
    assert sorted_rows(signals_df, "doc_id", *SIGNALS) == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0, 0.1),
        (0, 90, 0.05),
        (3, 200, 0.03),
        (7, 7, 0.5),
        (1_440, 3_000, 0.5),
    ]
    df = create_local_dataframe(
        spark, [*cases, (10**8, 10**9, 0.1)], "k long, n long, p double"
    )
    *cdf_rows, large_n_row = rows(df, quality.binomial_cdf(*map(F.col, "knp")))
    for (k, n, p), (cdf,) in zip(cases, cdf_rows, strict=True):
        p = Fraction(str(p))
        exact = sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        assert cdf == pytest.approx(float(exact), rel=1e-9)
    assert large_n_row[0] == pytest.approx(0.5, abs=1e-4)


def test_risk_bound_holds_per_stratum_with_overlapping_classes(spark):
    rng = random.Random(2)
    holdout = [
        (str(stratum), rng.random(), int(n < 300))
        for stratum in range(20)
        for n in range(6_000)
    ]
    cutoffs = calibrated(spark, holdout)
    # High-quality rows have uniform values, so the true false-rejection rate is 1 - cutoff.
    assert len(cutoffs) == 20
    assert all(0 < 1 - row.cutoff <= SCORE_RULE.risk for row in cutoffs.values())


def test_calibration_corrects_for_multiple_testing(spark):
    def make_stratum(name):
        return [(name, 0.1, 1)] * 30 + [(name, 0.9, 0)] * 5

    assert calibrated(spark, make_stratum(None))[None].cutoff == pytest.approx(0.5)
    assert calibrated(spark, make_stratum("a") + make_stratum("b")) == {}
    duplicate_rule = quality.Rule("twin", "value", top=1, risk=0.1)
    assert calibrated(spark, make_stratum("a"), [SCORE_RULE, duplicate_rule]) == {}


@pytest.mark.usefixtures("either_join")
def test_rejects_low_quality_docs_only_in_strata_with_calibrated_cutoff(spark):
    def make_low_quality_text(seed, lang):
        return generate_text(seed, lang=lang).replace(" ", " | ")

    documents = [(n, generate_text(n)) for n in range(300)] + [
        (300 + n, make_low_quality_text(n, "en")) for n in range(20)
    ]
    documents += [(400 + n, generate_text(0, lang="de"), "de") for n in range(300)]
    documents += [(800, make_low_quality_text(1, "de"), "de")]
    labels = [(n, int("|" not in text), 0) for n, text, *_ in documents if n % 10 != 9]
    docs = make_docs(spark, documents)
    quality_df = quality.evaluate_quality(docs, make_labels(spark, labels))
    assert_native_plan(quality_df)
    rejected = sorted_rows(quality_df.filter("NOT kept"), "doc_id", "broken_rules")
    assert rejected == [(n, ["symbols"]) for n in range(300, 320)]
    assert quality.drop_rejected(docs, quality_df).count() == len(documents) - 20


def test_evaluates_all_edge_case_rows(spark, odd_docs):
    labels = make_labels(
        spark, [(0, 1, 0), (0, 0, 0), (1, 1, 0), (7, None, 0), (None, 1, 1)]
    )
    quality_df = quality.evaluate_quality(odd_docs, labels)
    expected = [
        (doc_id, not reference_signals(text or "")[-1])
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(rows(quality_df, "doc_id", "kept")) == Counter(expected)
    accepted_df = quality.drop_rejected(odd_docs, quality_df)
    assert (
        accepted_df.columns == odd_docs.columns
        and accepted_df.exceptAll(odd_docs).isEmpty()
    )
    assert accepted_df.count() == sum(is_accepted for _, is_accepted in expected)


def test_empty_input_returns_no_rows(spark, no_docs):
    assert quality.evaluate_quality(no_docs, make_labels(spark, [])).isEmpty()
