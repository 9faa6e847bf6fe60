"""Tests for domain posteriors and fitting sampling rates to per-domain token targets."""

from collections import Counter

import numpy as np
import pytest

from flagfall.llm import mixing
from flagfall.llm.frames import replicate_rows
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_docs, generate_text
from tests.support import rows

WEIGHTS = {"en": 2, "de": 1, "fr": 1}


@pytest.fixture(scope="module")
def examples(spark):
    labelled = [
        (generate_text(-n, lang=lang), lang)
        for lang in (*WEIGHTS, "es")
        for n in range(1, 30)
    ]
    return create_local_dataframe(
        spark, [*labelled, (None, "en"), ("a", None)], "text string, domain string"
    )


def fit_token_totals(spark, posteriors, weights, **options):
    tokens = np.random.default_rng(1).integers(1, 1_000, len(posteriors))
    docs = zip(tokens.tolist(), posteriors.tolist(), strict=True)
    docs = create_local_dataframe(spark, docs, "tokens long, posteriors array<double>")
    fitted_rows = rows(mixing.fit_rates(docs, weights, **options))
    tokens, posteriors, rates = map(np.array, zip(*fitted_rows, strict=True))
    return (tokens * rates) @ posteriors, rates, posteriors


def test_expected_token_totals_meet_targets_with_overlapping_domains(spark):
    posteriors = np.random.default_rng(0).dirichlet([2, 0.7, 0.4], 500)
    totals, rates, _ = fit_token_totals(
        spark, posteriors, [0.4, 0.3, 0.3], budget=150_000, max_rate=2
    )
    assert totals == pytest.approx([60_000, 45_000, 45_000], rel=1e-3)
    assert (rates.min(), rates.max()) == (0, 2)


def test_domain_with_infeasible_target_is_sampled_at_max_rate(spark):
    posteriors = np.eye(2)[[0] * 95 + [1] * 5]
    totals, rates, posteriors = fit_token_totals(
        spark, posteriors, [1, 1], budget=40_000, max_rate=2
    )
    assert totals[0] == pytest.approx(20_000, rel=1e-3)
    assert set(rates[posteriors[:, 1] == 1]) == {2}


def test_default_budget_is_feasible_for_smallest_domain(spark):
    totals, rates, _ = fit_token_totals(
        spark, np.eye(2)[[0] * 95 + [1] * 5], [1, 1], max_rate=1
    )
    assert totals[0] == pytest.approx(totals[1], rel=1e-3)
    assert rates.max() == pytest.approx(mixing.HEADROOM, rel=1e-3)


@pytest.mark.usefixtures("either_join")
def test_unseen_texts_are_classified_and_sampled_to_match_weights(spark, examples):
    langs = ["en"] * 150 + ["de"] * 600 + ["fr"] * 150
    documents = [(n, generate_text(n, 40, lang), lang) for n, lang in enumerate(langs)]
    docs = make_docs(
        spark,
        [
            *documents,
            (-1, f"{generate_text(1, 40)} {generate_text(1, 40, 'de')}", None),
        ],
    )
    plan = mixing.plan_mixture(docs, examples, {**WEIGHTS, "no examples": 9})

    posteriors = dict(rows(plan, "doc_id", "posteriors"))
    assert all(posteriors[n][lang] > 0.95 for n, lang in enumerate(langs))
    assert 0.2 < posteriors[-1]["en"] < 0.8 and 0.2 < posteriors[-1]["de"] < 0.8
    sampled_counts = Counter(
        lang for (lang,) in rows(replicate_rows(docs, plan), "lang")
    )
    assert [sampled_counts[lang] for lang in WEIGHTS] == pytest.approx(
        [450, 225, 225], rel=0.12
    )


def test_assigns_sampling_rate_to_all_edge_case_rows(odd_docs, examples):
    plan = rows(
        mixing.plan_mixture(odd_docs, examples, WEIGHTS), "doc_id", "tokens", "rate"
    )
    assert Counter(row[0] for row in plan) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= rate <= (4 if tokens else 0) for _, tokens, rate in plan)
    by_id = {doc_id: values for doc_id, *values in plan}
    assert by_id[0] == by_id[8] and by_id[6][0] == 60_000


def test_skips_reweighting_without_training_examples(odd_docs, examples):
    plan = mixing.plan_mixture(odd_docs, examples.limit(0), WEIGHTS)
    assert all(
        copies == (tokens > 0) for tokens, copies in rows(plan, "tokens", "copies")
    )


def test_empty_input_returns_no_rows(no_docs, examples):
    assert mixing.plan_mixture(no_docs, examples, WEIGHTS).isEmpty()
