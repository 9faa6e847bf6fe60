"""Reweight a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, is expected to contribute
``r * t * p[d]`` tokens to domain ``d``. Scaling each document by its most likely domain would miss
the targets, so one rate per document is fitted by least squares on the expected totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.quoting import array_literal
from flagfall.llm.domains import fit_domain_model, predict_domain_posteriors
from flagfall.llm.frames import materialize, deterministic_uniform
from flagfall.workspace import checkpoint

# The fit has converged when a step's token-weighted mean rate change falls below this.
TOLERANCE = 1e-5
MAX_STEPS = 1_000

# The default budget uses at most this fraction of any domain's tokens at the maximum rate.
HEADROOM = 0.9

_RIDGE = 0.01
_STEPS_PER_CHECKPOINT = 6


def plan_mixture(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``tokens``, domain ``posteriors``, ``rate`` and ``copies`` per row.

    The classifier is trained on ``examples`` (``text``, ``domain``), and tokens are words. Each
    domain's target is its share, by ``weights``, of ``budget`` tokens. The budget defaults to the
    corpus size, or less if a domain has too few tokens. ``copies`` is the stochastically rounded
    rate, and ``frames.replicate_rows`` applies it.

    A domain without examples gets no target, and its weight is redistributed. If no target remains,
    nothing is reweighted. Texts without words, including nulls, get rate 0, and long texts are
    counted in full. Identical texts get equal rates, duplicate rows are each counted and returned,
    and empty input gives empty output.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    model = fit_domain_model(examples, list(weights))
    scored_docs, _ = materialize(predict_domain_posteriors(docs, model))
    rates = fit_rates(
        scored_docs, [weights[domain] for domain in model.domains], budget, max_rate
    )
    return rates.select(
        "key.doc_id",
        "key",
        "tokens",
        F.map_from_arrays(array_literal(model.domains, "string"), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + deterministic_uniform("key", F.lit(seed))).alias(
            "copies"
        ),
    )


def fit_rates(
    scored_docs: DataFrame,
    weights: Sequence[float],
    budget: float | None = None,
    max_rate: float = 4.0,
) -> DataFrame:
    """Add a sampling ``rate`` from 0 to ``max_rate`` to rows with ``tokens`` and ``posteriors``.

    Uses accelerated projected gradient descent: tasks update and clip the rates of their own rows,
    and only one total per domain is collected. Residuals are preconditioned by the inverse domain
    overlap matrix, which makes a step size of 1 safe and speeds up convergence. Infeasible targets
    are matched as closely as the bounds allow.
    """
    has_tokens = F.col("tokens") > 0

    def clip_rate(rate: Column) -> Column:
        clipped = F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(max_rate)))
        return F.when(has_tokens, clipped).otherwise(0.0)

    posteriors = [F.col("posteriors")[domain] for domain in range(len(weights))]
    if not any(weights) or scored_docs.filter(has_tokens).isEmpty():
        return scored_docs.withColumn("rate", clip_rate(F.lit(1.0)))

    overlap = _compute_domain_overlap(scored_docs, posteriors)
    domain_tokens = overlap.sum(axis=1)
    targets = _compute_token_targets(
        np.array(weights) / sum(weights), domain_tokens, budget, max_rate
    )
    preconditioner = np.linalg.pinv(overlap + _RIDGE * np.diag(domain_tokens))

    initial_rate = min(targets.sum() / domain_tokens.sum(), max_rate)
    state = scored_docs.withColumns(
        dict.fromkeys(["rate", "before"], clip_rate(F.lit(float(initial_rate))))
    )
    residual = prev_residual = initial_rate * domain_tokens - targets
    steps_since_restart = 0
    for step in range(1, MAX_STEPS + 1):
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        # Totals are linear in the rates, so the look-ahead residual needs no extra data pass.
        gradient = preconditioner @ (residual + momentum * (residual - prev_residual))
        lookahead = F.col("rate") + momentum * (F.col("rate") - F.col("before"))
        rate_gradient = sum(
            p * float(grad) for p, grad in zip(posteriors, gradient, strict=True)
        )
        state = state.withColumns(
            {
                "ahead": lookahead,
                "before": F.col("rate"),
                "rate": clip_rate(lookahead - rate_gradient),
            }
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)

        metrics = [
            F.abs(F.col("rate") - F.col("ahead")),
            *(F.col("rate") * p for p in posteriors),
        ]
        total_change, *totals = state.agg(
            *(F.sum(F.col("tokens") * m) for m in metrics)
        ).first()
        if total_change <= TOLERANCE * targets.sum():
            return state.select(*scored_docs.columns, "rate")
        residual, prev_residual = np.array(totals) - targets, residual
        # Adaptive restart: reset momentum if the loss rises or is already falling quickly.
        loss = residual @ preconditioner @ residual
        prev_loss = prev_residual @ preconditioner @ prev_residual
        steps_since_restart = (
            steps_since_restart + 1 if prev_loss / 10 < loss <= prev_loss else 0
        )
    raise RuntimeError(f"the rates have not converged after {MAX_STEPS} steps")


def _compute_domain_overlap(
    scored_docs: DataFrame, posteriors: Sequence[Column]
) -> np.ndarray:
    """Sum the token counts for each pair of domains, weighted by both posteriors."""
    by_domain = scored_docs.select(
        "*", F.posexplode("posteriors").alias("domain", "share")
    )
    sums = (F.sum(F.col("tokens") * F.col("share") * p) for p in posteriors)
    return np.array(sorted(by_domain.groupBy("domain").agg(*sums).collect()))[:, 1:]


def _compute_token_targets(
    weights: np.ndarray,
    domain_tokens: np.ndarray,
    budget: float | None,
    max_rate: float,
) -> np.ndarray:
    if budget is None:
        has_weight = weights > 0
        budget = min(
            domain_tokens.sum(),
            HEADROOM
            * max_rate
            * (domain_tokens[has_weight] / weights[has_weight]).min(),
        )
    return budget * weights
