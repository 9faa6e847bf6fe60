"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The rules and their candidate cutoffs are fixed in advance, so every labelled document is a holdout.
A cutoff is *certified* in a stratum if an exact binomial test on the stratum's good documents
rejects the hypothesis that its false rejection rate exceeds the rule's ``risk``. The significance
level is split across strata and rules (weighted Bonferroni). A rule's cutoffs are nested, so
testing them from loose to strict needs no further correction. See Angelopoulos et al., "Learn then
Test" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.frames import skew_safe_join, row_key, materialize, replicate_rows
from flagfall.llm.text_signals import text_signals
from flagfall.operators.ranking import top_n_per_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

CANDIDATE_CUTOFFS = 200

# A stricter certified cutoff must reject over this many bad documents per extra false rejection.
FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure``, a SQL expression over ``text_signals``, exceeds a cutoff.

    Candidate cutoffs are evenly spaced from 0 to ``top``. ``risk`` is the maximum fraction of a
    stratum's good documents that the rule may reject.
    """

    name: str
    measure: str
    top: float
    risk: float

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and self.top > 0):
            raise ValueError(
                f"rule {self.name} needs a risk between 0 and 1 and a positive top"
            )

    def grade(self) -> Column:
        """Return the number of candidate cutoffs that the measure exceeds."""
        n_exceeded = F.ceil(F.expr(self.measure) * (CANDIDATE_CUTOFFS / self.top))
        return F.least(F.greatest(n_exceeded, F.lit(0)), F.lit(CANDIDATE_CUTOFFS + 1))


# The total risk budget is 5%. Most goes to leftover markup, which no base rule checks for.
RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", top=1, risk=0.03),
    Rule("capitals", "try_divide(n_capitals, word_chars)", top=1, risk=0.005),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", top=1, risk=0.005),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", top=1, risk=0.005),
    Rule("long_words", "try_divide(word_chars, n_words)", top=40, risk=0.005),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``measure``'s columns, ``broken_rules`` and a ``kept`` flag for each row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). With the given confidence, the
    combined false rejection rate is at most the sum of the rules' risks in all strata
    simultaneously, measured over the good documents that pass the base rules.

    Null and empty texts fail the base rules, and long texts are not truncated. Null is treated as
    a separate stratum. A stratum with too few labels has no certified cutoffs, so only the base
    rules apply to it; null labels and ids are ignored in calibration. A measure equal to its cutoff
    passes. Duplicate rows are preserved, and empty input produces empty output.
    """
    signals, _ = materialize(measure(docs, stratum_col))
    cutoffs = calibrate_cutoffs(signals, labels, rules, confidence)
    max_grade_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", "max_grade"))
    )
    limits = cutoffs.groupBy("stratum").agg(max_grade_by_rule.alias("limits"))

    failed = [
        F.when(r.grade() > F.try_element_at("limits", F.lit(r.name)), r.name)
        for r in rules
    ]
    return (
        skew_safe_join(signals, limits, ["stratum"], "left", nulls_match=True)
        .select(
            *signals.columns, F.array_compact(F.array(*failed)).alias("broken_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def drop_rejected(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows that passed ``evaluate_quality``, unchanged.

    Rows with the same id and text are kept or dropped together.
    """
    return replicate_rows(
        docs, results.select("key", F.col("kept").cast("int").alias("copies"))
    )


def measure(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Return ``doc_id``, ``key``, ``stratum``, the ``text_signals`` and ``base_failed`` per row."""
    signals = text_signals(F.col("text")).alias("signals")
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select("doc_id", row_key(), F.col(stratum_col).alias("stratum"), signals)
        .select("doc_id", "key", "stratum", "signals.*")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the highest-gain certified cutoff per ``stratum`` and ``rule``, with test statistics.

    A rule is omitted for a stratum if none of its certified cutoffs has a positive gain.
    """
    histogram, _ = materialize(_holdout_histogram(signals, labels, rules))
    n_strata = max(1, histogram.select("stratum").distinct().count())
    alpha_per_risk = (1 - confidence) / n_strata / sum(rule.risk for rule in rules)

    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(F.desc("grade"))
    # All cutoffs between two observed grades have the same test statistics, so use the midpoint.
    midpoint = (F.col("grade") + F.lead("grade", 1, 0).over(cumulative_window)) / 2
    candidates = histogram.withColumns(
        {
            "trials": F.sum("good").over(rule_window),
            "good_rejected": F.sum("good").over(cumulative_window),
            "bad_rejected": F.sum("bad").over(cumulative_window),
            "max_grade": F.floor(midpoint),
        }
    )

    gain = F.col("bad_rejected") - FALSE_REJECTION_COST * F.col("good_rejected")
    p_value = binomial_cdf(F.col("good_rejected"), F.col("trials"), F.col("risk"))
    certified = (
        candidates.filter((F.col("grade") > 0) & (gain > 0))
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= F.col("risk") * alpha_per_risk)
    )
    return top_n_per_key(
        certified, ["stratum", "rule"], [gain.desc(), F.desc("grade")]
    ).select(
        "stratum",
        "rule",
        (F.col("max_grade") * F.col("top") / CANDIDATE_CUTOFFS).alias("cutoff"),
        "max_grade",
        "trials",
        "good_rejected",
        "bad_rejected",
        "p_value",
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact binomial probability P(X <= ``successes``).

    Each term is computed from the previous one. Terms more than 12 standard deviations plus 40 from
    the mean are skipped because their sum is below double precision, so the cost grows with the
    square root of ``trials``.
    """
    mean = trials * probability
    half_width = 12 * F.sqrt(mean * (1 - probability)) + 40
    lower = F.greatest(F.floor(mean - half_width), F.lit(0))
    upper = F.least(F.ceil(mean + half_width), trials)

    def make_state(term: Column, tail: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), tail.alias("tail"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"]
        return make_state(
            term * (trials - k) / (k + 1) * probability / (1 - probability),
            acc["tail"] + F.when(k <= successes, term).otherwise(0.0),
            acc["total"] + term,
        )

    initial = make_state(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        F.sequence(lower, upper), initial, add_term, lambda s: s["tail"] / s["total"]
    )


def _holdout_histogram(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count good and bad texts per stratum, rule and grade.

    Duplicate texts are counted once because they are not independent samples.
    """
    grades = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(float(rule.top)).alias("top"),
            F.lit(rule.risk).alias("risk"),
            rule.grade().alias("grade"),
        )
        for rule in rules
    ]
    holdout = (
        signals.filter(~F.col("base_failed"))
        .join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct(),
            "doc_id",
        )
        .withColumn("text_hash", F.col("key.text_hash"))
        .drop("doc_id", "key")
        .distinct()
    )
    return (
        holdout.select("stratum", "quality", F.inline(F.array(*grades)))
        .groupBy("stratum", "rule", "top", "risk", "grade")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
