"""A naive Bayes classifier that predicts domain probabilities from hashed word features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.quoting import array_literal
from flagfall.llm.batches import rebatch_by_text_size, hash_words
from flagfall.llm.frames import row_key
from flagfall.llm.shipping import broadcast_with_code

NUM_HASH_BUCKETS = 2**17

# Words violate the naive Bayes independence assumption, so raw posteriors saturate at 0 or 1.
# To temper them, a text's mean log-likelihood ratio is scaled by at most this many words.
INDEPENDENT_WORDS = 4

# Interpolation weight of the global word frequencies when smoothing each domain's frequencies.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Log priors per domain, and log-likelihood ratios (``evidence``) per domain and bucket."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    evidence: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and posteriors. Texts without words get the priors."""
        hashes, offsets = hash_words(texts)
        buckets = hashes[:, 0] % NUM_HASH_BUCKETS
        word_counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        logits = np.zeros((len(texts), len(self.domains)))
        for domain_id, log_ratios in enumerate(self.evidence):
            logits[:, domain_id] = np.bincount(
                text_indices, log_ratios[buckets], len(texts)
            )
        logits = (
            logits / np.maximum(word_counts / INDEPENDENT_WORDS, 1)[:, None]
            + self.log_priors
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return word_counts, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_domain_model(examples: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit the model by counting words in labelled examples (``text``, ``domain``) with Spark.

    Examples outside ``domains`` are ignored, and domains with no words are excluded from the model.
    At most ``NUM_HASH_BUCKETS`` counts per domain are collected to the driver.
    """
    domain_id = (
        F.array_position(
            array_literal(domains, "string"), F.col("domain").cast("string")
        )
        - 1
    )
    indexed_examples = examples.select("text", domain_id.alias("domain")).filter(
        "domain >= 0"
    )
    n_cells = len(domains) * NUM_HASH_BUCKETS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = hash_words(batch["text"])
            domain_ids = np.repeat(batch["domain"].to_numpy(), np.diff(offsets))
            counts += np.bincount(
                domain_ids * NUM_HASH_BUCKETS + hashes[:, 0] % NUM_HASH_BUCKETS,
                minlength=n_cells,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = indexed_examples.mapInArrow(count_words, "cell long, words long")
    totals = partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    counts = np.zeros((len(domains), NUM_HASH_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["words"].to_numpy()

    observed_ids = np.flatnonzero(counts.any(axis=1))
    counts = counts[observed_ids]
    domain_totals = counts.sum(axis=1)
    global_freqs = (counts.sum(axis=0) + 1) / (domain_totals.sum() + NUM_HASH_BUCKETS)
    log_ratios = np.log(
        (1 - _SMOOTHING) * counts / domain_totals[:, None] / global_freqs + _SMOOTHING
    )
    return DomainModel(
        tuple(domains[i] for i in observed_ids),
        np.log(domain_totals / domain_totals.sum()),
        log_ratios.astype(np.float32),
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each row's ``key``, word count (``tokens``) and ``posteriors`` in model order."""
    texts = docs.select(row_key(), "text")
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            word_counts, posteriors = broadcast_model.value.classify(batch["text"])
            posteriors = pa.array(list(posteriors), pa.list_(pa.float64()))
            yield pa.record_batch(
                {"key": batch["key"], "tokens": word_counts, "posteriors": posteriors}
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        classify, f"key {key_type}, tokens long, posteriors array<double>"
    )
