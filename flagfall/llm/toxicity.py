"""Score texts for toxicity with a CNN classifier and flag them using per-language thresholds."""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import rebatch_by_text_size
from flagfall.llm.frames import skew_safe_join, materialize, deterministic_uniform
from flagfall.llm.shipping import broadcast_with_code
from flagfall.llm.text_cnn import TextCnn
from flagfall.operators.ranking import top_n_per_key

DEFAULT_THRESHOLD = 0.3

# Fraction of labels held out from training, so even a small table can calibrate thresholds.
CALIBRATION_SHARE = 0.1
MIN_CALIBRATION_TEXTS = 20

_THRESHOLD_STEPS = 100


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 5_000,
    max_training_bytes: int = 48 * 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``flagged``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). The model is trained on a sample of untruncated
    labeled texts within both limits, excluding any text over an eighth of ``max_training_bytes``.
    A score depends only on the text. Thresholds are calibrated on all labeled rows outside the
    sample, and scores at or above the threshold are flagged.

    Null and empty texts are scored as having no words, and long texts are not truncated. Labels with
    a null value or id are ignored, and an id with conflicting labels counts as toxic. If either
    class is missing, all texts get about the same score. A null language forms its own group.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels, _ = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    train_labels = _sample_training_labels(labels, max_texts_per_class)
    examples = _fetch_texts(
        docs, train_labels, 2 * max_texts_per_class, max_training_bytes
    )
    scores, _ = materialize(score_texts(docs, _fit(examples, labels)))

    holdout_labels = labels.join(train_labels, "doc_id", "left_anti")
    thresholds = calibrate_thresholds(scores.join(holdout_labels, "doc_id"))
    return (
        skew_safe_join(scores, thresholds, ["lang"], "left", nulls_match=True)
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the model's ``score`` for each document.

    The size of the broadcast model is bounded by its training sample.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            scores = pa.array(broadcast_model.value.score(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    schema = docs.select(
        "doc_id", "lang", F.lit(None).cast("double").alias("score")
    ).schema
    return docs.select("doc_id", "lang", "text").mapInArrow(score_partition, schema)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, given ``score`` and ``toxic``.

    Ties go to the threshold nearest the default. Languages with too few toxic or too few clean rows
    are omitted. Only a per-language histogram is shuffled.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    cutoff = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))).alias("cut")
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    true_positives, predicted_positives = (
        F.sum(is_flagged * F.col(name)) for name in ("toxic", "texts")
    )
    candidates = (
        histogram.select("*", cutoff)
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(
                2 * true_positives, predicted_positives + F.sum("toxic")
            ).alias("f1"),
            F.least(F.sum("toxic"), F.sum("texts") - F.sum("toxic")).alias(
                "rarer_kind"
            ),
        )
        .filter(F.col("rarer_kind") >= MIN_CALIBRATION_TEXTS)
    )
    order_by = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    return top_n_per_key(candidates, ["lang"], order_by).select("lang", "threshold")


def _sample_training_labels(labels: DataFrame, max_texts_per_class: int) -> DataFrame:
    """Return a deterministic per-class sample of training labels, with a broadcast hint."""
    eligible = labels.withColumn("lot", deterministic_uniform("doc_id")).filter(
        F.col("lot") >= CALIBRATION_SHARE
    )
    clean, toxic = (
        eligible.filter(F.col("toxic") == label)
        .orderBy("lot")
        .limit(max_texts_per_class)
        for label in (0, 1)
    )
    return F.broadcast(materialize(clean.union(toxic).drop("lot"))[0])


def _fetch_texts(
    docs: DataFrame, train_labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return the sample's distinct texts and labels, selected in hash order up to both limits."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts, _ = materialize(
        texts.join(train_labels, "doc_id")
        .filter(F.octet_length("text") <= max_bytes // 8)
        .groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.round(F.avg("toxic")).cast("long").alias("toxic"))
    )
    sizes = (
        texts.select("hash", F.octet_length("text").alias("size"))
        .sort("hash")
        .take(max_texts)
    )
    num_selected = bisect_right(list(accumulate(row.size for row in sizes)), max_bytes)
    is_selected = F.col("hash") <= (
        sizes[num_selected - 1].hash if num_selected else None
    )
    return texts.filter(is_selected)


def _fit(examples: DataFrame, labels: DataFrame) -> TextCnn:
    """Train the model in a single task and collect only its parameters to the driver.

    The sample limits keep the data small enough for one task. Sampling may change the class
    balance, so the bias is then corrected to the log odds across all labels.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches).sort_by("hash")
        model = TextCnn.fit(sample["text"], sample["toxic"].to_numpy())
        yield pa.record_batch({"parameters": [pickle.dumps(vars(model))]})

    def compute_log_odds(df: DataFrame) -> float:
        toxic_count, row_count = df.agg(F.sum("toxic"), F.count("*")).first()
        return log((toxic_count + 0.5) / (row_count - toxic_count + 0.5))

    if examples.isEmpty():
        return TextCnn.fit(pa.array([], pa.string()), np.array([], int))
    (model_row,) = (
        examples.coalesce(1).mapInArrow(fit_partition, "parameters binary").collect()
    )
    model = TextCnn(**pickle.loads(model_row.parameters))
    model.bias = model.bias + compute_log_odds(labels) - compute_log_odds(examples)
    return model
