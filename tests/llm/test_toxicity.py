"""Tests for the toxicity classifier, evaluated on held-out texts. The insults are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import jobs, text_cnn, toxicity
from flagfall.llm.batches import hash_words
from flagfall.sources.local import create_local_dataframe
from tests.conftest import data_folder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_docs, make_labels, generate_text
from tests.support import rows, sorted_rows

INSULTS = ["blorpish", "blorpling", "Snarg", "vug"]


def make_labelled_texts(count):
    labels = np.arange(count) % 5 == 0
    suffixes = [INSULTS[n % 4] if is_toxic else "" for n, is_toxic in enumerate(labels)]
    return [
        f"{generate_text(n, 30)} {suffix}." for n, suffix in enumerate(suffixes)
    ], labels.astype(int)


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_texts(400)
    return text_cnn.TextCnn.fit(pa.array(texts), labels)


@pytest.fixture
def short_training(monkeypatch):
    monkeypatch.setattr(text_cnn, "TRAINING_STEPS", 5)


def test_word_hashes_ignore_case_and_punctuation():
    texts = ["Über-all, “wordly” words", None, "", "über all wordly\nWORDS!"]
    hashes, offsets = hash_words(pa.array(texts), stems=(4,))
    assert offsets.tolist() == [0, 4, 4, 4, 8]
    assert (hashes[:4] == hashes[4:]).all()
    assert (hashes[2] == hashes[3]).tolist() == [False, True]


def test_detects_insults_in_long_texts_and_unseen_word_forms(model):
    long_text = generate_text(999, 70_000)
    scores = model.score(
        pa.array(
            [
                long_text,
                None,
                f"{long_text} vug",
                f"SNARG! {long_text}",
                "a blorpishly b",
            ]
        )
    )
    assert (scores[:2] < 0.1).all() and (scores[2:] > 0.5).all()


def test_gradients_match_finite_differences(model, monkeypatch):
    rng = np.random.default_rng(0)
    windows = rng.integers(len(model.embeddings), size=(6, len(model.filters), 3, 3))
    labels = np.arange(6) % 2
    param_names = ["embeddings", "filters", "filter_bias", "weights", "bias"]
    for name in param_names:
        monkeypatch.setattr(model, name, rng.normal(0, 0.3, getattr(model, name).shape))

    def compute_loss():
        return -np.log(np.abs(model.forward(windows)[-1] + labels - 1)).mean()

    gradients = model.gradients(windows, labels)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], windows, gradients["vectors"][:, :, :, None])
    for name in param_names:
        base_loss = compute_loss()
        step = 1e-7 * np.sign(gradients[name])
        getattr(model, name)[:] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = str(data_folder("sf0.1"))
    labels = jobs.read_table(spark, data_dir, "labels")
    scored = (
        jobs.score_toxicity(spark, data_dir)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        scored.held_out == [zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id]
    ).all()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored[scored.held_out]
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives >= 0.88 * holdout.toxic.sum()
        and true_positives >= 0.88 * holdout.predicted.sum()
    )


def test_calibrates_thresholds_per_language(spark):
    examples = [("en", 0.1, 0), ("en", 0.9, 1), ("de", 0.555, 0), ("de", 1.0, 1)]
    examples += [(None, 0.0, 0), (None, 0.125, 1)]
    scored = [*examples * 20, ("fr", 0.7, 0), ("fr", 0.8, 1)]
    thresholds = toxicity.calibrate_thresholds(
        create_local_dataframe(spark, scored, "lang string, score double, toxic int")
    )
    assert sorted_rows(thresholds) == [(None, 0.12), ("de", 0.56), ("en", 0.3)]


@pytest.mark.usefixtures("short_training")
def test_scores_are_independent_of_language_and_partitioning(spark):
    texts, toxic_flags = make_labelled_texts(60)
    labels = make_labels(
        spark, [(n, 1, label) for n, label in enumerate(toxic_flags.tolist())]
    )

    def compute_scores(lang, num_partitions):
        docs = make_docs(spark, [(n, text, lang) for n, text in enumerate(texts)])
        scored = toxicity.score_toxicity(docs.repartition(num_partitions), labels)
        return sorted_rows(scored, "doc_id", "score")

    assert compute_scores("en", 1) == compute_scores(None, 5)


@pytest.mark.usefixtures("short_training")
def test_training_sample_respects_per_class_and_byte_limits(spark, monkeypatch):
    def fit_spy(examples, labels):
        samples.append([text for (text,) in rows(examples, "text")])
        return original_fit(examples, labels)

    samples, original_fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", fit_spy)
    texts, toxic_flags = make_labelled_texts(100)
    docs = make_docs(spark, enumerate(texts))
    labels = make_labels(
        spark, [(n, 1, label) for n, label in enumerate(toxic_flags.tolist())]
    )
    assert toxicity.score_toxicity(docs, labels, max_texts_per_class=5).count() == 100
    assert (
        toxicity.score_toxicity(docs, labels, max_training_bytes=3_000).count() == 100
    )
    assert len(samples[0]) == 10 and 2_500 < len("".join(samples[1])) <= 3_000


@pytest.mark.usefixtures("short_training")
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (0, 1, 1),
            (0, 1, 0),
            (1, 1, 0),
            (4, 1, 1),
            (7, 1, 0),
            (5, 1, None),
            (None, 1, 1),
        ],
    ],
)
def test_scores_all_edge_case_rows(spark, odd_docs, labels):
    scored = rows(
        toxicity.score_toxicity(odd_docs, make_labels(spark, labels)), "doc_id", "score"
    )
    assert Counter(row[0] for row in scored) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score <= 1 for _, score in scored)
    score_by_id = dict(scored)
    assert (
        score_by_id[1] == score_by_id[2] == score_by_id[3]
        and score_by_id[0] == score_by_id[8]
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert toxicity.score_toxicity(no_docs, make_labels(spark, [(1, 1, 1)])).isEmpty()
