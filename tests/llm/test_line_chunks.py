"""Tests for content-defined line chunking and chunk deduplication."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flagfall.llm import jobs, line_chunks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_docs,
    generate_text,
)
from tests.support import get_query_plan, rows, sorted_rows


def generate_line(seed, num_words):
    return generate_text(seed, num_words, per_line=num_words)


def get_spans(spark, texts, min_lines=2):
    chunks = line_chunks.find_shared_chunks(
        make_docs(spark, enumerate(texts)), min_lines
    )
    spans = [[] for _ in texts]
    for doc_id, start, num_lines in sorted(rows(chunks, "key.doc_id", "span.*")):
        spans[doc_id].append(range(start, start + num_lines))
    return spans


def get_chunks(spark, text, min_lines):
    """Return the chunks of ``text``, using a corpus that contains two copies of it."""
    spans, _ = get_spans(spark, [text, text], min_lines)
    return [tuple(text.split("\n")[span.start : span.stop]) for span in spans]


def deduplicate_texts(spark, texts, **options):
    result = line_chunks.remove_repeated_chunks(
        make_docs(spark, enumerate(texts)), **options
    )
    assert_native_plan(result)
    return [text for _, text in sorted_rows(result, "record.doc_id", "text")]


def reference_deduplicate(texts, spans_per_text):
    """Yield each text with previously seen chunks removed, and the number of lines removed."""
    seen = set()
    for text, spans in zip(texts, spans_per_text, strict=True):
        lines, removed = text.split("\n"), set()
        for span in spans:
            chunk = tuple(lines[span.start : span.stop])
            if chunk in seen:
                removed.update(span)
            seen.add(chunk)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed), len(
            removed
        )


def assert_matches_reference_dedup(spark):
    rng = random.Random(3)
    lines = ["a", "A", "b", "b ", "c\r", "", " ", generate_line(0, 51)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    texts += texts[:10]
    expected = [
        text for text, _ in reference_deduplicate(texts, get_spans(spark, texts))
    ]
    assert deduplicate_texts(spark, texts) == expected != texts


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_text_and_are_shift_resistant(spark, min_lines):
    passage = generate_text(0, 4_000)
    texts = [passage, *(generate_text(n, 20 * n) + "\n" + passage for n in range(1, 6))]
    original, *shifted = (get_chunks(spark, text, min_lines) for text in texts)
    assert [line for chunk in original for line in chunk] == passage.split("\n")
    assert min(map(len, original)) >= min_lines
    assert len(original) == pytest.approx(200 / (2 * min_lines - 1), rel=0.25)
    assert all(set(original[2:]) <= set(chunks) for chunks in shifted)


@pytest.mark.usefixtures("either_join")
def test_matches_reference_implementation(spark):
    assert_matches_reference_dedup(spark)


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks, "rolling_hash", lambda *hashes: F.lit(0).cast("long")
    )
    assert_matches_reference_dedup(spark)


def test_removes_duplicate_passages_of_any_length_and_keeps_surrounding_lines(spark):
    texts, expected = [], []
    for length in (2, 3, 4, 5, 6, 50):
        passage = generate_text(length, 20 * length)
        for n in range(1, 5):
            prefix = generate_text((length, n), 20 * n)
            suffix = generate_text((length, -n)) + "\none common line"
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(texts[-1] if n == 1 else f"{prefix}\n{suffix}")
    assert deduplicate_texts(spark, texts) == expected


def test_removes_overlapping_quotes_of_duplicated_text(spark):
    lines = generate_text(0, 240).split("\n")
    source = "\n\n".join(lines)
    quotes = [
        "\n\n".join(lines[start:end])
        for start, end in [(0, 4), (3, 9), (5, 7), (10, 12)]
    ]
    texts = [source, source, *(f"quote {n}\n{quote}" for n, quote in enumerate(quotes))]
    assert deduplicate_texts(spark, texts) == [
        source,
        "",
        "quote 0",
        "quote 1",
        "quote 2",
        "quote 3",
    ]


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    short = f" {generate_line(0, 50)} "
    long = f"\t{generate_line(1, 51)}"
    texts = [
        f"{short}\nfirst\n{long}",
        f"{long}\nsecond\n{short}",
        long,
        short,
        f"{long} more",
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        f"second\n{short}",
        "",
        *texts[3:],
    ]
    assert deduplicate_texts(spark, texts, long_line_words=None) == texts


def test_long_line_in_removed_chunk_is_not_double_counted(spark):
    embedded = generate_line(0, 60)
    standalone = generate_line(1, 60_000)
    texts = [
        f"a\n{embedded}\nb\nfirst\n{standalone}",
        f"a\n{embedded}\nb\nsecond\n{standalone}",
        f"c\n{embedded}",
    ]
    result = line_chunks.remove_repeated_chunks(make_docs(spark, enumerate(texts)))
    num_removed = line_chunks.count_lines(F.col("removed"))
    assert sorted_rows(result, "record.doc_id", "text", "removed", num_removed) == [
        (0, texts[0], [], 0),
        (1, "second", [(0, 3), (4, 1)], 4),
        (2, "c", [(1, 1)], 1),
    ]


def test_job_removes_duplicate_line_pairs_and_long_lines_from_sample_documents(
    spark, medium_data
):
    def get_minimal_spans(text):
        word_counts = [len(line.encode().split()) for line in text.split("\n")]
        non_blank = [i for i, count in enumerate(word_counts) if count]
        long_line_spans = [range(i, i + 1) for i in non_blank if word_counts[i] > 50]
        return long_line_spans + [
            range(first, last + 1) for first, last in pairwise(non_blank)
        ]

    def has_duplicate_line_pairs(text):
        return len(set(pairwise(text.split("\n")))) < text.count("\n")

    docs = jobs.read_table(spark, medium_data, "documents")
    texts = [text for _, text in sorted(rows(docs, "doc_id", "text"))]
    results = sorted(jobs.dedupe_line_chunks(spark, medium_data).collect())
    expected = reference_deduplicate(texts, map(get_minimal_spans, texts))
    for text, result, (expected_text, num_removed) in zip(
        texts, results, expected, strict=True
    ):
        # Line pairs overlap but chunks do not, so a repeating pattern keeps more than its first pair.
        if has_duplicate_line_pairs(text):
            assert result.n_removed_lines <= num_removed
        else:
            assert (result.text, result.n_removed_lines) == (expected_text, num_removed)


def test_plan_scans_documents_once(spark, small_data):
    result = line_chunks.remove_repeated_chunks(
        jobs.read_table(spark, small_data, "documents")
    )
    result.collect()
    final_plan = get_query_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("Scan parquet") == 1


def test_preserves_edge_case_rows(odd_docs):
    result = line_chunks.remove_repeated_chunks(odd_docs)
    expected = [
        (doc_id, "" if doc_id == 8 else text) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(rows(result, "record.doc_id", "text")) == Counter(expected)
    assert Counter(rows(result, "record.*")) == Counter(rows(odd_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert line_chunks.remove_repeated_chunks(no_docs).isEmpty()
