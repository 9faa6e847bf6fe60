"""Deduplicate runs of lines across the corpus using content-defined chunking.

Each gap between two non-blank lines gets a rolling hash of the lines on either side.
These hashes determine chunk boundaries in two position-independent ways:

- A text is split at each gap whose hash is a local minimum.
- A chunk also ends where the next hash is unique or occurs in a different set of documents.
  Minima alone would leave the edges of a shared passage, and so all of a short one, in chunks with
  unrelated lines. See Lu et al., "Frequency Based Chunking for Data De-Duplication" (2010).

A shared passage therefore yields the same chunks in every text, and these are compared as bytes.
An unwrapped paragraph is one long line. It is treated as multiple lines, so it can form a chunk by
itself; short lines such as headings are never removed on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.frames import (
    skew_safe_join,
    to_keyed_records,
    evaluate_once,
    index_array,
    row_key,
    materialize,
)
from flagfall.operators.ranking import top_n_per_key
from flagfall.workspace import checkpoint

LONG_LINE_WORDS = 50

# A document set is identified by the sum of its members' hashes, truncated to avoid overflow.
_DOC_SET_HASH_BITS = 20


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, long_line_words: int | None = LONG_LINE_WORDS
) -> DataFrame:
    """Return each input ``record``, its deduplicated ``text`` and the ``removed`` chunks.

    Among byte-identical chunks, the first by ``doc_id`` (nulls first) and line is kept, so every
    distinct line remains in the corpus. Hashes only select candidates for byte comparison.
    ``removed`` lists zero-based ``first_line`` and ``lines``; adjacent spans may share one line.

    A chunk has at least ``min_lines`` non-blank lines, or is one line of over ``long_line_words``
    words (None disables this). Null texts, empty texts and texts of one short line are therefore
    unchanged. By default a later copy of any other text, however long, keeps only its leading and
    trailing blank lines. Rows with the same id and text count as one document: all are returned
    with the same chunks removed. Empty input gives empty output.
    """
    candidates, _ = materialize(find_shared_chunks(docs, min_lines, long_line_words))

    def group_spans_by_doc(chunks: DataFrame) -> DataFrame:
        spans = F.sort_array(F.collect_list("span")).alias("spans")
        return chunks.groupBy("key").agg(spans).hint("shuffle_hash")

    # Both joins select whole records, so Spark shuffles them once and reuses the exchange.
    records = to_keyed_records(docs)
    lines = evaluate_once(F.col("record"), lambda record: F.split(record["text"], "\n"))
    contents = records.join(group_spans_by_doc(candidates), "key").select(
        "key",
        F.inline(
            evaluate_once(lines, lambda lines: _with_contents(lines, F.col("spans")))
        ),
    )
    first_occurrences = top_n_per_key(contents, ["content"], ["key", "span"])
    duplicates = candidates.join(first_occurrences, ["key", "span"], "left_anti")

    text, spans = F.col("record.text"), F.col("spans")
    return records.join(group_spans_by_doc(duplicates), "key", "left").select(
        "record",
        F.when(spans.isNull(), text)
        .otherwise(_remove_spans(text, spans))
        .alias("text"),
        F.coalesce(_drop_nested_spans(spans), F.array()).alias("removed"),
    )


def find_shared_chunks(
    docs: DataFrame, min_lines: int = 2, long_line_words: int | None = LONG_LINE_WORDS
) -> DataFrame:
    """Return ``key`` and ``span`` for each chunk whose rolling hashes all repeat in the corpus."""
    if min_lines < 2:
        raise ValueError("a chunk needs at least two lines")
    hashed = checkpoint(
        docs.select(
            row_key(), _hash_line_gaps(F.col("text"), long_line_words).alias("gaps")
        )
    )
    gaps = hashed.select("key", F.inline("gaps"))
    doc_set_hash = F.sum(
        F.shiftrightunsigned(F.xxhash64("key"), 64 - _DOC_SET_HASH_BITS)
    ).alias("sharers")
    counts = gaps.groupBy("hash").agg(doc_set_hash, F.count("*").alias("count"))
    shared_gaps = skew_safe_join(
        gaps, counts.filter("count > 1").drop("count"), ["hash"], "inner"
    )

    gap = F.struct("above", "below", "hash", "sharers")
    is_long_line = F.col("above") == F.col("below")
    per_doc = shared_gaps.groupBy("key").agg(
        F.sort_array(F.collect_set(F.when(~is_long_line, gap))).alias("gaps"),
        F.collect_set(F.when(is_long_line, F.array(gap))).alias("long_lines"),
    )
    runs = F.filter(
        _group_into_passages(F.col("gaps")), lambda run: F.size(run) >= min_lines - 1
    )
    passages = per_doc.select(
        "key", F.explode(F.concat(runs, "long_lines")).alias("gaps")
    )
    return passages.select(
        "key", F.explode(_split_at_minima(F.col("gaps"), min_lines)).alias("span")
    )


def count_lines(spans: Column) -> Column:
    """Count the distinct lines covered by the spans."""
    return F.size(F.array_distinct(_line_numbers(spans))).cast("long")


def rolling_hash(prev_hash: Column, next_hash: Column) -> Column:
    """Combine two line hashes with a cyclic polynomial (Buzhash), preserving all 64 bits."""
    return (
        F.shiftleft(prev_hash, 1)
        .bitwiseOR(F.shiftrightunsigned(prev_hash, 63))
        .bitwiseXOR(next_hash)
    )


def _hash_line_gaps(text: Column, long_line_words: int | None) -> Column:
    """Return each gap's ``hash`` and the numbers of the non-blank lines ``above`` and ``below`` it.

    A long line also gets an internal gap, with ``above`` and ``below`` both set to that line.
    """

    def is_long(line: Column) -> Column:
        if long_line_words is None:
            return F.lit(False)
        return line.rlike(rf"^\s*+(?:\S++\s++){{{long_line_words}}}+\S")

    def hash_non_blank_line(line: Column, line_number: Column) -> Column:
        fields = {
            "number": line_number,
            "hash": F.xxhash64(line),
            "is_long": is_long(line),
        }
        return F.when(
            line.rlike(r"\S"), F.struct(*(f.alias(name) for name, f in fields.items()))
        )

    def build_gap(prev_line: Column, next_line: Column) -> Column:
        return F.struct(
            prev_line["number"].alias("above"),
            next_line["number"].alias("below"),
            rolling_hash(prev_line["hash"], next_line["hash"]).alias("hash"),
        )

    def build_all_gaps(lines: Column) -> Column:
        return F.concat(
            F.transform(
                index_array(F.size(lines) - 1),
                lambda i: build_gap(lines[i], lines[i + 1]),
            ),
            F.transform(
                F.filter(lines, lambda line: line["is_long"]),
                lambda line: build_gap(line, line),
            ),
        )

    return evaluate_once(
        F.array_compact(F.transform(F.split(text, "\n"), hash_non_blank_line)),
        build_all_gaps,
    )


def _group_into_passages(gaps: Column) -> Column:
    """Group a text's repeated gaps into consecutive runs shared by the same set of documents."""

    def is_passage_start(i: Column) -> Column:
        prev_gap, gap = F.get(gaps, i - 1), gaps[i]
        return (
            (i == 0)
            | (prev_gap["below"] != gap["above"])
            | (prev_gap["sharers"] != gap["sharers"])
        )

    starts = F.filter(index_array(F.size(gaps)), is_passage_start)
    return _map_ranges(
        starts, F.size(gaps), lambda start, end: _slice_array(gaps, start, end)
    )


def _split_at_minima(gaps: Column, min_lines: int) -> Column:
    """Split a passage into (``first_line``, ``lines``) spans averaging ``2 * min_lines - 1`` lines."""

    def is_local_minimum(gap: Column, i: Column) -> Column:
        # Out-of-range neighbours are null, so gaps near either end are never boundaries.
        is_boundary = F.lit(True)
        for offset in range(1, min_lines):
            is_boundary &= gap["hash"] < F.get(gaps, i - offset)["hash"]
            is_boundary &= gap["hash"] <= F.get(gaps, i + offset)["hash"]
        return is_boundary

    starts = F.concat(
        F.array(gaps[0]["above"]), F.filter(gaps, is_local_minimum)["below"]
    )
    return _map_ranges(starts, F.element_at(gaps, -1)["below"] + 1, _span)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("first_line"), (end - start).alias("lines"))


def _line_numbers(spans: Column) -> Column:
    def expand_span(span: Column) -> Column:
        return F.sequence(span["first_line"], span["first_line"] + span["lines"] - 1)

    return F.flatten(F.transform(spans, expand_span))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort the spans, dropping single-line spans contained in a multi-line span."""
    multiline_spans = F.filter(spans, lambda span: span["lines"] > 1)
    standalone_lines = F.array_except(
        spans["first_line"], _line_numbers(multiline_spans)
    )
    return F.sort_array(
        F.concat(
            multiline_spans, F.transform(standalone_lines, lambda i: _span(i, i + 1))
        )
    )


def _with_contents(lines: Column, spans: Column) -> Column:
    def with_content(span: Column) -> Column:
        span_lines = _slice_array(
            lines, span["first_line"], span["first_line"] + span["lines"]
        )
        content = F.array_join(span_lines, "\n").cast("binary")
        return F.struct(span.alias("span"), content.alias("content"))

    return F.transform(spans, with_content)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text without the lines covered by the spans."""

    def get_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(index_array(F.size(lines)), _line_numbers(spans))
        return F.transform(line_numbers, lambda i: lines[i])

    return F.array_join(evaluate_once(F.split(text, "\n"), get_remaining_lines), "\n")


def _map_ranges(
    starts: Column, end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of consecutive starts, closing the last range with ``end``."""

    def apply_to_ranges(starts: Column) -> Column:
        return F.transform(
            starts, lambda s, i: func(s, F.coalesce(F.get(starts, i + 1), end))
        )

    return evaluate_once(starts, apply_to_ranges)


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. In a lambda, ``slice`` would copy the whole array per call."""
    return F.transform(index_array(end - start), lambda offset: items[start + offset])
