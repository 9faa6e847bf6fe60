"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from flagfall.llm import jobs
from flagfall.storage import Location
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_simhash import find_near_duplicate_pairs, reference_fingerprint
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, medium_data):
    packed_df = corpus_pipeline.run(spark, medium_data)
    output_dir = Location(spark, packed_df.inputFiles()[0].rpartition("/packing/")[0])
    docs = jobs.read_table(spark, medium_data, "documents")
    outputs = [
        spark.read.parquet((output_dir / name).path) for name in list(STAGES)[:-1]
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, trimmed, deduplicated, mixed = (output.collect() for output in outputs)

    accepted_ids = rows(jobs.judge_quality(spark, medium_data).filter("kept"), "doc_id")
    assert (
        sorted(accepted_ids) == sorted((row.doc_id,) for row in filtered)
        and len(filtered) < docs.count()
    )

    assert sorted(row.doc_id for row in trimmed) == sorted(
        row.doc_id for row in filtered
    )
    assert sum(row.n_chars for row in trimmed) < sum(row.n_chars for row in filtered)
    assert all(row.n_chars == len(row.text) for row in trimmed)

    fingerprints = [reference_fingerprint(row.text) for row in deduplicated]
    assert set(deduplicated) < set(trimmed)
    assert len(set(fingerprints)) == len(
        fingerprints
    ) and not find_near_duplicate_pairs(fingerprints, 2)

    assert set(mixed) < set(deduplicated) and len(set(mixed)) == len(mixed)
    word_counts = Counter(row.lang for row in mixed for _ in row.text.split())
    lang_shares = {
        lang: count / word_counts.total() for lang, count in word_counts.items()
    }
    assert lang_shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.05)

    token_counts = [
        len(ids) + 1 for ids in reference_token_ids(row.text for row in mixed)
    ]
    expected = {
        row.doc_id: count for row, count in zip(mixed, token_counts, strict=True)
    }
    assert dict(rows(packed_df.groupBy("doc_id").sum("length"))) == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_data, odd_docs, no_docs, name
):
    output = STAGES[name](spark, odd_docs, small_data)
    ids = {row.doc_id for row in output.collect()}
    assert ids and ids <= {row.doc_id for row in odd_docs.collect()}
    if name != "packing":
        assert output.dtypes == odd_docs.dtypes
        assert set(rows(output, "key", "record")) == {("own key", "own record")}
    assert STAGES[name](spark, no_docs, small_data).isEmpty()
