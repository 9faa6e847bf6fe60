"""Tests that pruned top-k search exactly matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import jobs, search
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows, sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_search(vectors, query_ids, k):
    def find_top_k(query_id):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = {
            c: sum(a * b for a, b in zip(vectors[query_id], vectors[c]))
            for c in candidate_ids
        }
        return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]

    return [
        (q, rank, *hit)
        for q in sorted(query_ids)
        for rank, hit in enumerate(find_top_k(q), 1)
    ]


def to_arrow_table(matrix):
    return pa.table({"vec_id": np.arange(len(matrix)), "vector": list(matrix)})


def test_finer_segments_give_tighter_score_upper_bounds():
    vectors = np.random.default_rng(0).integers(-(10**6), 10**6, (200, 32))
    levels = [
        search.segment_statistics(vectors, length) for length in search.SEGMENT_LENGTHS
    ]
    coarse, medium, fine = (level @ level.T for level in levels)
    assert (fine >= vectors @ vectors.T).all()
    assert (coarse + 1 >= medium).all() and (medium + 1 >= fine).all()


def test_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (50, 64))[rng.integers(50, size=10_000)]
    vectors += rng.integers(-3, 3, vectors.shape)
    result, n_scored = search.search_tile(
        to_arrow_table(vectors[:20]), to_arrow_table(vectors), 5, (16, 4, 2)
    )
    assert n_scored < 0.1 * 20 * len(vectors)
    scores = vectors[:20] @ vectors.T
    np.fill_diagonal(scores, 0)
    assert result["score"].to_pylist() == np.sort(scores)[:, :-6:-1].ravel().tolist()


def test_top_k_matches_brute_force_with_small_blocks_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: rng.integers(-2, 3, 5).tolist() if n % 3 else [1] * 5
        for n in range(-50, 250)
    }
    candidates = create_local_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    queries = candidates.filter("vec_id % 7 = 0")
    result = search.top_k(queries, candidates, 20, query_block=9, candidate_block=30)
    assert sorted_rows(result) == brute_force_search(
        vectors, [n for n in vectors if n % 7 == 0], 20
    )


def test_search_job_matches_brute_force(spark, small_data):
    embeddings = rows(
        jobs.read_table(spark, small_data, "embeddings"), "vec_id", "embedding"
    )
    vectors = {
        n: [math.floor(64 * x) for x in embedding] for n, embedding in embeddings
    }
    expected = brute_force_search(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert sorted_rows(jobs.search_neighbours(spark, small_data)) == expected


def test_searches_valid_edge_case_vectors_and_drops_invalid_ones(spark):
    valid = {
        1: [0.5, -0.01],
        2: [],
        3: [0.0, 0.0],
        4: [2.0**24, 1.0, 3.0],
        5: [2.0**24 - 1],
    }
    invalid = [None, [None], [math.nan], [math.inf, 1.0], [-math.inf], [1e30]]
    embeddings = [*valid.items(), (1, valid[1]), (1, [0.0]), (None, [1.0])]
    embeddings += enumerate(invalid, 10)
    vectors = search.quantize(
        with_conflicting_columns(
            create_local_dataframe(spark, embeddings, EMBEDDING_SCHEMA)
        ),
        64,
    )
    expected = {n: [math.floor(64 * x) for x in vector] for n, vector in valid.items()}
    result = search.top_k(vectors, vectors, 20, query_block=1, candidate_block=1)
    assert sorted_rows(result) == brute_force_search(expected, expected, 20)


@pytest.mark.parametrize(("queries", "candidates"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    vector_df = search.quantize(
        create_local_dataframe(spark, [(1, [1.0])], EMBEDDING_SCHEMA), 64
    )
    assert search.top_k(
        vector_df.limit(queries), vector_df.limit(candidates), 3
    ).isEmpty()
