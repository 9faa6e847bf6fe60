"""Tests for SimHash fingerprints, pigeonhole matching and clustering against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from flagfall.llm import simhash
from flagfall.llm.components import find_component_roots
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_docs, generate_text
from tests.support import rows, sorted_rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(s.encode(), 42):064b}" for s in shingles if s]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return to_signed_int64(int(bits or "0", 2))


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(odd_docs, size):
    result = rows(odd_docs, "text", simhash.fingerprint(F.col("text"), size))
    assert [fp for _, fp in result] == [
        reference_fingerprint(text, size) for text, _ in result
    ]


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 512), (2, 512), (2, 8), (3, 40)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = []
    for cluster_size, n_bits in [(300, 11), *[(8, 64)] * 40]:
        centre, variable_bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), n_bits - 1),
        ]
        bit_flips = (
            rng.sample(variable_bits, rng.randrange(5)) for _ in range(cluster_size)
        )
        fingerprints += [
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        ]
    df = create_local_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = rows(simhash.find_near_duplicate_edges(df, distance, max_bucket))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:70]), *((nodes[70], node) for node in nodes[70:300])]
    edges += list(zip(nodes[300:350], nodes[350:])) * 2
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    roots = find_component_roots(create_local_dataframe(spark, edges, "a long, b long"))
    assert sorted_rows(roots) == sorted(expected.items())


@pytest.mark.usefixtures("either_join")
def test_clusters_match_brute_force(spark):
    texts = [
        generate_text(n % 5, 3_000) + " more" * n + generate_text(n, n)
        for n in range(40)
    ]
    texts += [texts[0].upper(), *(generate_text(n) for n in range(100, 120))]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(set(roots.values())) < len(roots)
    min_doc_id_by_root = {
        roots[fp]: n for n, fp in reversed(list(enumerate(fingerprints)))
    }

    clusters_df = simhash.cluster_near_duplicates(make_docs(spark, enumerate(texts)))
    expected = [(n, min_doc_id_by_root[roots[fp]]) for n, fp in enumerate(fingerprints)]
    assert sorted_rows(clusters_df, "doc_id", "component_id") == expected


def test_clusters_and_deduplicates_edge_case_rows(odd_docs):
    clusters_df = simhash.cluster_near_duplicates(odd_docs)
    expected = [
        (doc_id, 0 if doc_id == 8 else doc_id if text and text.strip() else 1)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(rows(clusters_df, "doc_id", "component_id")) == Counter(expected)
    deduplicated_df = simhash.keep_one_per_cluster(odd_docs, clusters_df)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(
        [0, 1, 4, 5, 6, 7, 7, 9, 10, -(2**63), 2**63 - 1, None]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.cluster_near_duplicates(no_docs).isEmpty()
