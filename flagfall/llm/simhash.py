"""SimHash near-duplicate detection, using the pigeonhole principle to find every close pair.

If 64 bits are split into ``d + 3`` blocks, two fingerprints that differ in at most ``d`` bits match
on at least three blocks. Fingerprints are therefore bucketed by every combination of three blocks,
and Hamming distances are verified within each bucket. Oversized buckets are split the same way on
their remaining bits, without missing any pair. See Manku et al., "Detecting Near-Duplicates for Web
Crawling".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.components import find_component_roots
from flagfall.llm.frames import (
    skew_safe_join,
    with_join_hint,
    to_keyed_records,
    row_key,
    materialize,
    replicate_rows,
)
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import top_n_per_key
from flagfall.sources.local import create_local_lookup

SEED = 42
SHARED_BLOCKS = 3
MAX_BUCKET = 512

_SHINGLES_PER_BATCH = 2**15
_ALL_BITS = -1


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``root`` and ``component_id`` for each row.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. A cluster
    is a connected component; ``component_id`` is its smallest id and ``root`` its smallest
    fingerprint. Fingerprints are deduplicated before comparison.

    Null texts and texts without words have fingerprint zero and are clustered like any other. Long
    texts are not truncated. Rows with a null id are included, and ``component_id`` is null only if
    every id in the cluster is. Duplicate rows are preserved, and empty input produces empty output.
    """
    signature = fingerprint(F.col("text"), shingle_size).alias("fingerprint")
    fingerprints, _ = materialize(docs.select("doc_id", row_key(), signature))
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")

    members = skew_safe_join(fingerprints, roots, ["fingerprint"], "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = members.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    duplicate_clusters = clusters.filter("rows > 1").drop("rows")
    return skew_safe_join(members, duplicate_clusters, ["root"], "left").select(
        *members.columns, F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate to one unchanged row per cluster, keeping the smallest id (nulls last)."""
    members, _ = materialize(clusters.groupBy("root", "key").count())
    canonical = top_n_per_key(
        members, ["root"], [F.asc_nulls_last("key.doc_id"), "key"]
    )
    to_drop = members.join(canonical.filter("count = 1"), "key", "left_anti")
    deduped = replicate_rows(docs, to_drop.select("key", F.lit(0).alias("copies")))

    # Exact duplicates share a key, so only these rows are shuffled to pick one.
    duplicate_keys, n_duplicate_keys = materialize(
        canonical.filter("count > 1").select("key")
    )
    if not n_duplicate_keys:
        return deduped
    duplicates = to_keyed_records(docs).join(
        with_join_hint(duplicate_keys, n_duplicate_keys), "key"
    )
    return deduped.union(
        top_n_per_key(duplicates, ["key"], [F.to_json("record")]).select("record.*")
    )


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Return the 64-bit SimHash of the text's word shingles as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time, and a text
    shorter than ``shingle_size`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_size) for text in texts)
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Return edges ``a``, ``b`` between ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    # Bucket members are distinct, so splitting stops by the time only max_distance bits can vary.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    bucket_keys = ["open_bits", "shared_bits"]
    members, _ = materialize(
        fingerprints.distinct().withColumn("open_bits", F.lit(_ALL_BITS).cast("long"))
    )
    masks, bucket_dfs = [_ALL_BITS], []
    while True:
        splits = [
            (mask, part)
            for mask in masks
            for part in _build_block_masks(mask, max_distance)
        ]
        splits = create_local_lookup(
            fingerprints.sparkSession, splits, "open_bits long, part long"
        )
        members = members.join(splits, "open_bits").selectExpr(
            "fingerprint", "part AS open_bits", "fingerprint & ~part AS shared_bits"
        )
        if bucket_dfs:
            members = members.distinct()
        sizes = members.groupBy(*bucket_keys).count()
        oversized, n_oversized = materialize(
            sizes.filter(F.col("count") > max_bucket_size).drop("count")
        )
        bucket_dfs.append(
            join_lookup(
                members, oversized, bucket_keys, "left_anti", narrow_rows=n_oversized
            )
            .repartition(*bucket_keys)
            .groupBy(*bucket_keys)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        if not n_oversized:
            break
        masks = [mask for (mask,) in oversized.select("open_bits").distinct().collect()]
        members = join_lookup(
            members, oversized, bucket_keys, "left_semi", narrow_rows=n_oversized
        )
        members, _ = materialize(members)

    buckets = (
        reduce(DataFrame.union, bucket_dfs)
        .select("members")
        .filter("size(members) > 1")
    )
    return buckets.mapInArrow(partial(_verify_buckets, max_distance), "a long, b long")


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    offsets = range(min(shingle_size, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _build_block_masks(mask: int, max_distance: int) -> list[int]:
    """Split ``mask`` into blocks and return a mask per combination of ``max_distance`` blocks."""
    bits = [1 << i if i < 63 else -(1 << i) for i in range(64) if mask >> i & 1]
    n_blocks = min(len(bits), max_distance + SHARED_BLOCKS)
    blocks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, max_distance)]


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances in each bucket; emit at most one edge per fingerprint per batch."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left[i]`` and ``right[i]``, and return every node's root."""
    while (roots[left] != roots[right]).any():
        edge_roots = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
