"""Tests for size-balanced sharding by key range."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flagfall.llm import jobs, sharding
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import assert_native_plan
from tests.support import rows, sorted_rows


@pytest.fixture(scope="module")
def records(spark):
    """Skewed records: a third share one hot key, other keys are rare, and size grows with key."""
    rng = random.Random(7)
    keys = [500 if n % 3 == 0 else rng.randrange(3_000) for n in range(9_000)]
    data = [(n, key, rng.randint(1, 1 + key // 30)) for n, key in enumerate(keys)]
    return create_local_dataframe(spark, data, "doc_id long, key long, size long")


def assign(df, num_shards=8, **options):
    return sharding.assign_shards(
        df, num_shards, F.col("key"), F.col("size"), **options
    )


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in sorted(counts) for slot in range(counts[s])
    ]


def test_shards_are_balanced_ranges_that_split_only_the_hot_key(records):
    sharded_df = assign(records)
    assert_native_plan(sharded_df)
    assignments = sorted_rows(
        sharded_df, "shard", "slot", "record.key", "record.doc_id", "record.size"
    )
    assert_contiguous_slots([row[:2] for row in assignments])
    assert [row[2:4] for row in assignments] == sorted_rows(records, "key", "doc_id")

    sizes, shards_by_key = Counter(), defaultdict(set)
    for shard, _, key, _, size in assignments:
        sizes[shard] += size
        shards_by_key[key].add(shard)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 8] * 8, rel=0.02)
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [500]


def test_range_subdivision_balances_shards_despite_undersampling(records, monkeypatch):
    monkeypatch.setattr(sharding, "OVERSAMPLING", 1)
    sizes = [
        size
        for (_, size) in rows(
            assign(records).groupBy("shard").agg(F.sum("record.size"))
        )
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)


def test_written_shards_are_independent_of_input_partitioning(records, tmp_path):
    sharding.write_shards(assign(records.repartition(7), 3), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        row["doc_id"]
        for file in files
        for row in pq.read_table(file)["record"].to_pylist()
    ]
    expected = sorted_rows(assign(records, 3), "shard", "slot", "record.doc_id")
    assert written_ids == [doc_id for _, _, doc_id in expected]
    reloaded_df = records.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(reloaded_df, "shard", "slot", "record.doc_id") == expected


def test_sharding_job_returns_metadata_for_every_document(spark, small_data):
    texts = sorted_rows(
        jobs.read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None)
        for n, t in texts
    ]
    result = jobs.shard_documents(spark, small_data)
    assert sorted_rows(result.drop("shard", "slot")) == expected
    assert {shard for (shard,) in rows(result, "shard")} == set(range(16))


def test_assigns_slots_to_all_edge_case_rows(odd_docs):
    sharded_df = sharding.assign_shards(
        odd_docs, 16, F.col("lang"), F.octet_length("text")
    )
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert Counter(rows(sharded_df, "record.*")) == Counter(rows(odd_docs))


def test_empty_input_returns_no_rows(records):
    assert assign(records.limit(0)).isEmpty()
