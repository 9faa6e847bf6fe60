"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``labels`` table. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import jobs, line_chunks, mixing, quality, simhash
from flagfall.llm.frames import replicate_rows
from flagfall.workspace import new_output_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Thresholds are certified per ``lang``, with null as its own group. Duplicate rows are kept or
    dropped together.
    """
    labels = jobs.read_table(spark, sf_dir, "labels")
    return quality.drop_rejected(docs, quality.evaluate_quality(docs, labels))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks from all but the first document and update ``n_chars``.

    All rows are preserved, including duplicates, rows with nulls and rows left with empty text.
    """
    record = F.col("record").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        record = record.withField("n_chars", n_chars)
    updated = (
        F.when(F.size("removed") > 0, record).otherwise(F.col("record")).alias("record")
    )
    return line_chunks.remove_repeated_chunks(docs).select(updated).select("record.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Null and empty texts form a single cluster. Duplicate rows also share a cluster.
    """
    clusters = simhash.cluster_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )
    return simhash.keep_one_per_cluster(docs, clusters)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target share.

    Documents are never upsampled, as that would undo deduplication. Texts without words are
    dropped, and a null ``lang`` only excludes a document from the training examples. Duplicate
    rows are kept or dropped together.
    """
    examples = jobs.sample_domain_examples(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return replicate_rows(
        docs, mixing.plan_mixture(docs, examples, jobs.DOMAIN_WEIGHTS, max_rate=1)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs, one row per packed piece.

    Every input row is packed; a null text produces only the end-of-document token.
    """
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    output_dir = new_output_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = stage(spark, docs, sf_dir)
        output.write.parquet((output_dir / name).path)
        docs = spark.read.schema(output.schema).parquet((output_dir / name).pattern)
    return docs
