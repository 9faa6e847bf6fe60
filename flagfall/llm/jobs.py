"""Jobs that run the operators with production parameters on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import (
    licences,
    line_chunks,
    mixing,
    packing,
    quality,
    search,
    sharding,
    simhash,
    templates,
    toxicity,
)
from flagfall.llm.frames import sample_labels, materialize
from flagfall.storage import Location

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# The mixture domains are languages, learned from labelled documents.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
MAX_DOMAIN_EXAMPLES = 20_000

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048

# One fold of labels is held out from training to evaluate the toxicity scores.
FOLDS = 4
HELD_OUT_FOLD = 2

SHARDS = 16

VECTOR_SCALE = 64
QUERY_ID_STRIDE = 20
NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def sample_domain_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample up to ``MAX_DOMAIN_EXAMPLES`` texts labelled high quality, with language as domain."""
    sampled_ids = sample_labels(
        docs, labels.filter("quality = 1").select("doc_id"), MAX_DOMAIN_EXAMPLES
    )
    examples = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return examples.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return each piece's position, token ids and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens."""
    docs = read_table(spark, data_dir, "documents")
    examples = sample_domain_examples(docs, read_table(spark, data_dir, "labels"))
    posteriors = [
        F.zeroifnull(F.try_element_at("posteriors", F.lit(domain))).alias(
            f"posterior_{domain}"
        )
        for domain in DOMAIN_WEIGHTS
    ]
    plan = mixing.plan_mixture(docs, examples, DOMAIN_WEIGHTS)
    return plan.select("doc_id", "tokens", *posteriors, "rate", "copies")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with little padding."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def dedupe_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus and return each text with removal counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs).select(
        "record.doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_chunks"),
        line_chunks.count_lines(F.col("removed")).alias("n_removed_lines"),
        F.expr("coalesce(length(record.text) - length(text), 0L)").alias(
            "n_removed_chars"
        ),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep flag per text, using thresholds certified per language."""
    results = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.cluster_near_duplicates(
        docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    return templates.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_chars",
        "markup_chars",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity; ``predicted`` uses a global threshold and ``flagged`` a per-language one."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("lang_threshold"),
        "flagged",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of similar byte size, keeping identical texts adjacent."""
    text = F.coalesce("text", F.lit(""))
    manifest, _ = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    return sharding.assign_shards(
        manifest, SHARDS, F.col("text_hash"), F.col("size")
    ).select(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours for every twentieth vector id, excluding self-matches."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors, NEIGHBOURS
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is a known licence and which licence notices it contains."""
    docs = read_table(spark, data_dir, "documents")
    findings = licences.scan_licences(docs, licences.built_in_catalogue(spark))
    return findings.withColumn("notices", F.array_join("notices", ","))
