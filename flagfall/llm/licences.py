"""Detect licences by the digest of their normalized text.

Copies of a licence differ in case, punctuation, line breaks, list markers, copyright lines and a
few spellings. After normalization they have the same SHA-256, so a scan is a hash join.
Any other change alters the digest, so a modified licence never matches the original.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.quoting import array_literal
from flagfall.llm import licence_texts
from flagfall.llm.frames import skew_safe_join, evaluate_once, row_key

# Spelling variants mapped to their canonical form, with whitespace and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# These patterns apply to lowercased text. A line may start with comment markers.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright:?[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4}).*"
    r"(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_NON_ALPHANUMERIC = r"[^a-z0-9\n\p{L}\p{N}]+"


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full-text ``digest``, ``licence`` and ``notices`` for each row.

    ``catalogue`` has ``licence`` and ``text`` columns. The output ``licence`` is set if the full
    text matches an entry. ``notices`` lists the licences matched by an entire line, such as
    "Released under the MIT License". A licence only mentioned within a sentence is not reported.

    Text that is null or empty after normalization has a null digest and no findings. Long texts
    are hashed in full. If licences have the same normalized text, the first by name is reported.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    entries = catalogue.select(
        "licence", canonical_digest(F.col("text")).alias("digest")
    ).dropna()
    licence_lookup = entries.groupBy("digest").agg(F.min("licence").alias("licence"))

    def build_candidates(normalized: Column) -> Column:
        return F.array_prepend(
            F.split(normalized, "\n"), F.replace(normalized, F.lit("\n"))
        )

    candidates = F.posexplode(
        evaluate_once(_normalize_text(F.col("text")), build_candidates)
    ).alias("line", "wording")
    digests = docs.select(row_key(), candidates).select(
        "key",
        (F.col("line") == 0).alias("entire"),
        _hash_normalized_text(F.col("wording")).alias("digest"),
    )
    is_full_text = F.col("entire")
    findings = skew_safe_join(digests, licence_lookup, ["digest"], "left").filter(
        is_full_text | ~F.isnull("licence")
    )
    per_doc = findings.groupBy("key").agg(
        F.count_if(is_full_text).cast("int").alias("rows"),
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.max(F.when(is_full_text, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~is_full_text, F.col("licence")))).alias(
            "notices"
        ),
    )
    per_row = per_doc.withColumn("row", F.explode(F.array_repeat(F.lit(True), "rows")))
    return per_row.select("key.doc_id", "digest", "licence", "notices")


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the normalized text, or null if that text is empty."""
    return _hash_normalized_text(F.replace(_normalize_text(text), F.lit("\n")))


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of short licences, titled and untitled, and common one-line notices."""
    texts = _create_licence_df(spark, "text", licence_texts.TEXTS.items())
    names = _create_licence_df(
        spark,
        "name",
        (
            (licence, name + suffix)
            for licence, aliases in licence_texts.NAMES.items()
            for name in (licence, *aliases)
            for suffix in ("", " License", f" License ({licence})")
        ),
    )

    def add_prefixes(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
        exploded = df.withColumn("phrase", F.explode(array_literal(prefixes, "string")))
        return exploded.select(
            "licence", F.concat_ws(" ", "phrase", "name").alias("name")
        )

    notices = names
    for prefixes in reversed(licence_texts.NOTICE_PREFIXES):
        notices = add_prefixes(notices, prefixes)
    titled = add_prefixes(names, ["", "The"]).join(texts, "licence")
    return (
        texts.union(titled.select("licence", F.concat_ws("\n", "name", "text")))
        .union(notices)
        .union(add_prefixes(names, ["SPDX-License-Identifier:"]))
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of text files, each named after its licence."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(name.alias("licence"), F.col("value").alias("text"))


def _normalize_text(text: Column) -> Column:
    """Lowercase, strip copyright lines and list markers, and keep alphanumerics and newlines."""
    lowered = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("&"), F.lit("and"))
    body = F.regexp_replace(
        lowered, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    return F.regexp_replace(body, _NON_ALPHANUMERIC, "")


def _hash_normalized_text(normalized: Column) -> Column:
    canonical = normalized
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(spelling))
    return F.when(normalized != "", F.sha2(canonical, 256))


def _create_licence_df(
    spark: SparkSession, column: str, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    columns = (array_literal(values, "string") for values in zip(*pairs))
    df = spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns)))
    return df.toDF("licence", column)
