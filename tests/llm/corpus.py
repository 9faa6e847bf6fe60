"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from flagfall.sources.local import create_local_dataframe
from tests.support import get_query_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *"""key record score kept count rows size shard slot range position span spans removed digest
    fingerprint root tokens rate copies stratum signals quality toxic domain posteriors start offset
    ids sequence_id place hash licence line col x site own vector rank _salt""".split(),
    "a.b c",
]

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "wh", "ly"],
    "de": ["sch", "ung", "keit", "ü", "ver", "ß", "ein", "zu"],
    "fr": ["eau", "é", "oi", "que", "ç", "elle", "aux", "ê"],
    "es": ["ción", "ñ", "ado", "rr", "os", "í", "ja", "ez"],
}


def generate_text(seed, num_words=80, lang="en", per_line=20):
    """Generate synthetic text from the syllables of ``lang``, deterministic for a given seed."""
    rng = random.Random(f"{seed}/{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def make_docs(spark, documents):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    rows = [
        (
            doc_id,
            text,
            *(lang or ["en"]),
            doc_id and "web" or None,
            text and len(text) or None,
        )
        for doc_id, text, *lang in documents
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_labels(spark, labels):
    """Create a labels DataFrame from ``(doc_id, quality, toxic)`` tuples."""
    return create_local_dataframe(spark, labels, "doc_id long, quality int, toxic int")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_query_plan(df)
    )


EDGE_CASE_DOCUMENTS = [
    (0, generate_text(0, 200), "en"),
    (1, None, None),
    (2, "", "en"),
    (3, " \t\n\r\x0b\x0c", "de"),
    (4, "one", None),
    (5, "Two WORDS", "xx"),
    (6, generate_text(6, 60_000), "en"),
    (7, generate_text(7, 200, "de"), "de"),
    (7, generate_text(7, 200, "de"), "de"),
    (7, generate_text(70, 200, "de"), "de"),
    (8, generate_text(0, 200), "en"),
    (9, "x" * 20_000, "en"),
    (10, "İstanbul ÀΣ é ́a b c\x1cd 😀 <|endoftext|> it's 12,5 \x00 z", "en"),
    (-(2**63), generate_text(11, 90, "fr"), "fr"),
    (2**63 - 1, generate_text(12, 90, "es"), "es"),
    (None, generate_text(13, 200), "en"),
    (None, None, None),
]
