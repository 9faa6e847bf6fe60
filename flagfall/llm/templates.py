"""Extract the main text of web pages by removing boilerplate shared across a site.

Each block element is hashed together with its contents. Spark counts the pages per host on which
each hash occurs, and recurring subtrees are removed as templates. Frequency counts cannot detect
boilerplate that varies between pages, such as comments, or the template of a single-page host, so
content that the markup places outside the article is dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flagfall.llm.frames import skew_safe_join, with_join_hint, materialize
from flagfall.llm.page import Page
from flagfall.operators import joins

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, site_share: float = 0.8
) -> DataFrame:
    """Extract the main ``text`` from ``html``, with ``page_id``, ``url`` and removal counts.

    A subtree is a template if it occurs on at least ``min_pages`` pages of its host. Articles may
    share paragraphs, so a subtree inside one must also occur on at least ``site_share`` of the
    host's pages. Pages with the same article count once. ``template_chars`` and ``markup_chars``
    count the characters removed by template detection and by markup filtering. Whitespace within a
    block is collapsed to a single space, and blocks are joined by newlines.

    Null or empty HTML produces empty text, and long or malformed HTML is parsed in full. Pages
    without a host are excluded from template detection. Duplicate rows are preserved, and empty
    input produces empty output.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    site = F.when(host.isNotNull(), F.shiftrightunsigned(F.xxhash64(host), 1))
    pages = pages.select("page_id", "url", "html", site.alias("site")).withColumn(
        "key", F.struct("page_id", F.xxhash64("site", "html").alias("page_hash"))
    )
    subtrees, _ = materialize(_hash_subtrees(pages.where("site IS NOT NULL")))
    templates, n_templates = materialize(
        _find_templates(subtrees, min_pages, site_share)
    )
    if n_templates <= joins.MAX_BROADCAST_ROWS:
        return _strip_templates(
            pages.withColumn("own", F.lit(None)), dict(templates.collect())
        )

    # Too many templates to broadcast, so join each page to the templates it contains.
    digests = subtrees.select(
        "key", F.explode(F.concat("inner", "outer")).alias("digest")
    )
    matches, n_matches = materialize(
        skew_safe_join(digests, templates, ["digest"], "inner")
    )
    page_templates = matches.groupBy("key").agg(
        F.collect_set(F.struct("digest", "site_wide")).alias("own")
    )
    return _strip_templates(
        pages.join(with_join_hint(page_templates, n_matches), "key", "left"), {}
    )


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return each page's article hash and the digests of subtrees overlapping and outside it."""
    schema = StructType.fromDDL("article long, inner array<long>, outer array<long>")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_digests(html: pa.Array, sites: pa.Array) -> pa.Array:
        rows = [
            Page(page.as_py(), site.as_py()).digests()
            for page, site in zip(html, sites)
        ]
        return pa.array(rows, arrow_type)

    hashed = pages.select(
        "key", "site", compute_digests("html", "site").alias("digests")
    )
    return hashed.select("key", "site", "digests.*")


def _find_templates(
    subtrees: DataFrame, min_pages: int, site_share: float
) -> DataFrame:
    """Return each template's ``digest`` and ``site_wide`` flag. Digests are site-specific."""
    n_articles = F.count_distinct("article")
    occurrences = subtrees.select(
        "site",
        "article",
        F.size("outer").alias("n_outer"),
        F.posexplode(F.concat("outer", "inner")).alias("place", "digest"),
    )
    counts = occurrences.groupBy("site", "digest").agg(
        n_articles.alias("pages"),
        F.expr("bool_or(place < n_outer)").alias("seen_outside"),
    )
    recurring, _ = materialize(counts.where(F.col("pages") >= min_pages))
    sites = subtrees.groupBy("site").agg(n_articles.alias("site_pages"))
    return (
        skew_safe_join(
            recurring, sites.where(F.col("site_pages") >= min_pages), ["site"], "inner"
        )
        .withColumn("site_wide", F.col("pages") >= site_share * F.col("site_pages"))
        .where("site_wide OR seen_outside")
        .select("digest", "site_wide")
    )


def _strip_templates(pages: DataFrame, templates: Mapping[int, bool]) -> DataFrame:
    """Remove the templates in each page's ``own`` column, falling back to ``templates``."""
    schema = StructType.fromDDL("text string, template_chars long, markup_chars long")
    arrow_type = to_arrow_type(schema)
    templates_bc = pages.sparkSession.sparkContext.broadcast(templates)

    @F.arrow_udf(schema)
    def extract_text(
        html: pa.Array, sites: pa.Array, page_templates: pa.Array
    ) -> pa.Array:
        rows = [
            Page(page.as_py(), site).main_text(
                dict(entries) if entries else templates_bc.value
            )
            for page, site, entries in zip(
                html, sites.to_pylist(), page_templates.to_pylist()
            )
        ]
        return pa.array(rows, arrow_type)

    template_map = F.map_from_entries(
        F.col("own").cast("array<struct<digest long, site_wide boolean>>")
    )
    stripped = pages.select(
        "page_id", "url", extract_text("html", "site", template_map).alias("stripped")
    )
    return stripped.select("page_id", "url", "stripped.*")
