"""Per-page subtree hashing for template detection, and main text extraction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate, compress

import xxhash

from flagfall.llm.outline import Outline, Subtree

# If the markup declares no article, blocks above this link density are treated as navigation.
_MENU_LINK_DENSITY = 0.7


class Page:
    """A parsed page with masks for its candidate text blocks and its article blocks.

    The article is the one declared in the markup, falling back to the element with the most prose.
    """

    def __init__(self, html: str | None, site: int | None) -> None:
        outline = Outline(html or "", site or 0)
        self.blocks = outline.blocks
        self.subtrees = outline.subtrees
        self.is_title = self._covered(
            tree for tree in self.subtrees if tree.tag == "h1"
        )
        non_link_chars = [
            max(len(b) - n, 0) for b, n in zip(self.blocks, outline.link_chars)
        ]
        is_boilerplate = self._covered(self._furniture(non_link_chars))
        prose_chars = [
            0 if skip else chars for chars, skip in zip(non_link_chars, is_boilerplate)
        ]

        self.declared = self._declared_article(prose_chars)
        self.in_article = self._covered(self.declared or self._richest(prose_chars))
        if self.declared:
            flags = zip(self.in_article, self.is_title, is_boilerplate)
            self.is_text = [
                inside and (title or not skip) for inside, title, skip in flags
            ]
        else:
            min_chars = (len(block) * (1 - _MENU_LINK_DENSITY) for block in self.blocks)
            self.is_text = [
                chars >= threshold for chars, threshold in zip(prose_chars, min_chars)
            ]

    def digests(self) -> tuple[int, list[int], list[int]]:
        """Return the text hash and the digests of subtrees overlapping and outside the article."""
        text = "\n".join(compress(self.blocks, self.is_text)).encode(errors="replace")
        article_sums = _PrefixSums(self.in_article)
        outer = {tree.digest for tree in self.subtrees if not article_sums.of(tree)}
        inner = {tree.digest for tree in self.subtrees} - outer
        return xxhash.xxh3_64_intdigest(text) >> 1, list(inner), list(outer)

    def main_text(self, templates: Mapping[int, bool]) -> tuple[str, int, int]:
        """Return the main text and the character counts removed by template and markup filters.

        ``templates`` maps each template digest to whether it is site-wide.
        """
        article_sums = _PrefixSums(self.in_article)
        is_template = self._covered(
            tree
            for tree in self.subtrees
            if tree.digest in templates
            and (templates[tree.digest] or not article_sums.of(tree))
        )
        keep_mask = [
            is_text and not skip for is_text, skip in zip(self.is_text, is_template)
        ]
        section = slice(None) if self.declared else self._titled_part(keep_mask)
        text_blocks = list(compress(self.blocks[section], keep_mask[section]))
        template_chars = sum(map(len, compress(self.blocks, is_template)))
        markup_chars = (
            sum(map(len, self.blocks)) - template_chars - sum(map(len, text_blocks))
        )
        return "\n".join(text_blocks), template_chars, markup_chars

    def _furniture(self, non_link_chars: list[int]) -> Iterable[Subtree]:
        """Yield boilerplate subtrees, except non-headers wrapping a title and most of the page."""
        chars = _PrefixSums(non_link_chars)
        titles = _PrefixSums(self.is_title)
        for tree in self.subtrees:
            if tree.role == "furniture":
                is_wrapper = titles.of(tree) and 2 * chars.of(tree) > chars.overall
                if tree.tag == "header" or not is_wrapper:
                    yield tree

    def _declared_article(self, prose_chars: list[int]) -> list[Subtree]:
        """Return the article elements, or else the main element, unless they are only teasers."""
        chars = _PrefixSums(prose_chars)
        titles = _PrefixSums(self.is_title)
        for role in ("article", "main"):
            trees = [
                tree for tree in self.subtrees if tree.role == role and chars.of(tree)
            ]
            if (
                any(map(titles.of, trees))
                or 4 * sum(map(chars.of, trees)) > chars.overall
            ):
                return trees
        return []

    def _titled_part(self, keep_mask: list[bool]) -> slice:
        """Return the block range of the smallest element with a title and the main remaining prose.

        Falls back to the whole page.
        """
        titles = _PrefixSums(
            title and keep for title, keep in zip(self.is_title, keep_mask)
        )
        flagged_blocks = zip(self.blocks, keep_mask, self.is_title)
        prose_chars = [
            len(b) if keep and not title else 0 for b, keep, title in flagged_blocks
        ]
        for body in self._richest(prose_chars):
            # Subtrees are in post-order, so the innermost match comes first.
            for tree in self.subtrees:
                if (
                    tree.first <= body.first
                    and body.end <= tree.end
                    and titles.of(tree)
                ):
                    return slice(tree.first, tree.end)
        return slice(None)

    def _richest(self, prose_chars: list[int]) -> list[Subtree]:
        """Return the element, if any, whose own paragraphs contain the most prose."""
        return sorted(
            self.subtrees, key=lambda t: -sum(prose_chars[p] for p in t.paragraphs)
        )[:1]

    def _covered(self, trees: Iterable[Subtree]) -> list[bool]:
        """Return a mask of the blocks contained in any of the given subtrees."""
        deltas = [0] * (len(self.blocks) + 1)
        for tree in trees:
            deltas[tree.first] += 1
            deltas[tree.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]


class _PrefixSums:
    """Prefix sums of per-block values, for summing over any subtree in constant time."""

    def __init__(self, block_values: Iterable[int]) -> None:
        self._before = list(accumulate(block_values, initial=0))
        self.overall = self._before[-1]

    def of(self, tree: Subtree) -> int:
        return self._before[tree.end] - self._before[tree.first]
