"""Parse a page's HTML into text blocks and the hashed element subtrees that span them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Every branch also matches at end of input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*/>)
            .*?(?:</\1[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_OR_ROOT_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass
class Subtree:
    """A block element spanning ``blocks[first:end]``, hashed on tags and text but not attributes.

    ``role`` is inferred from the markup: "article", "main", "furniture" (boilerplate), "hidden" or "".
    """

    tag: str
    role: str
    first: int
    end: int = 0
    digest: int = 0
    paragraphs: list[int] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: visible text ``blocks`` in order, their ``link_chars``, and ``subtrees``."""

    def __init__(self, html: str, seed: int = 0) -> None:
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.subtrees: list[Subtree] = []
        self._seed = seed
        self._text: list[str] = []
        self._linked = 0
        # Stack of open elements: (tag, nearest block element, is hidden, is inside a link).
        self._open = [("", Subtree("", "", 0), False, False)]
        self._open_tags = Counter({"": 1})

        leading_text, *tokens = _MARKUP.split(html)
        self._add_text(leading_text)
        for _, is_end_tag, tag, attributes, text in zip(*[iter(tokens)] * 5):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            role = _infer_role(tag, attributes)
            self._push(tag, Subtree(tag, role, len(self.blocks)), role == "hidden")
        elif tag not in _VOID_OR_ROOT_TAGS and (
            tag == "a" or not attributes.endswith("/")
        ):
            role = _infer_role(tag, attributes)
            is_hidden = role == "hidden" or (role == "furniture" and tag != "a")
            self._push(tag, self._open[-1][1], is_hidden)

    def _push(self, tag: str, block: Subtree, is_hidden: bool) -> None:
        _, _, parent_hidden, in_link = self._open[-1]
        self._open.append(
            (tag, block, parent_hidden or is_hidden, in_link or tag == "a")
        )
        self._open_tags[tag if tag in _BLOCK_TAGS else (tag, id(block))] += 1

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close nothing, and inline tags never close a block."""
        if self._open_tags[tag if tag in _BLOCK_TAGS else (tag, id(self._open[-1][1]))]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        tag, block, _, _ = self._open[-1]
        if tag != block.tag:
            self._open_tags[tag, id(block)] -= 1
            return self._open.pop()[0]
        self._end_block()
        self._open_tags[tag] -= 1
        self._open.pop()
        if block.parts:
            block.end = len(self.blocks)
            content = "\n".join([tag, *block.parts]).encode(errors="replace")
            block.digest = xxhash.xxh3_64_intdigest(content, self._seed) >> 1
            self.subtrees.append(block)
            if self._open:
                parent = self._open[-1][1]
                parent.parts.append(f" {block.digest}")
                if block.end - block.first == 1:
                    parent.paragraphs.append(block.first)
        return tag

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._text.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            self._linked += in_link * len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            block = self._open[-1][1]
            block.parts.append(text)
            block.paragraphs.append(len(self.blocks))
            self.blocks.append(text)
            self.link_chars.append(self._linked)
        self._text, self._linked = [], 0


def _infer_role(tag: str, attributes: str) -> str:
    keywords: set[str] = set()
    if tag in _NON_TEXT_TAGS:
        return "hidden"
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            return "hidden"
        if name == "role" and value in ("article", "main"):
            tag = value
        elif name in ("class", "id", "role"):
            keywords.update(
                map(str.lower, _NAME_PART.findall(_MODIFIER.sub("", value)))
            )
    if tag != "main" and (tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES):
        return "furniture"
    return tag if tag in ("article", "main") else ""
