"""Tokenize an HTML page into tags and text blocks, and build a pattern tree from them.

Inline markup is dropped. Unclosed or unmatched tags are repaired as browsers do
in the common cases, so that pages from the same host align.
"""

from __future__ import annotations

import html
import re

import xxhash

from weirhouse.llm.wrappers import SLOT, SlotStats, Pattern, collapse_repeats

# Elements whose content is neither parsed as markup nor rendered as page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        ({_SKIPPED_TAGS_PATTERN})(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*) ({_ATTRIBUTES_PATTERN}) (?:>|\Z)
        | !(?=--) .*? (?:-->|\Z)
        | [!?/] [^>]* (?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numeric references beyond the Unicode range, which may exceed Python's int parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_NAME_PATTERN = re.compile(r"[a-z][a-z_-]*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
# Inline form controls and media elements, whose text is ignored.
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# These tags carry no meaning when unnamed, so the first child's tag disambiguates them.
_GENERIC_CONTAINER_TAGS = frozenset("div section table td tr".split())


def parse_page(source: str) -> tuple[Pattern, list[str]]:
    """Parse an HTML page into a pattern and the text blocks that its slots reference."""
    builder = _PageBuilder()
    tokens = _MARKUP_PATTERN.split(source)
    builder.add_text(tokens[0])
    for is_end, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in (2, 3, 4, 5))
    ):
        if tag:
            builder.add_tag(tag.lower(), attributes, bool(is_end))
        if text:
            builder.add_text(text)
    return builder.finish(), builder.blocks


def split_label(label: str) -> tuple[str, list[str]]:
    """Split a label into its tag and its ``class``, ``id``, ``role`` and ``itemprop`` names."""
    tag, *names = label.partition(">")[0].split(".")
    return tag, names


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its names, dropping digits since they vary between pages."""
    names = set()
    for key, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        value = _CAMEL_CASE_BOUNDARY.sub("-", "".join(values)).lower()
        if key in ("class", "id", "role", "itemprop"):
            names.update(_NAME_PATTERN.findall(value))
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names)])


class _PageBuilder:
    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.link_sizes: list[int] = []
        self.titles: list[str] = []
        self.open_tags = [""]
        self.open_nodes = [Pattern("page")]
        self.open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        self.pieces: list[str] = []
        self.link_size = 0
        self.in_link = False
        self.control: str | None = None

    def add_text(self, text: str) -> None:
        if self.control is None:
            self.pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            if self.in_link:
                self.link_size += len(self.pieces[-1].strip())

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if is_end:
                self._close(tag)
            else:
                self._open(tag, attributes)
        elif tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _CONTROL_TAGS and self.control in (None, tag):
            self.control = None if is_end or attributes.endswith("/") else tag

    def finish(self) -> Pattern:
        self._end_block()
        while len(self.open_nodes) > 1:
            self._pop()
        page = self.open_nodes[0]
        page.parts = collapse_repeats(page.parts)
        longest_block = max(self.blocks, key=len, default="")
        article_hash = xxhash.xxh32_intdigest("".join([*self.titles, longest_block]))
        for slot in page.slots():
            text = "".join([self.blocks[block] for block in slot.blocks])
            link_chars = sum([self.link_sizes[block] for block in slot.blocks])
            slot.evidence = SlotStats(
                1, len(text), link_chars, xxhash.xxh32_intdigest(text), article_hash
            )
        return page

    def _end_block(self) -> None:
        self.control = None
        if not self.pieces:
            return
        text = "".join(self.pieces)
        # Fast path: the ASCII space is the only printable whitespace, so most blocks skip the split.
        text = (
            text.strip()
            if text.isprintable() and "  " not in text
            else " ".join(text.split())
        )
        if text:
            self.open_nodes[-1].parts.append(Pattern(SLOT, blocks=[len(self.blocks)]))
            self.blocks.append(text)
            self.link_sizes.append(min(self.link_size, len(text)))
            if self.open_tags[-1] == "h1":
                self.titles.append(text)
        self.pieces, self.link_size = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self.open_tags[-1] == "p" or self.open_tags[-1] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        self.open_counts[tag] += 1
        self.open_tags.append(tag)
        self.open_nodes.append(
            Pattern(_build_label(tag, attributes) if attributes else tag)
        )

    def _close(self, tag: str) -> None:
        if self.open_counts[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        """Close the innermost element and return its tag. Elements with no text are dropped."""
        tag = self.open_tags.pop()
        node = self.open_nodes.pop()
        self.open_counts[tag] -= 1
        self.in_link = False
        if node.parts:
            if node.label in _GENERIC_CONTAINER_TAGS:
                node.label += ">" + split_label(node.parts[0].label)[0]
            if len(node.parts) > 1:
                node.parts = collapse_repeats(node.parts)
            self.open_nodes[-1].parts.append(node)
        return tag
