"""Parse possibly malformed HTML into a flat tree of element and text nodes in one linear pass.

Nodes are stored in document order, so each subtree is a contiguous range and no recursion is
needed. Comments, scripts, styles and the title are skipped because they are not rendered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that start and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)

_CONTAINER_TAGS = BLOCK_TAGS - {"p"}
# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End tag patterns for elements whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noembed noframes noscript".split()
}
# Elements with optional end tags: tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
# Python rejects integers with thousands of digits. Truncating is safe: no code point has eight.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. ``end`` is its subtree's exclusive end."""

    tag: str
    attributes: str
    text: str
    parent: int
    end: int


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes with the root at index 0. Accepts any string."""
    tree, position = _OpenElements(), 0
    while markup := _MARKUP.search(html, position):
        tree.add_text(html[position : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing:
            tree.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            tree.open(tag, attributes)
    tree.add_text(html[position:])
    tree.close_from(0)
    return tree.nodes


def subtree_hashes(nodes: list[Node]) -> list[int]:
    """Return a positive 63-bit hash of each subtree's tags and words, or 0 if it has no words.

    Attributes and spacing are ignored, so a menu hashes the same whichever entry is marked active.
    """
    hashes = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        content = (
            (node.tag if hashes[index] else "")
            if node.tag
            else " ".join(node.text.split())
        )
        if content:
            hashes[index] = xxhash.xxh3_64_intdigest(content, hashes[index]) >> 1 | 1
            parent_hash = xxhash.xxh3_64_intdigest(
                hashes[index].to_bytes(8), hashes[node.parent]
            )
            hashes[node.parent] = parent_hash >> 1 | 1
    return hashes


class _OpenElements:
    """Parser state: the nodes parsed so far and the stack of open elements, also indexed by tag."""

    def __init__(self) -> None:
        self.nodes = [Node("#root", "", "", 0, 1)]
        self._stack = [0]
        self._by_tag: dict[str, list[int]] = defaultdict(list, {"#root": [0]})

    def add_text(self, text: str) -> None:
        if text:
            self._add("", "", unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br" and self._by_tag["p"]:
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = (
                self._innermost(tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_index > scope_index:
                self.close_from(close_index)
        index = self._add(tag, attributes, "")
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._stack.append(index)
            self._by_tag[tag].append(index)

    def close(self, tag: str) -> None:
        """Handle an end tag. Unmatched block tags add a break; inline tags close no container."""
        if not self._by_tag[tag]:
            if tag in BLOCK_TAGS:
                self._add("br", "", "")
        elif (
            tag in BLOCK_TAGS or self.nodes[self._stack[-1]].tag not in _CONTAINER_TAGS
        ):
            self.close_from(self._by_tag[tag][-1])

    def close_from(self, index: int) -> None:
        while self._stack and self._stack[-1] >= index:
            node = self.nodes[self._stack.pop()]
            node.end = len(self.nodes)
            self._by_tag[node.tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._by_tag[tag][-1] for tag in tags if self._by_tag[tag]), default=0
        )

    def _add(self, tag: str, attributes: str, text: str) -> int:
        index = len(self.nodes)
        self.nodes.append(Node(tag, attributes, text, self._stack[-1], index + 1))
        return index
