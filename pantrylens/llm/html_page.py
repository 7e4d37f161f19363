"""Subtree hashing for template detection and main text extraction for a single web page.

Frequency counts only detect repeated content. They miss rotating ads, user comments and the
boilerplate of single-page sites, so elements whose markup identifies them as such are removed too.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from enum import Enum
from functools import lru_cache

import xxhash

from pantrylens.llm.html_tree import BLOCK_TAGS, HEADINGS, parse, subtree_hashes

# Tags and ARIA roles of elements that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Words in a class or id that suggest boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Elements that contain body text, as opposed to layout elements.
_PROSE_TAGS = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
}
_LINK_LIST_TAGS = frozenset({"div", "section", "ul", "ol", "table", "td", "center"})

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Names such as "has-sidebar" or "tag-cookies" describe the article rather than the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _Role(Enum):
    PLAIN = "plain"
    MAIN = "main"
    ARTICLE = "article"
    HEADER = "header"
    SUSPECT = "suspect"
    FURNITURE = "furniture"


_CONTENT_ROLES = (_Role.MAIN, _Role.ARTICLE)


class Page:
    """A parsed page whose subtrees are pruned in successive passes."""

    def __init__(self, html: str) -> None:
        self._nodes = parse(html)
        self._hashes = subtree_hashes(self._nodes)
        self._roles = [_get_role(node.tag, node.attributes) for node in self._nodes]
        self._removed = [role is _Role.FURNITURE for role in self._roles]
        self._declared = self._inherited(
            [role in _CONTENT_ROLES for role in self._roles]
        )
        self._remove_suspects()

    def subtrees(self) -> set[int]:
        """Return the subtree hashes of the block elements that contain text."""
        return {
            self._hashes[i] for i in self._walk() if self._nodes[i].tag in BLOCK_TAGS
        } - {0}

    def fingerprint(self) -> int:
        """Return a content hash for deduplicating pages, ignoring the surrounding boilerplate."""
        texts = (
            i
            for root in self._articles()
            for i in self._walk(root)
            if self._nodes[i].text
        )
        return (
            xxhash.xxh3_64_intdigest(
                b"".join(self._hashes[i].to_bytes(8) for i in texts)
            )
            >> 1
        )

    def main_text(self, frequent: Container[int], pervasive: Container[int]) -> str:
        """Remove the site's template subtrees and return the article text, one block per line.

        ``frequent`` subtrees are removed except in body text, where a line can legitimately repeat
        across articles. ``pervasive`` ones are removed there too. If no text would remain, the page
        is treated as a near-duplicate rather than all template, and only boilerplate is removed.
        """
        previously_removed = list(self._removed)
        self._remove_template(frequent, pervasive)
        if not self._sizes()[0]:
            self._removed = previously_removed
        self._remove_link_lists()
        return "\n".join(
            block for root in self._articles() for block in self._blocks(root)
        )

    def _remove_suspects(self) -> None:
        """Remove headers, forms and boilerplate-named elements unless they wrap the article."""
        nodes, roles = self._nodes, self._roles
        sizes = self._sizes()
        main_counts = self._totals([role is _Role.MAIN for role in roles])
        article_counts = self._totals([role is _Role.ARTICLE for role in roles])
        h1_counts = self._totals([node.tag == "h1" for node in nodes])
        for index, role in enumerate(roles):
            if role is _Role.SUSPECT or (
                role is _Role.HEADER and not self._declared[index]
            ):
                has_body = article_counts[index] or 2 * sizes[index] > sizes[0]
                has_title = h1_counts[index] or (
                    nodes[index].tag == "form" and not h1_counts[0]
                )
                self._removed[index] = not (
                    main_counts[index] or (has_title and has_body)
                )

    def _remove_template(
        self, frequent: Container[int], pervasive: Container[int]
    ) -> None:
        nodes, hashes = self._nodes, self._hashes
        blocks = [
            index
            for index in self._walk()
            if nodes[index].tag in BLOCK_TAGS and hashes[index]
        ]
        infrequent = [index for index in blocks if hashes[index] not in frequent]
        prose_parents = {
            nodes[i].parent for i in infrequent if nodes[i].tag in _PROSE_TAGS
        }
        in_article = self._inherited([role is _Role.ARTICLE for role in self._roles])
        for index in blocks:
            node = nodes[index]
            is_prose = in_article[index] or (
                node.tag in _PROSE_TAGS and node.parent in prose_parents
            )
            self._removed[index] = hashes[index] in (
                pervasive if is_prose else frequent
            )

    def _remove_link_lists(self) -> None:
        """Remove containers with high link density, except inside article elements."""
        nodes, sizes = self._nodes, self._sizes()
        in_article = self._inherited([role is _Role.ARTICLE for role in self._roles])
        in_link = self._inherited([node.tag == "a" for node in nodes])
        link_counts = self._totals([node.tag == "a" for node in nodes])
        link_sizes = self._totals(
            [len(node.text.strip()) * in_link[i] for i, node in enumerate(nodes)]
        )
        for index, node in enumerate(nodes):
            if (
                node.tag in _LINK_LIST_TAGS
                and not in_article[index]
                and link_counts[index] > 1
            ):
                self._removed[index] |= 4 * link_sizes[index] >= 3 * sizes[index]

    def _articles(self) -> list[int]:
        """Return the main content roots: article elements, or else the headline's container."""
        nodes, sizes = self._nodes, self._sizes()
        non_empty = [index for index in self._walk() if sizes[index]]
        h1_counts = self._totals([node.tag == "h1" for node in nodes])
        in_article = self._inherited([role is _Role.ARTICLE for role in self._roles])
        articles = [
            i for i in non_empty if in_article[i] and not in_article[nodes[i].parent]
        ]
        if titled_articles := [index for index in articles if h1_counts[index]]:
            return titled_articles
        root = next(
            (index for index in non_empty if self._roles[index] is _Role.MAIN), 0
        )
        headline = next(
            (i for i in self._walk(root) if nodes[i].tag == "h1" and sizes[i]), None
        )
        if 5 * sum(sizes[index] for index in articles) > sizes[root]:
            return articles if headline is None else sorted([headline, *articles])
        if headline is None:
            return [root]
        container = headline
        body_size = sizes[root] - sizes[headline]
        while (
            container != root
            and 5 * (sizes[container] - sizes[headline]) < 2 * body_size
        ):
            container = nodes[container].parent
        return [container]

    def _blocks(self, root: int) -> Iterator[str]:
        """Return the text under ``root``, split at block element boundaries."""
        segments, block_ends, index = [[]], [], root
        while index < self._nodes[root].end:
            node = self._nodes[index]
            while block_ends and block_ends[-1] <= index:
                block_ends.pop()
                segments.append([])
            if node.tag in BLOCK_TAGS:
                block_ends.append(node.end)
                segments.append([])
            segments[-1].append(node.text)
            index = node.end if self._removed[index] else index + 1
        return filter(
            None, (" ".join("".join(segment).split()) for segment in segments)
        )

    def _walk(self, root: int = 0) -> Iterator[int]:
        """Yield a subtree's node indices in document order, skipping removed subtrees."""
        index, end = root, self._nodes[root].end
        while index < end:
            if self._removed[index]:
                index = self._nodes[index].end
            else:
                yield index
                index += 1

    def _sizes(self) -> list[int]:
        return self._totals([len(node.text.strip()) for node in self._nodes])

    def _totals(self, values: list[int]) -> list[int]:
        """Add each node's value to its ancestors in place, stopping at removed nodes."""
        for index in range(len(values) - 1, 0, -1):
            if values[index] and not self._removed[index]:
                values[self._nodes[index].parent] += values[index]
        return values

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each node's flag to its descendants in place."""
        for index, node in enumerate(self._nodes):
            if flags[node.parent]:
                flags[index] = True
        return flags


def _get_role(tag: str, attributes: str) -> _Role:
    """Classify an element by its own markup. Short start tags repeat often, so they are cached."""
    return (_infer_role if len(attributes) < 200 else _infer_role.__wrapped__)(
        tag, attributes
    )


@lru_cache(maxsize=4096)
def _infer_role(tag: str, attributes: str) -> _Role:
    if tag in ("html", "body"):
        return _Role.PLAIN
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    aria_role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES or is_hidden:
        return _Role.FURNITURE
    if "main" in (tag, aria_role):
        return _Role.MAIN
    # Avoid false positives: a heading's id mirrors its text, and a code span may be named "comment".
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}"
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    if (
        tag == "form"
        or (tag in BLOCK_TAGS or tag == "ins")
        and words & _BOILERPLATE_WORDS
    ):
        return _Role.SUSPECT
    if "article" in (tag, aria_role) or attrs.get("itemprop") == "articleBody":
        return _Role.ARTICLE
    is_header = tag == "header" or words - {"site", "page"} == {"header"}
    return _Role.HEADER if is_header else _Role.PLAIN
