"""Identify the layout slots that contain the main article, using statistics from the host's pages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from shelfcast.llm.dom import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    TEXT_NODE,
    Layout,
    furniture_words,
)

_ARTICLE_NAMES = ("article", "entry", "post", "story")
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
_LEAD_TAGS = HEADING_TAGS | {"p"}

_MENU_LINK_DENSITY = 0.7
_MAIN_SHARE = 0.6
_OWN_TEXT_SHARE = 0.25
# Constant text in a slot that appears on few pages is more likely duplicated content than template boilerplate.
_TEMPLATE_SLOT_SHARE = 0.3


class SlotStats(NamedTuple):
    """Statistics for one slot across a host's pages, including page count and variable non-link text per page."""

    pages: int
    prose: float
    link_share: float
    constants: list[int]


class _Node:
    def __init__(self, layout: Layout, slots: Iterator[tuple[int, SlotStats]]):
        self.tag, self.names = layout[:2]
        self.children = [_Node(child, slots) for child in layout[2:]]
        self.leaf, self.slot = next(slots) if self.tag == TEXT_NODE[0] else (None, None)

    def walk(self) -> Iterator[_Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def prose(self) -> float:
        return sum(node.slot.prose for node in self.walk() if node.slot)

    def has_headline(self) -> bool:
        return any(node.tag == "h1" and node.prose() >= 1 for node in self.walk())

    def strip_furniture(self, page_prose: float, in_article: bool = False) -> None:
        """Remove link lists and elements whose markup identifies them as boilerplate."""
        in_article |= self.tag in ("article", "main")
        self.children = [
            child
            for child in self.children
            if not child._is_furniture(self, page_prose, in_article)
        ]
        for child in self.children:
            child.strip_furniture(page_prose, in_article)

    def _is_furniture(self, parent: _Node, page_prose: float, in_article: bool) -> bool:
        if self.slot:
            is_title = parent.tag == "h1" or (in_article and parent.tag in HEADING_TAGS)
            return self.slot.link_share > _MENU_LINK_DENSITY and not is_title
        boilerplate_markers = furniture_words(self.names) | (
            {self.tag} & BOILERPLATE_TAGS
        )
        article_names = [
            name
            for name in self.names.split()
            if any(word in name.lower() for word in _ARTICLE_NAMES)
        ]
        if boilerplate_markers == {"header"}:
            has_variable_headline = self.has_headline() and all(
                node.slot.pages > 1 for node in self.walk() if node.slot
            )
            return not (in_article or article_names or has_variable_headline)
        if not boilerplate_markers or self.tag in BOILERPLATE_TAGS - {"form"}:
            return bool(boilerplate_markers)
        # A form can wrap an entire page, and an element named like "post has-sidebar" can wrap an entire article.
        contains_article = self.has_headline() or any(
            node.tag == "main" for node in self.walk()
        )
        if contains_article and (
            self.tag in ("article", "main") or self.prose() > page_prose / 2
        ):
            return False
        has_article_name = (
            not all(map(furniture_words, article_names))
            and not boilerplate_markers & _COMMENT_NAMES
        )
        return not (has_article_name and self.prose() >= _OWN_TEXT_SHARE * page_prose)


def _find_main_region(root: _Node) -> _Node:
    """Return the main `<article>` element, falling back to the smallest element with the headline and body text."""
    article_nodes = [node for node in root.walk() if node.tag == "article"]
    article = max(
        article_nodes,
        key=lambda node: (node.has_headline(), node.prose()),
        default=None,
    )
    if article and (
        article.has_headline() or article.prose() >= _OWN_TEXT_SHARE * root.prose()
    ):
        return article
    region = next((node for node in root.walk() if node.tag == "main"), root)
    while child := _find_article_child(region):
        region = child
    return region


def _find_article_child(region: _Node) -> _Node | None:
    """Return the child containing the full article (a headline with body text, or most of the text), if any."""
    containers = sorted(
        (child for child in region.children if child.tag in CONTAINER_TAGS),
        key=_Node.prose,
        reverse=True,
    )
    for child in containers:
        heading_prose = sum(
            node.prose() for node in child.walk() if node.tag in HEADING_TAGS
        )
        if (
            child.has_headline()
            and child.prose() - heading_prose >= _OWN_TEXT_SHARE * region.prose()
        ):
            return child
    if not containers or containers[0].prose() < _MAIN_SHARE * region.prose():
        return None
    siblings = (
        child
        for child in region.children
        if child is not containers[0] and child.prose() >= 1
    )
    if containers[0].has_headline() or not any(
        child.has_headline() or child.tag in _LEAD_TAGS for child in siblings
    ):
        return containers[0]
    return None


def build_content_rules(
    layout: Layout, slots: Sequence[SlotStats]
) -> list[list[int] | None]:
    """Return the hashes of each leaf's template text, or None for leaves outside the article."""
    root = _Node(layout, enumerate(slots))
    root.strip_furniture(root.prose())
    content_leaves = {node.leaf for node in _find_main_region(root).walk()}
    min_pages = _TEMPLATE_SLOT_SHARE * max((slot.pages for slot in slots), default=0)
    return [
        (
            (slot.constants if slot.pages >= min_pages else [])
            if leaf in content_leaves
            else None
        )
        for leaf, slot in enumerate(slots)
    ]
