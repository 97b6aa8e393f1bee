"""Parse HTML into a tree of block elements, and align two such trees using simple tree matching."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from math import isqrt
from typing import NamedTuple

import numpy as np

# A layout is a nested tuple `(tag, names, child, ...)`; names are an element's class, id and role. Text is a leaf.
Layout = tuple
TEXT_NODE: Layout = ("#text", "")

# HTML elements grouped by their effect on text flow.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY_START_OF = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY_START_OF |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# Keywords in a class, id or role that indicate boilerplate rather than main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_DEPTH = 100

# These two settings control the time/memory trade-off in tree matching and do not affect the result.
_SIBLING_COUNT_THRESHOLD = 64
_SCORE_CACHE_SIZE = 1 << 18


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with the index of the layout leaf that contains it."""

    leaf: int
    text: str
    link_chars: int


def furniture_words(names: str) -> set[str]:
    return {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)
    } & _BOILERPLATE_NAMES


def flag_boilerplate_leaves(
    layout: Layout, is_boilerplate: bool = False
) -> Iterator[bool]:
    """Yield, for each leaf, whether an ancestor's tag, class, id or role marks it as boilerplate."""
    is_boilerplate = (
        is_boilerplate
        or layout[0] in BOILERPLATE_TAGS
        or bool(layout[1] and furniture_words(layout[1]))
    )
    if layout[0] == TEXT_NODE[0]:
        yield is_boilerplate
    for child in layout[2:]:
        yield from flag_boilerplate_leaves(child, is_boilerplate)


class _Element:
    """An open HTML element. Children with identical layouts, such as list items, are merged."""

    def __init__(self, tag: str, names: str = "", skip_text: bool = False):
        self.tag = tag
        self.names = names
        self.unread = skip_text
        self.children: list[tuple[Layout, list[list[int]]]] = []
        self._latest: dict[Layout, int] = {}

    def add(self, layout: Layout, leaves: list[list[int]]) -> None:
        """Add a child and its block indices per leaf. Containers merge only if adjacent, as their position matters."""
        duplicate_idx = self._latest.get(layout)
        if duplicate_idx is None or (
            layout[0] in CONTAINER_TAGS and duplicate_idx != len(self.children) - 1
        ):
            self._latest[layout] = len(self.children)
            self.children.append((layout, leaves))
        else:
            for blocks, new_blocks in zip(self.children[duplicate_idx][1], leaves):
                blocks += new_blocks

    def closed(self) -> tuple[Layout, list[list[int]]]:
        layout = (self.tag, self.names, *(child for child, _ in self.children))
        return layout, [leaf for _, leaves in self.children for leaf in leaves]


class _TreeBuilder:
    """Builds the layout tree, with browser-style recovery for common cases of unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.open = [_Element("body")]
        self.blocks: list[tuple[str, int]] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def text(self, raw: str) -> None:
        if raw and not self.open[-1].unread:
            # Replace oversized character references: they can exceed Python's int conversion digit limit.
            text = (
                html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) * self._in_link
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self.text(" ")
                self._after_break = True
            return
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in _BLOCK_TAGS:
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _CLOSED_BY_START_OF.get(tag, ()):
                self.close()
            self.end_block()
        elif hidden or tag in _IGNORED_TAGS or (names and furniture_words(names)):
            hidden = not attributes.endswith("/")
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if (hidden or tag in _BLOCK_TAGS) and len(self.open) < _MAX_DEPTH:
            self.open.append(_Element(tag, names, hidden or self.open[-1].unread))

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if any(element.tag == tag for element in self.open):
            while self.close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def close(self) -> str:
        self.end_block()
        element = self.open.pop()
        self._in_link &= element.tag in HEADING_TAGS
        if element.children:
            self.open[-1].add(*element.closed())
        return element.tag

    def end_block(self) -> None:
        if self._pieces and not self.open[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                self.open[-1].add(TEXT_NODE, [[len(self.blocks)]])
                self.blocks.append((text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's names and hidden flag. Digits in ids, usually post or comment numbers, are stripped."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        values.get("class", ""),
        re.sub(r"\d+", "", values.get("id", "")),
        values.get("role", ""),
    ]
    return " ".join(" ".join(names).split()), "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def parse_html(page: str) -> tuple[Layout, list[TextBlock]]:
    """Parse a page into its layout and visible text blocks, in document order. Accepts any string."""
    builder, pos = _TreeBuilder(), 0
    page = page.removeprefix("\ufeff")
    while markup := _MARKUP_PATTERN.search(page, pos):
        builder.text(page[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup[1]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, markup[3])
        elif not markup[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
    builder.text(page[pos:])
    while len(builder.open) > 1:
        builder.close()
    builder.end_block()
    layout, leaves = builder.open[0].closed()
    leaf_by_block = {
        block: leaf for leaf, blocks in enumerate(leaves) for block in blocks
    }
    return layout, [
        TextBlock(leaf_by_block[idx], *block)
        for idx, block in enumerate(builder.blocks)
    ]


Matching = dict[int, tuple[int, "Matching"]]


def _node_label(layout: Layout) -> str:
    return f"{layout[0]}.{re.sub(r'[0-9]+', '', layout[1])}" if layout[1] else layout[0]


@dataclass(frozen=True, eq=False)
class _Shape:
    """A subtree reduced to the labels and structure used for matching. Equal shapes are interned."""

    label: str
    children: tuple[_Shape, ...]
    nodes: int


class _TreeMatcher:
    """Matches two trees without storing state for every sibling pair, since long tables have millions of pairs."""

    def __init__(self) -> None:
        self._shapes: dict[tuple, _Shape] = {}
        self._scores: dict[tuple[_Shape, _Shape], int] = {}

    def shape(self, layout: Layout, label: str) -> _Shape:
        children = tuple(self.shape(child, _node_label(child)) for child in layout[2:])
        if (label, children) not in self._shapes:
            self._shapes[label, children] = _Shape(
                label, children, 1 + sum(child.nodes for child in children)
            )
        return self._shapes[label, children]

    def score(self, first: _Shape, second: _Shape) -> int:
        if first.label != second.label:
            return 0
        if first is second:
            return first.nodes
        if (score := self._scores.get((first, second))) is None:
            row = [0] * (len(second.children) + 1)
            for row in self._rows(first.children, second.children, row):
                pass
            if len(self._scores) >= _SCORE_CACHE_SIZE:
                self._scores.clear()
            score = self._scores[first, second] = int(row[-1]) + 1
        return score

    def matching(self, first: _Shape, second: _Shape) -> Matching:
        left, right = first.children, second.children
        pairs = (
            ((i, i) for i in range(len(left)))
            if first is second
            else list(self._pairs(left, right))
        )
        return {i: (j, self.matching(left[i], right[j])) for i, j in pairs}

    def _rows(
        self, left: Sequence[_Shape], right: Sequence[_Shape], row: Sequence[int]
    ) -> Iterator[Sequence[int]]:
        """Yield the DP rows after `row`, one per node in `left`, with the best score for every prefix of `right`."""
        if len(right) < _SIBLING_COUNT_THRESHOLD:
            for child in left:
                match_scores = [
                    diagonal + self.score(child, right_child)
                    for diagonal, right_child in zip(row, right)
                ]
                yield (
                    row := list(
                        accumulate(map(max, row[1:], match_scores), max, initial=0)
                    )
                )
            return
        shape_ids: dict[_Shape, int] = {}
        right_ids = np.array(
            [shape_ids.setdefault(right_child, len(shape_ids)) for right_child in right]
        )
        for child in left:
            match_scores = (
                row[:-1]
                + np.array([self.score(child, shape) for shape in shape_ids])[right_ids]
            )
            yield (
                row := np.maximum.accumulate(
                    np.append(0, np.maximum(row[1:], match_scores))
                )
            )

    def _pairs(
        self, left: Sequence[_Shape], right: Sequence[_Shape]
    ) -> Iterator[tuple[int, int]]:
        """Yield matched sibling indices in reverse. Stores one DP row per chunk; traceback recomputes the rest."""
        chunk_size = max(isqrt(len(left)), _SIBLING_COUNT_THRESHOLD)
        offsets = range(0, len(left), chunk_size)
        initial_row = [0] * (len(right) + 1)
        checkpoints = [
            initial_row,
            *islice(
                self._rows(left[: max(offsets, default=0)], right, initial_row),
                chunk_size - 1,
                None,
                chunk_size,
            ),
        ]
        j = len(right)
        for offset, row in zip(reversed(offsets), reversed(checkpoints)):
            scores = [row, *self._rows(left[offset : offset + chunk_size], right, row)]
            i = len(scores) - 1
            while i and j:
                if scores[i][j] == scores[i - 1][j]:
                    i -= 1
                elif scores[i][j] == scores[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield offset + i, j


def match_trees(first: Layout, second: Layout) -> tuple[int, Matching]:
    """Find a maximum matching that preserves labels, ancestry and sibling order (simple tree matching; Yang, 1991).

    Returns the pair count and a mapping from each matched child index in `first` to (index in `second`, submatching).
    """
    matcher = _TreeMatcher()
    roots = matcher.shape(first, ""), matcher.shape(second, "")
    return matcher.score(*roots), matcher.matching(*roots)


def slot_paths(layout: Layout, matching: Matching, path: str = "") -> Iterator[str]:
    """Yield each leaf's path in the tree it was matched against. Unmatched nodes use their labels as path segments."""
    if layout[0] == TEXT_NODE[0]:
        yield path
    for idx, child in enumerate(layout[2:]):
        segment, child_matching = matching.get(idx, (_node_label(child), {}))
        yield from slot_paths(child, child_matching, f"{path}/{segment}")
