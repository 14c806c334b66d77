"""Parse possibly malformed HTML into a block-level DOM tree and extract node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Maps each node role to the tags and the class, id or role keywords that indicate it.
ROLES = {
    "text": ("", ""),
    "paragraph": ("p pre blockquote figure figcaption", ""),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "list": ("ul ol li dl dt dd", ""),
    "table": ("table caption thead tbody tfoot tr td th", ""),
    "article": ("article", "article articlebody post entry story"),
    "content": ("main", "main content body text prose"),
    "header": ("header", "header head hdr masthead top topbar logo brand"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
    ),
    "footer": ("footer", "footer foot ftr bottom contentinfo copyright legal colophon"),
    "sidebar": ("aside", "aside side sidebar widget rail complementary"),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr banner alert popup modal dialog",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo",
    ),
    "teaser": (
        "",
        "related recommended popular trending share sharing social tags teaser",
    ),
    "form": ("form fieldset label", "form search login signup subscribe newsletter"),
    "comment": (
        "",
        "comment comments reply replies respond responses discussion disqus thread",
    ),
    "invisible": ("template svg select button object canvas audio video", ""),
}
ROLE_BITS = {role: 1 << position for position, role in enumerate(ROLES)}
BOILERPLATE_MASK = sum(
    map(ROLE_BITS.get, "menu footer sidebar notice advert teaser form comment".split())
)

_TAG_ROLES = dict.fromkeys(
    "div section center address details summary hgroup".split(), 0
) | {tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()}
_WORD_ROLES = {
    word: ROLE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}
# Break tags separate text blocks without creating a node; void tags never have content.
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    tag: group for group in [{"li"}, {"dt", "dd"}, {"td", "th"}] for tag in group
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Nodes(NamedTuple):
    """The block elements and text nodes of a batch of pages, in document order.

    A node's subtree spans from its own index up to `end` (exclusive). A page's root is its own
    `parent`. Only leaves have `text`. `roles`, `above` and `below` are `ROLE_BITS` bitmasks for
    the node, its ancestors and its descendants respectively.
    """

    text: list[str]
    page: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    roles: np.ndarray
    above: np.ndarray
    below: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray


class _NodeBuilder:
    """Builds the columns of `Nodes` from a stream of tags and text."""

    def __init__(self):
        self.rows, self.texts = [], []
        self._open = []
        self._open_tags = Counter()
        self._known_attributes = {}
        self._parts = []
        self._link_chars = 0
        self._inline_tags = 0
        self._link_depth = 0

    def add_page(self, page: int, html: str) -> None:
        self._open = [("", len(self.rows))]
        self.rows.append([page, len(self.rows), 0, 0, 0, 0, 0, 0, 0])
        self.texts.append("")
        tokens = _MARKUP.split(html) + 4 * [None]
        for text, _, closing, tag, attributes in zip(*5 * [iter(tokens)]):
            if text:
                self._add_text(text)
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        self._parts.append(
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            return self._flush()
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if attributes not in self._known_attributes:
            self._known_attributes[attributes] = _attribute_roles(attributes)
        roles = self._known_attributes[attributes] | _TAG_ROLES.get(tag, 0)
        if (
            tag in _TAG_ROLES
            or self._open_tags[tag]
            or roles & (BOILERPLATE_MASK | ROLE_BITS["invisible"])
        ):
            self._flush()
            if tag in _TAG_ROLES and not roles & ROLE_BITS["invisible"]:
                while self._open[-1][0] == "p" or self._open[-1][
                    0
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
            self._open.append((tag, self._add_node(roles, "")))
            self._open_tags[tag] += 1
        else:
            self._inline_tags += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in _TAG_ROLES or tag in _BREAK_TAGS:
            self._flush()

    def _add_node(self, roles: int, text: str) -> int:
        node, parent = len(self.rows), self._open[-1][1]
        page, _, _, depth, parent_roles, ancestor_roles, *_ = self.rows[parent]
        counts = [min(self._link_chars, len(text)), self._inline_tags]
        ancestor_roles |= parent_roles
        self.rows.append(
            [page, parent, node + 1, depth + 1, roles, ancestor_roles, 0, *counts]
        )
        self.texts.append(text)
        return node

    def _flush(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add_node(ROLE_BITS["text"], text)
            self._parts = []
        self._link_chars = self._inline_tags = 0

    def _close(self) -> str:
        self._flush()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        row = self.rows[node]
        row[_END] = len(self.rows)
        self.rows[row[_PARENT]][_BELOW] |= row[_ROLES] | row[_BELOW]
        return tag


_PARENT, _END, _ROLES, _BELOW = map(
    Nodes._fields[1:].index, ["parent", "end", "roles", "below"]
)


def _attribute_roles(attributes: str) -> int:
    roles = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_PART.findall(value):
                roles |= _WORD_ROLES.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            roles |= ROLE_BITS["invisible"]
    return roles


def parse(pages: Iterable[str]) -> Nodes:
    """Parse one or more HTML pages into nodes, discarding scripts, styles and comments."""
    builder = _NodeBuilder()
    for page, html in enumerate(pages):
        builder.add_page(page, html)
    return Nodes(builder.texts, *np.array(builder.rows, dtype="int64").T)


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node's subtree."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def extract_features(nodes: Nodes) -> np.ndarray:
    """Build one feature row per node: subtree density, depth, position, siblings and roles."""
    index = np.arange(len(nodes.text))
    parent = nodes.parent
    root = np.flatnonzero(parent == index)[nodes.page]
    node_chars = np.array([len(text) for text in nodes.text])
    chars = subtree_sums(nodes, node_chars)
    blocks = subtree_sums(nodes, node_chars > 0)
    link_chars = subtree_sums(nodes, nodes.link_chars)
    sentences = subtree_sums(
        nodes, [text.endswith((".", "!", "?")) for text in nodes.text]
    )
    link_density = link_chars / (chars + 1)
    page_ratio = (chars - link_chars) / (chars - link_chars + 1)[root]
    mean_block_length = chars / np.maximum(blocks, 1)
    chars_before = np.cumsum(node_chars) - node_chars
    titles_before = np.cumsum(nodes.roles & ROLE_BITS["title"] > 0)

    is_child = parent != index
    sibling_count = np.bincount(parent[is_child], minlength=len(index))[parent]
    max_child_chars = np.zeros(len(index), dtype="int64")
    np.maximum.at(max_child_chars, parent[is_child], chars[is_child])
    has_next = nodes.end < nodes.end[parent]
    next_chars, previous_chars = np.full((2, len(index)), -1)
    next_chars[has_next] = chars[nodes.end[has_next]]
    previous_chars[nodes.end[has_next]] = chars[has_next]

    has_title = nodes.below & ROLE_BITS["title"] > 0
    # A form or a class like "with-sidebar" does not signal boilerplate if it wraps the whole page.
    may_wrap = nodes.roles & (ROLE_BITS["form"] | ROLE_BITS["sidebar"]) > 0
    is_wrapper = (has_title & (page_ratio > 0.5)) | (may_wrap & (chars == chars[root]))
    in_boilerplate = subtree_mask(
        nodes, (nodes.roles & BOILERPLATE_MASK > 0) & ~is_wrapper
    )
    # Likely article containers: most text in direct children, or the nearest ancestor of a title.
    is_single_block = is_child & (blocks == 1) & ~in_boilerplate
    direct_chars = np.bincount(
        parent, (chars - link_chars) * is_single_block, len(index)
    )
    max_direct = np.maximum.reduceat(direct_chars, np.flatnonzero(~is_child))[
        nodes.page
    ]
    titled = has_title & (blocks > 1)
    titled &= np.bincount(parent, titled & is_child, len(index)) == 0
    titled_ratio = np.maximum.reduceat(page_ratio * titled, np.flatnonzero(~is_child))[
        nodes.page
    ]
    # Comments and side boxes start with a short line (an author or caption) and have no title.
    first_leaf = np.minimum.accumulate(
        np.where(node_chars > 0, index, index[-1])[::-1]
    )[::-1]
    first_block_chars = node_chars[first_leaf] * (blocks > 0)
    is_box = (
        (first_block_chars < 20)
        & (blocks > 1)
        & ~has_title
        & (nodes.roles == 0)
        & is_child
    )

    landmarks = [ROLE_BITS["title"], ROLE_BITS["article"], ROLE_BITS["content"]]
    grandparent = parent[parent]
    columns = [
        chars,
        blocks,
        chars / subtree_sums(nodes, nodes.inline_tags + 1),
        sentences / np.maximum(blocks, 1),
        *(
            metric[node_ids]
            for metric in (
                link_density,
                page_ratio,
                mean_block_length,
                first_block_chars,
            )
            for node_ids in (index, parent, grandparent)
        ),
        nodes.depth,
        (chars_before - chars_before[root]) / (chars[root] + 1),
        titles_before > titles_before[root],
        sibling_count,
        chars / (max_child_chars[parent] + 1),
        chars / (chars[parent] + 1),
        previous_chars,
        next_chars,
        *(nodes.roles & bits > 0 for bits in [BOILERPLATE_MASK, *ROLE_BITS.values()]),
        *(
            (nodes.roles | nodes.above) & bits > 0
            for bits in [BOILERPLATE_MASK, *ROLE_BITS.values()]
        ),
        *(
            nodes.below[node_ids] & bit > 0
            for bit in landmarks
            for node_ids in (index, parent, root)
        ),
        has_title[grandparent],
        in_boilerplate,
        subtree_mask(
            nodes, (nodes.below & ROLE_BITS["form"] > 0) & (blocks < 6) & ~has_title
        ),
        *(
            subtree_mask(nodes, mask) & ~in_boilerplate
            for mask in (
                direct_chars == max_direct,
                titled & (page_ratio == titled_ratio),
                is_box,
            )
        ),
        titled_ratio,
    ]
    return np.array(columns, dtype="float32").T


def subtree_mask(nodes: Nodes, selected: np.ndarray) -> np.ndarray:
    """Return a mask of the selected nodes and all their descendants."""
    return np.maximum.accumulate(nodes.end * selected) > np.arange(len(selected))
