"""Compute numeric features for each DOM node from the markup and text of the node and its surrounding nodes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from ebbline.llm.batches import lengths_to_offsets
from ebbline.llm.pages.dom import ROOT, TEXT, Page

# The tags and the class, id or role keywords that commonly indicate each semantic role: (tags, attribute keywords).
_ROLES = {
    "article": ("article", "article articlebody entry hentry post story"),
    "main": ("main", "body content main primary prose text"),
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tabs toc toolbar",
    ),
    "header": ("header", "brand hdr head header logo masthead top topbar"),
    "footer": (
        "footer address",
        "bottom colophon contentinfo copyright foot footer ftr legal",
    ),
    "sidebar": (
        "aside",
        "aside complementary rail secondary side sidebar widget widgets",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement advertising banner promo promotion sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "form": (
        "form fieldset search",
        "form login newsletter search signup subscribe subscription",
    ),
    "comments": (
        "",
        "cmt comment comments discussion feedback replies reply respond responses reviews thread",
    ),
    "related": (
        "",
        "more popular recommended related share sharing social tags teaser teasers trending",
    ),
    "byline": ("", "author avatar byline date dateline meta timestamp user"),
}
_STRUCTURAL_TAGS = {
    "root": ROOT,
    "leaf": TEXT,
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dd dt",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "inset": "blockquote pre figure figcaption caption",
}
NODE_CATEGORIES = (*_ROLES, *_STRUCTURAL_TAGS)
BOILERPLATE_SLICE = slice(NODE_CATEGORIES.index("menu"), len(_ROLES))

_CATEGORY_INDEX_BY_TAG = {
    tag: NODE_CATEGORIES.index(name)
    for name, (tags, _) in _ROLES.items()
    for tag in tags.split()
} | {
    tag: NODE_CATEGORIES.index(name)
    for name, tags in _STRUCTURAL_TAGS.items()
    for tag in tags.split()
}
_CATEGORY_INDEX_BY_WORD = {
    word: NODE_CATEGORIES.index(name)
    for name, (_, words) in _ROLES.items()
    for word in words.split()
}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" describe an element's context, not its own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")


class Forest:
    """A batch of pages with a shared node index, supporting vectorised tree aggregations and lookups."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self._pages = pages
        sizes = [len(page) for page in pages]
        self.firsts = lengths_to_offsets(np.array(sizes, np.int64))[:-1]
        self.roots = np.repeat(self.firsts, sizes)
        self.nodes = np.arange(len(self.roots))
        self.parents, self.ends = (
            self.numbers("parents") + self.roots,
            self.numbers("ends") + self.roots,
        )

    def values(self, field_name: str) -> list:
        return list(
            chain.from_iterable(getattr(page, field_name) for page in self._pages)
        )

    def numbers(self, field_name: str) -> np.ndarray:
        return np.array(self.values(field_name), np.int64)

    def marks(self) -> np.ndarray:
        """Return a multi-hot encoding of :data:`NODE_CATEGORIES` for each node, based on its tag and attributes."""
        code_by_key: dict[tuple[str, str], int] = {}
        codes = [
            code_by_key.setdefault(key, len(code_by_key))
            for key in zip(self.values("tags"), self.values("names"))
        ]
        table = np.zeros((len(code_by_key), len(NODE_CATEGORIES) + 1), bool)
        for row, (tag, names) in zip(table, code_by_key):
            words = _WORD_PATTERN.findall(
                _MODIFIER_PATTERN.sub("", f"{tag} {names}" if "-" in tag else names)
            )
            row[
                [
                    _CATEGORY_INDEX_BY_TAG.get(tag, -1),
                    *(_CATEGORY_INDEX_BY_WORD.get(word.lower(), -1) for word in words),
                ]
            ] = True
        return table[codes, :-1]

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes preceding each node in its page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        )

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), falling back to its root."""
        ancestors = np.where(flags, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` within its page. Ties go to the first node."""
        return np.lexsort((-values, self.roots))[self.roots]

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each node's previous and next sibling, or -1 where there is none."""
        next_siblings = np.where(self.ends < self.ends[self.parents], self.ends, -1)
        prev_siblings = np.full(len(next_siblings), -1)
        prev_siblings[next_siblings[next_siblings >= 0]] = self.nodes[
            next_siblings >= 0
        ]
        return prev_siblings, next_siblings


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of shape ``(n_features, n_nodes)``. A node's features depend only on its own page."""
    categories = forest.marks()
    texts = forest.values("texts")
    parents = forest.parents
    is_boilerplate = categories[:, BOILERPLATE_SLICE].any(axis=1)
    own_chars = np.fromiter(map(len, texts), np.int64, len(texts))
    own_prose_chars = own_chars - forest.numbers("link_chars")
    chars = forest.within(own_chars)
    prose_chars = forest.within(own_prose_chars)
    leaves = forest.within(own_chars > 0)
    prose_share = _ratio(prose_chars, prose_chars[forest.roots])
    link_density = _ratio(chars - prose_chars, chars)
    sentences = forest.within(
        np.array([text.endswith((".", "!", "?", "。")) for text in texts])
    )
    is_headline = categories[:, NODE_CATEGORIES.index("headline")]
    headlines = forest.within(is_headline)
    controls = forest.within(forest.numbers("controls"))
    paragraphs = forest.within(categories[:, NODE_CATEGORIES.index("paragraph")])
    tags = forest.within(1 + forest.numbers("inline_tags"))
    density_features = [
        chars,
        prose_share,
        link_density,
        _ratio(chars, tags),
        _ratio(chars, leaves),
        _ratio(sentences, leaves),
    ]
    subtree_features = [
        *density_features,
        leaves,
        _ratio(paragraphs, leaves),
        headlines,
        controls,
    ]

    # An element with boilerplate markup that contains the headline and much of the prose is a page wrapper.
    is_aside = is_boilerplate & ~(
        (headlines > 0) & (paragraphs > 1) & (prose_share > 0.3)
    )
    nearest_boilerplate = forest.nearest(is_boilerplate)
    nearest_landmark = forest.nearest(
        categories[:, : BOILERPLATE_SLICE.start].any(axis=1)
    )
    aside_depth = forest.above(is_aside)
    depth = forest.above(np.ones(len(texts), bool))
    inherited_features = [forest.above(column) for column in categories.T]
    context_features = [
        depth,
        aside_depth,
        np.sign(nearest_landmark - nearest_boilerplate),
        prose_share[nearest_boilerplate],
        headlines[nearest_boilerplate],
        prose_share[nearest_landmark],
    ]

    child_counts = np.bincount(parents, minlength=len(texts))
    neighbour_features = [
        child_counts,
        child_counts[parents],
        _ratio(chars, chars[parents]),
    ]
    for sibling in forest.siblings():
        sibling_metrics = (
            chars,
            link_density,
            is_boilerplate,
            categories[:, NODE_CATEGORIES.index("paragraph")],
            headlines,
        )
        neighbour_features += [
            np.where(sibling >= 0, values[sibling], -1) for values in sibling_metrics
        ]
    for ancestor in (parents, parents[parents]):
        neighbour_features += [
            values[ancestor]
            for values in (prose_share, link_density, leaves, headlines, controls)
        ]

    own_content_chars = own_prose_chars * (aside_depth == 0)
    position_features = [
        _ratio(forest.before(own_chars), chars[forest.roots]),
        forest.before(is_headline),
    ]
    # Exclude boilerplate so that a node's share and position do not depend on the length of the comment section.
    content_chars = forest.within(own_content_chars)
    position_features += [
        _ratio(counts, content_chars[forest.roots])
        for counts in (
            content_chars,
            content_chars[parents],
            forest.before(own_content_chars),
        )
    ]
    for candidate in _find_article_candidates(
        forest, categories, own_content_chars, is_headline * (1 - link_density) * chars
    ):
        in_candidate = (forest.nodes >= candidate) & (
            forest.nodes < forest.ends[candidate]
        )
        contains_candidate = (forest.nodes < candidate) & (forest.ends > candidate)
        position_features += [
            in_candidate,
            contains_candidate,
            np.sign(forest.nodes - candidate),
            np.where(in_candidate, depth - depth[candidate], -1),
        ]
    return np.array(
        [
            *categories.T,
            *subtree_features,
            *inherited_features,
            *context_features,
            *neighbour_features,
            *position_features,
        ],
        np.float32,
    )


def _find_article_candidates(
    forest: Forest,
    categories: np.ndarray,
    prose_chars: np.ndarray,
    headline_chars: np.ndarray,
) -> list[np.ndarray]:
    """Return two candidates: the element with the most prose in its own paragraphs, and the headline's container."""
    paragraph_chars = (
        prose_chars * categories[forest.parents, NODE_CATEGORIES.index("paragraph")]
    )
    densest = forest.best(
        np.bincount(
            forest.parents[forest.parents],
            paragraph_chars + prose_chars / 4,
            len(prose_chars),
        )
    )
    body_chars = forest.within(
        prose_chars
        * (forest.above(categories[:, NODE_CATEGORIES.index("headline")]) == 0)
    )
    return [
        densest,
        forest.nearest(body_chars > 0.15 * body_chars[forest.roots])[
            forest.best(headline_chars)
        ],
    ]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
