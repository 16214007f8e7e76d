"""Generate labelled synthetic page layouts to train the extractor on cases that crawled markup cannot label.

Each layout surrounds an article with a random selection of menus, notices, adverts, sidebars, forms and comments.
A site identifies its sections by semantic tags, by descriptive class names, or not at all. The extractor uses no
lexical features, so all text is filler of a plausible length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from random import Random

from ebbline.llm.pages.dom import ROOT, TEXT, Page

# Typical markup for each page section: (semantic tags, class names).
_MARKUP_BY_ROLE = {
    "article": (
        "article article article main",
        "post entry-content story article-body content main-content text",
    ),
    "main": ("main", "main content page-body primary"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead top-bar"),
    "footer": ("footer", "footer site-footer bottom copyright post-footer"),
    "sidebar": ("aside", "sidebar widget side-rail"),
    "advert": ("aside", "ad advert ad-text sponsored-content promo banner"),
    "notice": ("dialog aside", "cookie-notice consent alert popup-content"),
    "form": ("form", "newsletter search login subscribe"),
    "comments": ("", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment comment-body reply post"),
    "related": ("aside nav", "related related-posts share-bar more-stories tags"),
    "byline": ("address footer", "byline entry-meta author"),
}
_NEUTRAL_NAMES = ("", "", "row", "box", "wrap", "c7")
_LAYOUT_NAMES = (
    "",
    "",
    "",
    "container",
    "site-content",
    "layout sidebar-right",
    "page nav-closed",
)


@dataclass
class _Node:
    tag: str
    children: list[_Node] = field(default_factory=list)
    names: str = ""
    text: str = ""
    link_chars: int = 0
    inline: int = 0
    controls: int = 0
    is_main: bool | None = None


def generate_synthetic_page(rng: Random) -> tuple[Page, list[bool]]:
    """Return a random page and a label for each node indicating whether it is main text."""
    page, labels = Page(), []

    def add_subtree(node: _Node, parent: int, parent_label: bool) -> None:
        index = page.add(
            parent, node.tag, node.names, node.text, node.link_chars, node.inline
        )
        labels.append(parent_label if node.is_main is None else node.is_main)
        for child in node.children:
            add_subtree(child, index, labels[index])
        page.controls[index], page.ends[index] = node.controls, len(page)

    add_subtree(_SiteGenerator(rng).page(), 0, False)
    return page, labels


class _SiteGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._semantic, self._named = rng.choice(
            [(0.9, 0.9), (0.9, 0.4), (0.4, 0.9), (0, 0.95), (0, 0.6), (0, 0)]
        )
        self._div_paragraphs = rng.choice([0, 0, 0, 0, 0.1, 0.1, 0.3, 1])
        self._headline_tag = "h2" if self._chance(0.2) else "h1"
        self._typical_length = rng.uniform(4.6, 6.2)

    def page(self) -> _Node:
        headline = self._block(self._headline_tag, 8, 90, sentence=0.3)
        headline.is_main, is_headline_detached = True, self._chance(0.12)
        article = self._article(
            [] if is_headline_detached or self._chance(0.08) else [headline]
        )
        trailing = self._some(
            0.35,
            self._related,
            self._comments,
            self._comments,
            self._advert,
            self._form,
        )
        content = [
            *self._some(0.15, self._menu, self._advert),
            *[headline] * is_headline_detached,
            *self._perhaps_bare(article),
        ]
        if self._chance(0.5):
            content = [self._part("main", content + trailing)]
            trailing = []
        elif self._chance(0.3):
            content = [self._part("main", content)]
        columns = [
            *self._some(0.2, self._sidebar),
            *content,
            *self._some(0.4, self._sidebar),
        ]
        for thread in self._some(0.12, self._long_thread, marked=True):
            columns.insert(self._random.choice([0, len(columns)]), thread)
        if self._chance(0.08):
            columns = [
                _Node(
                    "table",
                    [_Node("tr", [_Node("td", [column]) for column in columns])],
                )
            ]
        top = self._some(0.6, self._header, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        bottom = self._some(0.9, self._footer) + self._some(0.15, self._notice)
        body = self._wrapped(
            top + self._wrapped(columns, names=_LAYOUT_NAMES) + trailing + bottom,
            names=_LAYOUT_NAMES,
        )
        return _Node(
            ROOT, [_Node("form", body, controls=2)] if self._chance(0.03) else body
        )

    def _article(self, headline: list[_Node]) -> _Node:
        body = [self._paragraph()]
        for _ in range(int(self._random.lognormvariate(1.3, 0.9))):
            body += [self._inset()] * self._chance(0.2) + [self._paragraph()]
            body += self._some(
                0.03, self._advert, self._related, self._form, marked=True
            )
        if self._chance(0.12):
            body = [
                _Node(self._random.choice(["section", "div"]), body[i : i + 3])
                for i in range(0, len(body), 3)
            ]
        if self._chance(0.25):
            body = [_Node("div", body, self._name("article"))]
        leading = headline + self._some(0.2, self._byline, marked=True)
        if headline and self._chance(self._semantic / 4):
            leading = [_Node("header", leading)]
        trailing = self._some(
            0.1,
            self._related,
            self._footer,
            self._comments,
            self._sidebar,
            self._notice,
            marked=True,
        )
        article = self._part("article", leading + body + trailing)
        article.is_main = True
        return article

    def _perhaps_bare(self, article: _Node) -> list[_Node]:
        """Return the article, or occasionally its children without the wrapper element."""
        if not self._chance(0.06):
            return [article]
        return [
            replace(child, is_main=child.is_main is not False)
            for child in article.children
        ]

    def _paragraph(self) -> _Node:
        length = int(self._random.lognormvariate(self._typical_length, 1)) + 2
        leaf = self._leaf(
            self._random.randint(2, 30) if self._chance(0.08) else length, sentence=0.85
        )
        if self._chance(0.25):
            leaf.link_chars, leaf.inline = (
                min(len(leaf.text), int(self._random.expovariate(1 / 20))),
                2,
            )
        return (
            leaf
            if self._chance(0.02)
            else _Node("div" if self._chance(self._div_paragraphs) else "p", [leaf])
        )

    def _inset(self) -> _Node:
        max_length = self._random.choice([40, 250])
        rows = self._several(
            2,
            3,
            lambda: _Node(
                "tr", self._several(2, 3, lambda: self._block("td", 2, 40, 0.1))
            ),
        )
        choices = [
            self._block(self._random.choice(["h2", "h3"]), 5, 70, sentence=0.2),
            _Node(
                "ul", self._several(2, 5, lambda: self._block("li", 2, max_length, 0.4))
            ),
            _Node("blockquote", self._blurb(600)),
            self._block("pre", 20, 400, sentence=0.3),
            _Node("figure", [self._block("figcaption", 15, 120)]),
            _Node("table", rows),
        ]
        return self._random.choices(choices, [8, 4, 3, 1, 1, 1])[0]

    def _links(self, max_length: int) -> list[_Node]:
        if self._chance(0.3):
            count = self._random.randint(2, 8)
            leaf = self._leaf(count * self._random.randint(5, max_length), sentence=0.1)
            leaf.link_chars, leaf.inline = (
                int(len(leaf.text) * self._random.uniform(0.65, 1)),
                count,
            )
            return [leaf if self._chance(0.7) else _Node("p", [leaf])]
        tag = self._random.choice(["li", "li", "li", "div", "p"])
        items = self._several(
            2, 6, lambda: self._block(tag, 2, max_length, sentence=0.15, is_link=True)
        )
        return [_Node("ul", items)] if tag == "li" else items

    def _blurb(self, max_length: int) -> list[_Node]:
        block = self._block("p", 15, max_length)
        return [block] if self._chance(0.5) else block.children

    def _title(self) -> list[_Node]:
        return [
            self._block(self._random.choice(["h2", "h3", "h4"]), 5, 30, sentence=0.1)
        ] * self._chance(0.6)

    def _menu(self) -> _Node:
        return self._part("menu", self._links(18))

    def _header(self) -> _Node:
        tag = self._random.choice(
            ["div", "div", "p", "h1"]
            if self._headline_tag == "h1"
            else ["div", "h1", "h1"]
        )
        brand = self._block(tag, 5, 30, sentence=0.05, is_link=self._chance(0.5))
        tagline = self._blurb(90) * self._chance(0.4)
        return self._part(
            "header", [brand, *tagline, *self._some(0.4, self._menu, self._form)]
        )

    def _footer(self) -> _Node:
        blurbs = (
            self._several(1, 2, lambda: self._block("p", 15, 300))
            if self._chance(0.4)
            else self._blurb(250)
        )
        return self._part("footer", self._links(20) * self._chance(0.5) + blurbs)

    def _sidebar(self) -> _Node:
        paragraphs = self._several(0, 2, lambda: self._block("p", 30, 400))
        links = self._links(60) * (not paragraphs or self._chance(0.7))
        return self._part(
            "sidebar",
            self._title()
            + paragraphs
            + links
            + self._some(0.2, self._advert, self._form),
        )

    def _advert(self) -> _Node:
        return self._part(
            "advert",
            self._blurb(200)
            + [self._block("div", 5, 40, 0, is_link=True)] * self._chance(0.3),
        )

    def _notice(self) -> _Node:
        return self._part(
            "notice", self._blurb(400), controls=self._random.randint(0, 2)
        )

    def _form(self) -> _Node:
        form = _Node(
            "form", self._blurb(160), controls=self._random.randint(1, 4), is_main=False
        )
        return form if self._chance(0.5) else self._part("form", [*self._title(), form])

    def _byline(self) -> _Node:
        return self._part(
            "byline", [self._leaf(self._random.randint(8, 60), sentence=0.05)]
        )

    def _related(self) -> _Node:
        def make_teaser() -> _Node:
            children = [
                self._block("h3", 15, 70, 0.2, is_link=True),
                self._block("p", 40, 220),
            ]
            return _Node(
                "article" if self._chance(self._semantic / 2) else "div", children
            )

        entries = (
            self._several(2, 4, make_teaser) if self._chance(0.3) else self._links(70)
        )
        return self._part("related", self._title() + entries)

    def _long_thread(self) -> _Node:
        return self._comments(8, 40)

    def _comments(self, min_count: int = 1, max_count: int = 6) -> _Node:
        template = self._part("comment", [])
        use_list = self._chance(0.25)
        has_author = self._chance(0.8)
        author_tag = self._random.choice(["div", "p", "h4", TEXT])
        is_link = self._chance(0.4)

        def make_comment() -> _Node:
            author = self._block(author_tag, 4, 40, sentence=0.05, is_link=is_link)
            body = self._several(
                1, 2, lambda: self._block("p", 10, self._random.choice([150, 400, 900]))
            )
            byline = (author.children if author_tag == TEXT else [author]) * has_author
            return _Node(
                "li" if use_list else template.tag, byline + body, template.names
            )

        comments = self._several(min_count, max_count, make_comment)
        thread = [_Node("ol", comments)] if use_list else comments
        return self._part(
            "comments", self._title() + thread + self._some(0.3, self._form)
        )

    def _part(self, role: str, children: list[_Node], controls: int = 0) -> _Node:
        tags = _MARKUP_BY_ROLE[role][0].split() if self._chance(self._semantic) else []
        tag = self._random.choice(tags or ["div", "div", "div", "section"])
        return _Node(
            tag,
            self._wrapped(children, 0.12),
            self._name(role),
            controls=controls,
            is_main=False,
        )

    def _name(self, role: str) -> str:
        return self._random.choice(
            _MARKUP_BY_ROLE[role][1].split()
            if self._chance(self._named)
            else _NEUTRAL_NAMES
        )

    def _wrapped(
        self,
        nodes: list[_Node],
        probability: float = 0.3,
        names: tuple[str, ...] = ("",),
    ) -> list[_Node]:
        while self._chance(probability):
            nodes = [_Node("div", nodes, self._random.choice(names))]
        return nodes

    def _block(
        self,
        tag: str,
        min_length: int,
        max_length: int,
        sentence: float = 0.8,
        is_link: bool = False,
    ) -> _Node:
        leaf = self._leaf(self._random.randint(min_length, max_length), sentence)
        if is_link:
            leaf.link_chars, leaf.inline = len(leaf.text), 1
        return _Node(tag, [leaf])

    def _leaf(self, length: int, sentence: float = 0.8) -> _Node:
        return _Node(
            TEXT,
            text="x" * length + "." * self._chance(sentence),
            inline=int(self._chance(0.2)),
        )

    def _some(
        self, probability: float, *factories: Callable[[], _Node], marked: bool = False
    ) -> list[_Node]:
        """Build a shuffled random subset of sections. With ``marked``, keep only those with distinguishing markup."""
        sections = [
            factory()
            for factory in dict.fromkeys(
                factory for factory in factories if self._chance(probability)
            )
        ]
        self._random.shuffle(sections)
        return [
            section
            for section in sections
            if not marked or _has_distinguishing_markup(section)
        ]

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], _Node]
    ) -> list[_Node]:
        return [factory() for _ in range(self._random.randint(min_count, max_count))]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _has_distinguishing_markup(node: _Node) -> bool:
    has_role_markup = (
        node.tag in ("address", "aside", "dialog", "footer", "nav")
        or node.names not in _NEUTRAL_NAMES
    )
    return (
        has_role_markup
        or node.controls + node.link_chars > 0
        or any(map(_has_distinguishing_markup, node.children))
    )
