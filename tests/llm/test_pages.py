"""Tests for main text extraction. Pages defined here are synthetic and handwritten, not built from the library's layouts."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from ebbline.llm.frames import read_corpus_table
from ebbline.llm.pages.boosting import BoostedTrees
from ebbline.llm.pages.dom import parse
from ebbline.llm.pages.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
)
from ebbline.operators.frames import create_small_df
from tests.comparing import to_indexed_pandas, collect_rows
from tests.llm.corpora import prose, with_conflicting_columns

LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>"
        for name in ("Home", "World", "Sport", "About")
    )
    + "</ul>"
)
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Daily Site</a></h1><nav>{links}</nav></header>
        <main><article>{article}</article><section id=comments><h2>3 comments</h2>
        <article><p>{a}</article><article><p>{b}<p>{c}</article></section></main>
        <aside><h3>About us</h3><p>{d}</p></aside><footer><p>{e}</p></footer>""",
    "class names": """<div class=cookieBar>{a}<button>Accept</button></div><div id=wrap class="site has-sidebar">
        <div class=topMenu>{links}</div><div class="post__body">{article}</div><div class=sidebar-right><p>{b}</p></div>
        <div class=user-comments><div class=comment><b>kim</b><p>{c}</div>
        <div class=comment><b>sam</b><p>{d}</div></div></div><div id=page-footer>{e}</div>""",
    "no hints": """<div>{links}</div><div><div>{article}</div><div><h3>Most read</h3>{links}</div></div>
        <div><h3>Readers say</h3><div><div>kim</div><p>{a}</p></div><div><div>sam</div><p>{b}</p></div></div>
        <div><a href=/terms>Terms</a> | <a href=/privacy>Privacy</a> | &copy; Daily Site</div>""",
    "table": """<table><tr><td colspan=2><a href=/>Daily Site</a><tr><td>{links}<td>{article}<tr><td colspan=2>
        <a href=/terms>Terms</a> &copy; Daily Site</table>""",
    "furniture inside": """<nav>{links}</nav><article>{opening}<div class=ad-slot><p>{a}</p></div>{rest}
        <form action=/join><p>{b}</p><input name=mail><button>Join</button></form><aside>{links}</aside>
        <div class=comments><p>{c}</p><p>{d}</p></div></article><footer>{e}</footer>""",
    "long thread first": "<div class=menu>{links}</div><div class=latest-comments>"
    + "<div><b>kim</b><p>{a}</div><div><b>sam</b><p>{b} {c}</div>" * 12
    + "</div><div class=entry>{article}</div><div class=foot>{d}</div>",
}


@pytest.fixture(scope="module")
def trees(spark, small_data):
    return fit_extractor(read_corpus_table(spark, small_data, "pages"))


def extract_text_blocks(markup):
    return [text for text in parse(markup).texts if text]


def test_parses_malformed_html_like_a_browser():
    assert extract_text_blocks(
        "<p>a <b>b<br>c<p>d&amp;e&#33; &lt;i&gt;\n\t f</P><li>g<li>h"
    ) == ["a b c", "d&e! <i> f", "g", "h"]
    assert extract_text_blocks(
        "<title>t</title><script>'</p>'<!--</script><style>p{}</style><!-- <p>x -->a<i>b</i>"
    ) == ["ab"]
    assert extract_text_blocks(
        "<p title='x > y'>1 < 2<span hidden><span>x</span>y</span>!<p style='display: none'>z<p>3<a hr"
    ) == [
        "1 < 2!",
        "3",
    ]
    assert extract_text_blocks(f"<div>a<hr>b</div>c&#{'9' * 5000};<script>d") == [
        "a",
        "b",
        "c\ufffd",
    ]
    assert extract_text_blocks("a</br>b<i hidden><br></i>c") == ["a bc"]


def test_parses_list_items_under_deeply_nested_elements():
    page = parse("<li><ul>" + "<div>" * 50_000 + "<li>x</li>" * 50_000)
    assert (
        len({parent for parent, tag in zip(page.parents, page.tags) if tag == "li"})
        == 2
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :4000].copy(), labels[:4000])
    assert (
        np.mean((trees.log_odds(features[:, 4000:].copy()) > 0) == labels[4000:]) > 0.95
    )


def test_decode_finds_highest_scoring_valid_selection():
    rng = Random(0)
    for _ in range(50):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.gauss(0, 4) for _ in range(8)]

        def score_selection(selected):
            def has_selected_ancestor(node):
                return node > 0 and (
                    selected[parents[node]] or has_selected_ancestor(parents[node])
                )

            region_roots = [
                node
                for node in range(8)
                if selected[node] and (node == 0 or not selected[parents[node]])
            ]
            return (
                -np.inf
                if any(map(has_selected_ancestor, region_roots))
                else np.dot(selected, log_odds) - 2 * len(region_roots)
            )

        assert tuple(decode(parents, log_odds, region_cost=2)) == max(
            product([False, True], repeat=8), key=score_selection
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trees, layout):
    rng, pages, expected = Random(0), [], []
    for seed in range(40):
        headline = prose(seed, 6).rstrip(".")
        paragraphs = [
            prose(rng.random(), rng.randint(4, 90), 100)
            for _ in range(rng.randint(3, 9))
        ]
        intro_html = f"<h1>{headline}</h1><p>{paragraphs[0]}</p>"
        body_html = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
        boilerplate = {
            name: prose(rng.random(), rng.randint(8, 50)) for name in "abcde"
        }
        pages.append(
            LAYOUTS[layout].format(
                article=intro_html + body_html,
                opening=intro_html,
                rest=body_html,
                links=LINKS,
                **boilerplate,
            )
        )
        expected.append("\n\n".join([headline, *paragraphs]))
    assert (
        np.mean(
            [
                extracted == text
                for extracted, text in zip(
                    extract_main_text_batch(pages, trees), expected
                )
            ]
        )
        >= 0.95
    )


def test_extracts_article_element_from_generated_pages(spark, medium_data, trees):
    def get_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    result = to_indexed_pandas(
        extract_main_text(
            read_corpus_table(spark, medium_data, "pages"),
            trees,
            keep=["page_id", "html"],
        )
    )
    assert list(result.text) == list(map(get_article_text, result.html)) and list(
        result.n_chars
    ) == list(map(len, result.text))


def test_handles_edge_case_pages_null_ids_and_duplicate_rows(spark, trees):
    paragraphs = [prose(seed, 30, 30) + "🙂" for seed in range(5000)]
    long_page = "<article>" + "".join(f"<p>{text}" for text in paragraphs)
    pages = [
        None,
        "",
        "<",
        "<div>" * 20_000,
        "<svg>" * 20_000,
        f"<nav>{LINKS}</nav>",
        long_page,
        long_page,
    ]
    pages_df = create_small_df(
        spark,
        [(None, None, page) for page in pages],
        "page_id long, url string, html string",
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text"), trees, keep=["*"]
    ).select("text", "n_chars")
    expected_text = "\n\n".join(paragraphs)
    assert (
        sorted(collect_rows(result_df))
        == [("", 0)] * 6 + [(expected_text, len(expected_text))] * 2
    )
