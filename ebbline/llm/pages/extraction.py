"""Extract the main text of web pages by scoring DOM nodes with boosted trees and applying tree-constrained decoding.

The model is trained on synthetic layouts and on a bounded sample of crawled pages whose markup identifies the
article. Inference computes each node's log odds of being main text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from ebbline.llm.batches import map_texts
from ebbline.llm.frames import bounded_sample
from ebbline.llm.pages.boosting import BoostedTrees
from ebbline.llm.pages.dom import Page, parse
from ebbline.llm.pages.features import (
    BOILERPLATE_SLICE,
    NODE_CATEGORIES,
    Forest,
    node_features,
)
from ebbline.llm.pages.layouts import generate_synthetic_page
from ebbline.llm.text import text_or_empty

MAX_SAMPLED_PAGES = 200
MAX_SAMPLED_PAGE_LENGTH = 100_000
MAX_SAMPLED_NODES = 1000
NUM_SYNTHETIC_PAGES = 1500
# Log-odds penalty for each region of main text, which suppresses isolated false positives.
REGION_COST = 4.0
BLOCK_SEPARATOR = "\n\n"

_SLICE_BYTES = 2**19
_PAGES_PER_FOREST = 100


def fit_extractor(
    pages: DataFrame,
    max_sampled: int = MAX_SAMPLED_PAGES,
    num_synthetic: int = NUM_SYNTHETIC_PAGES,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the model on ``num_synthetic`` synthetic layouts and up to ``max_sampled`` input pages (possibly none).

    A page is eligible if it has an ``article`` or ``main`` element, at most :data:`MAX_SAMPLED_PAGE_LENGTH` bytes
    and at most :data:`MAX_SAMPLED_NODES` nodes.
    """
    html = col("html")
    is_eligible = (octet_length(html) <= MAX_SAMPLED_PAGE_LENGTH) & (
        html.contains("<article") | html.contains("<main")
    )
    candidates = pages.select(text_or_empty("html").alias("html")).filter(is_eligible)
    sample = bounded_sample(candidates, max_sampled, pages.count(), seed, "html")
    rng = Random(seed)
    labelled_pages = [generate_synthetic_page(rng) for _ in range(num_synthetic)]
    for page in (parse(row.html) for row in sample.collect()):
        if (
            len(page) <= MAX_SAMPLED_NODES
            and (labels := labels_from_markup(page)) is not None
        ):
            labelled_pages.append((page, labels))
    train_pages, train_labels = zip(*labelled_pages)
    forests = (
        Forest(train_pages[i : i + _PAGES_PER_FOREST])
        for i in range(0, len(train_pages), _PAGES_PER_FOREST)
    )
    return BoostedTrees.fit(
        np.hstack(list(map(node_features, forests))),
        np.concatenate(train_labels),
        seed=seed,
    )


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns plus the main ``text`` of each full ``html`` document and its ``n_chars``.

    Existing ``text`` and ``n_chars`` columns are replaced. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined in document order with a blank line. Each input row produces one output row.
    The text is empty if the page is null, is empty or has no article.
    """

    def extract_batch(htmls: pa.Array) -> list[list]:
        texts = extract_main_text_batch(htmls.to_pylist(), model)
        return [texts, [len(text) for text in texts]]

    return map_texts(
        pages,
        text_or_empty("html"),
        extract_batch,
        "text string, n_chars long",
        keep,
        _SLICE_BYTES,
    )


def extract_main_text_batch(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    pages = [parse(html) for html in htmls]
    forest = Forest(pages)
    texts = []
    for page, log_odds in zip(
        pages, np.split(model.log_odds(node_features(forest)), forest.firsts[1:])
    ):
        selected = decode(page.parents, log_odds.tolist())
        texts.append(
            BLOCK_SEPARATOR.join(
                text for text, is_main in zip(page.texts, selected) if is_main and text
            )
        )
    return texts


def decode(
    parents: Sequence[int], log_odds: Sequence[float], region_cost: float = REGION_COST
) -> list[bool]:
    """Return the node mask that maximises total log odds, less ``region_cost`` per region, under tree constraints.

    Main text is a set of regions, each a subtree from which smaller subtrees may be pruned. Descendants of a pruned
    node are never selected, regardless of their score. Parents must precede their children, and node 0 is the root.
    """
    selected_score = list(log_odds)
    outside_score = [0.0] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        selected_score[parents[node]] += max(selected_score[node], 0.0)
        outside_score[parents[node]] += max(
            selected_score[node] - region_cost, outside_score[node]
        )

    selected = [False] * len(parents)
    is_outside_region = [True] * len(parents)
    for node, parent in enumerate(parents):
        if is_outside_region[parent]:
            selected[node] = selected_score[node] - region_cost > outside_score[node]
            is_outside_region[node] = not selected[node]
        else:
            selected[node], is_outside_region[node] = (
                selected[parent] and selected_score[node] > 0,
                False,
            )
    return selected


def labels_from_markup(page: Page) -> np.ndarray | None:
    """Label main-text nodes from the page's ``article`` element, or from ``main`` if it has no ``article``.

    Return ``None`` unless that element occurs exactly once.
    """
    tag = "article" if "article" in page.tags else "main"
    if page.tags.count(tag) != 1:
        return None
    forest = Forest([page])
    landmark = page.tags.index(tag)
    categories = forest.marks()
    in_landmark = (forest.nodes >= landmark) & (forest.nodes < page.ends[landmark])
    has_headline = forest.within(categories[:, NODE_CATEGORIES.index("headline")]) > 0
    return in_landmark & (
        forest.above(
            categories[:, BOILERPLATE_SLICE].any(axis=1)
            & ~has_headline
            & (forest.nodes > landmark)
        )
        == 0
    )
