import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import near_duplicates
from ebbline.llm.components import connected_components
from ebbline.llm.minhash import Shingles, probability_jaccard, compute_signatures
from ebbline.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from ebbline.operators.frames import create_small_df
from tests.comparing import to_indexed_pandas, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    with_conflicting_columns,
    split_words,
)


def compute_expected_similarity(left, right, shingle_size):
    def compute_shingle_weights(text):
        words = split_words(text.lower())
        counts = Counter(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        )
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    x = compute_shingle_weights(left)
    y = compute_shingle_weights(right)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def label_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[np.isin(labels, labels[[src, dst]])] = labels[[src, dst]].min()
    return labels.tolist()


def cluster_by_brute_force(texts):
    shingles = Shingles.of(pa.array([text or "" for text in texts]), 5)
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if probability_jaccard(shingles[i], shingles[j]) > 0.8 - 1e-9
    ]
    return label_connected_components(len(texts), edges)


def test_minhash_signatures_approximate_probability_jaccard():
    rng = Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", range(1, 9), k=size))
        for size in (0, 1, 5, 30, 60, 200, 900)
    ]
    shingles = Shingles.of(pa.array(texts), 2)
    signatures = compute_signatures(shingles, 4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = compute_expected_similarity(texts[i], texts[j], 2)
        assert probability_jaccard(shingles[i], shingles[j]) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[3:4]), 2), 4096) == signatures[3]
    ).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(100, 399))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components = dict(
        collect_rows(
            connected_components(create_small_df(spark, edges, "a long, b long"))
        )
    )
    assert [
        components.get(node, node) for node in range(700)
    ] == label_connected_components(700, edges)


def test_duplicate_classes_match_brute_force_clustering(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    rng = Random(0)
    edit_chain = [
        replace_words(prose(1, 200), range(0, 12 * step, 6), "step")
        for step in range(12)
    ]
    variants = [
        replace_words(prose(2), rng.sample(range(120), i % 5), f"c{i}")
        for i in range(80)
    ]
    shared_edits = [
        replace_words(prose(3), rng.sample(range(5, 120, 8), 3), "slot")
        for _ in range(70)
    ]
    shared_prefix = [f"{prose(4, 100)} {prose(100 + seed, 20)}" for seed in range(60)]
    at_threshold = [" ".join(prose(5, 200).split()[:size]) for size in (84, 104, 130)]
    long_pair = [
        prose(6, 60_000),
        replace_words(prose(6, 60_000), range(0, 60_000, 100), "late"),
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_edits,
        *shared_prefix,
        *at_threshold,
        *long_pair,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [prose(7)] * 100 + [prose(7).upper(), *map(prose, range(10, 30))]
    rng.shuffle(texts)

    result = to_indexed_pandas(duplicate_classes(make_documents_df(spark, texts)))
    expected = cluster_by_brute_force(texts)
    assert list(result.class_id) == expected
    assert list(result.class_size) == [expected.count(label) for label in expected]
    assert list(result.is_duplicate) == [
        label != doc_id for doc_id, label in enumerate(expected)
    ]
    assert len({expected[texts.index(text)] for text in edit_chain}) == 1
    assert len({expected[texts.index(text)] for text in at_threshold}) == 2
    assert len({expected[texts.index(text)] for text in shared_prefix}) == 60


def test_keeps_one_row_per_class_with_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    texts = [
        prose(1),
        prose(1),
        replace_words(prose(1), [9], "x"),
        prose(1),
        prose(2),
        prose(2),
        prose(3),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [4, 4, 6, None, None, None, 4, 8, 9]),
        "digest",
        "leads",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(4, prose(1)), (None, prose(2)), (4, prose(3)), (8, None)]
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )
