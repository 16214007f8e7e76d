from collections import Counter
from random import Random

import pytest

from ebbline.llm import jobs
from ebbline.llm.frames import read_corpus_table
from ebbline.llm.quality import (
    BAD,
    BASE_COUNTS,
    GOOD,
    LabelModel,
    drop_low_quality,
    score_quality,
)
from tests.comparing import assert_same_rows, to_indexed_pandas, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_reference_implementation(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\t"], k=size))
        for size in range(0, 400, 7)
    ]
    half_repeated = [
        f"{prose(1, 25, 25)} {prose(2, size)} {prose(1, 25, 25)}" for size in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *half_repeated,
        prose(3, 49),
        prose(3, 50),
        prose(4, 150_000),
        "la " * 50_000,
    ]
    scored_df = score_quality(make_documents_df(spark, texts), keep=["doc_id"]).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert_same_rows(
        collect_rows(scored_df),
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    # Intentionally corrupted test data.
    corrupted = [
        " | ".join(prose(1).split()[::3]),
        "!! ".join(prose(2).upper().split()),
        "### ".join(prose(3).split()),
    ]
    without_full_stops = [prose(seed).replace(".", "") for seed in range(4, 12)]
    result = to_indexed_pandas(
        score_quality(
            make_documents_df(
                spark, [*corrupted, *without_full_stops, *map(prose, range(20, 60))]
            )
        )
    )
    assert list(result.kept) == [False] * 3 + [True] * 48
    assert (
        list(result.objections[3]) == ["sentence_lines"]
        and not result.base_failed.any()
    )


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = Random(0)
    accuracy_on_good = (0.99, 0.9, 0.7, 0.95)
    accuracy_on_bad = (0.9, 0.5, 0.8, 0.3)

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        return tuple(
            (true_label if rng.random() < accuracy else -true_label)
            * (rng.random() < 0.8)
            for accuracy in accuracies
        )

    model = LabelModel.fit(Counter(sample_votes() for _ in range(60_000)), rules=4)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.04
    )


def test_predictions_match_unseen_labels(spark, medium_data):
    labelled = to_indexed_pandas(
        jobs.quality_rules(spark, medium_data).join(
            read_corpus_table(spark, medium_data, "labels"), "doc_id"
        )
    )
    base_passed = labelled[~labelled.base_failed]
    assert (base_passed.kept == (base_passed.quality == 1)).mean() >= 0.99
    assert not labelled.kept[labelled.base_failed].any()


def test_preserves_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [prose(1)] * 3 + [None], [7, 7, None, 8]),
        "kept",
        "votes",
        "n_words",
    )
    assert_same_rows(
        collect_rows(drop_low_quality(docs_df)),
        collect_rows(docs_df.dropna(subset="text")),
    )
    assert sorted(row.n_words for row in score_quality(docs_df).collect()) == [
        0,
        120,
        120,
        120,
    ]
