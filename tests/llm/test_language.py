import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from ebbline.llm import jobs
from ebbline.llm.frames import read_corpus_table
from ebbline.llm.language import (
    MAX_NGRAM_SIZE,
    MIN_FREQUENCY,
    UNSEEN_DISCOUNT,
    fit_language_model,
    identify_languages,
)
from ebbline.llm.text import in_fold
from ebbline.operators.frames import create_small_df
from tests.comparing import to_indexed_pandas, collect_rows
from tests.llm.corpora import make_documents_df, with_conflicting_columns

SAMPLES = {
    "de": "Der Hund läuft über die Straße, und die Katze schläft.",
    "en": "The dog is running over the street, and the cat is sleeping.",
    "ru": "Собака бежит через улицу, а кошка спит.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), (None, "ignored words"), ("fr", None), ("es", "123")]
    return fit_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, "lang string, text string")
        )
    )


def features(word, ngram_size):
    padded = word if ngram_size == 1 else f" {word} "
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def compute_expected_scores(word):
    for ngram_size in (0, *range(MAX_NGRAM_SIZE, 0, -1)):
        tokenized = (re.findall(r"\w+", text.lower()) for text in SAMPLES.values())
        feature_counts = [
            Counter(
                feature for token in tokens for feature in features(token, ngram_size)
            )
            for tokens in tokenized
        ]
        if known := [
            feature
            for feature in features(word, ngram_size)
            if any(feature in counts for counts in feature_counts)
        ]:
            unseen_freq = MIN_FREQUENCY / UNSEEN_DISCOUNT
            return [
                np.mean(
                    [
                        math.log10(
                            (counts[feature] / counts.total() or unseen_freq)
                            / unseen_freq
                        )
                        for feature in known
                    ]
                )
                for counts in feature_counts
            ]
    return [0.0] * len(SAMPLES)


def test_word_scores_back_off_to_shorter_ngrams(model):
    words = ["the", "die", "jumping", "schlägt", "кошки", "xxgx", "q", "ü", "日本"]
    assert model.languages == list(SAMPLES)
    assert model.word_scores(pa.array(words)) == pytest.approx(
        np.array([compute_expected_scores(word) for word in words])
    )


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark, model):
    texts = [
        None,
        "",
        "12 -- \u0301",
        "SLEEPING",
        "Katzen",
        "the " * 1000 + "кошка " * 200_000,
        "日本",
    ]
    result = to_indexed_pandas(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts), "score"),
            model,
            keep=["*"],
        )
    )
    assert list(result.lang_pred) == ["und", "und", "und", "en", "de", "ru", "de"]
    assert (
        list(result.score[[0, 1, 2, 6]]) == pytest.approx([0, 0, 0, 1 / 3])
        and result.score.between(0, 1).all()
    )
    duplicates_df = identify_languages(
        make_documents_df(spark, ["the"] * 3, [1, 1, None]), model
    ).select("doc_id", "lang_pred")
    assert Counter(collect_rows(duplicates_df)) == {(1, "en"): 2, (None, "en"): 1}


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, ["some words"]).withColumn("lang", lit(None))
    assert collect_rows(identify_languages(docs_df, fit_language_model(docs_df))) == [
        (0, "und", 0.0)
    ]


def test_identifies_language_of_mislabelled_held_out_documents(
    spark, medium_data, tmp_path
):
    docs_df = read_corpus_table(spark, medium_data)
    mislabelled_df = docs_df.withColumn(
        "lang", when(in_fold(4, 2), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = to_indexed_pandas(
        jobs.language_id(spark, str(tmp_path)).join(docs_df, "doc_id")
    ).query("held_out")
    assert len(result) > 200 and (result.lang_pred == result.lang).mean() >= 0.97
