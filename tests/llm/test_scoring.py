import math
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from ebbline.llm import jobs
from ebbline.llm.bilinear import LogBilinear, Trainer
from ebbline.llm.scoring import (
    NUM_SUFFIX_BUCKETS,
    END_TOKEN,
    MAX_COMMON_WORD_LENGTH,
    fit_language_model,
    score_documents,
    get_suffix_buckets,
)
from ebbline.session import BROADCAST_LIMIT_KEY
from tests.comparing import assert_same_rows, to_indexed_pandas, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)


def tokens(text):
    return [*(word.encode().lower().decode() for word in split_words(text)), END_TOKEN]


def test_network_learns_word_order_and_stays_normalised():
    rng, vocab_size = np.random.default_rng(0), 40
    symbols = (
        np.repeat(rng.integers(vocab_size, size=20_000), 20)
        + np.tile(np.arange(20), 20_000)
    ) % vocab_size
    untrained = LogBilinear.untrained(
        np.bincount(symbols), context=2, dimensions=16, seed=0
    )
    trainer = Trainer(untrained, rng)
    trainer.learn(symbols, np.full(20_000, 20))

    all_symbols = np.arange(vocab_size)
    histories = untrained.histories(all_symbols, np.array([vocab_size]))
    assert np.exp(untrained.log_probabilities(all_symbols, histories)) == pytest.approx(
        1 / vocab_size, rel=0.1
    )
    assert (
        np.exp(trainer.model.log_probabilities(all_symbols, histories)[1:]).mean() > 0.7
    )
    for history in histories.T[:5]:
        log_probs = trainer.model.log_probabilities(
            all_symbols, np.repeat(history[:, None], vocab_size, axis=1)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("common_words", [30, 10**6])
def test_base_scores_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, common_words
):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(20))]
    texts = [
        *train_texts,
        *map(prose, range(20, 30)),
        prose(30, 100_000),
        "NAÏVE Naïve",
    ]
    model = fit_language_model(
        make_documents_df(spark, train_texts), common_words=common_words
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def compute_expected_row(doc_id, doc_tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        return (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            base_score,
        )

    scored_df = score_documents(make_documents_df(spark, texts), model)
    assert_same_rows(
        collect_rows(scored_df.drop("score")),
        [
            compute_expected_row(doc_id, tokens(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert scored_df.where("score < 0 AND score > 2 * base_score - 5").count() == len(
        texts
    )


def test_salted_join_keeps_exact_counts_for_skewed_long_and_unseen_words(spark):
    long_word = "x" * (MAX_COMMON_WORD_LENGTH + 1)
    model = fit_language_model(make_documents_df(spark, [f"{long_word} {long_word} a"]))
    original_limit = spark.conf.get(BROADCAST_LIMIT_KEY)
    spark.conf.set(BROADCAST_LIMIT_KEY, "-1")
    try:
        scored_df = score_documents(
            make_documents_df(spark, [f"{long_word} unseen " * 20] * 200), model
        )
        assert "_salt" in scored_df._jdf.queryExecution().optimizedPlan().toString()
        result = to_indexed_pandas(scored_df)
    finally:
        spark.conf.set(BROADCAST_LIMIT_KEY, original_limit)
    assert len(result) == 200 and result.n_known.eq(21).all()
    assert np.allclose(
        result.base_score,
        20 * math.log10(3 / 8) + 20 * math.log10(1 / 8) + math.log10(2 / 8),
    )


def test_probabilities_sum_to_one_over_vocabulary(spark):
    train_texts = list(map(prose, range(10)))
    model = fit_language_model(
        make_documents_df(spark, train_texts), symbols=12, common_words=500
    )
    known = sorted(
        {token for text in train_texts for token in tokens(text)} - {END_TOKEN}
    )
    unseen = [
        f"unseen{first}{second}"
        for first in ascii_lowercase
        for second in ascii_lowercase
    ]
    words = [*known, *dict(zip(get_suffix_buckets(pa.array(unseen)), unseen)).values()]
    assert len(words) == len(known) + NUM_SUFFIX_BUCKETS

    empty_score, *word_scores = to_indexed_pandas(
        score_documents(make_documents_df(spark, ["", *words]), model)
    ).score
    symbols = model.vocabulary.symbols(
        pa.array([token for word in words for token in (word, END_TOKEN)])
    )
    end_log_probs = model.network.log_probabilities(
        symbols, model.network.histories(symbols, np.full(len(words), 2))
    )[1::2]
    assert 10**empty_score + np.sum(
        10 ** np.array(word_scores) / np.exp(end_log_probs)
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("words", [100, 20_000])
def test_training_defaults_to_one_epoch_for_any_corpus_size(spark, words):
    docs_df = make_documents_df(spark, [prose(seed, words) for seed in range(20)])
    default_weights = fit_language_model(docs_df).network.weights
    assert np.allclose(
        default_weights,
        fit_language_model(docs_df, epochs=1).network.weights,
        atol=1e-4,
    )
    assert not np.allclose(
        default_weights,
        fit_language_model(docs_df, epochs=2).network.weights,
        atol=1e-2,
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    held_out = to_indexed_pandas(jobs.lm_scores(spark, medium_data)).query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_training_set(
    spark,
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a b"] * 3, [1, 1, None]), "score", "rare", "kept"
    )
    scored_df = score_documents(
        docs_df, fit_language_model(docs_df.limit(0)), keep=["*"]
    )
    result = collect_rows(
        scored_df.where("score < 0").select(
            "doc_id", "rare", "n_tokens", "n_known", "base_score"
        )
    )
    assert Counter(result) == {(1, "mine", 3, 0, 0.0): 2, (None, "mine", 3, 0, 0.0): 1}
