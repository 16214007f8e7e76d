"""Score document quality using weak supervision, without labeled data.

Each rule evaluates one signal and votes good, votes bad or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad documents from the agreement between rules (Dawid and Skene, 1979). Documents
are then scored by posterior probability, so a single noisy rule does not cause a rejection.

Text is scanned once, using column expressions. Only the vote pattern counts are shuffled and collected,
and there are at most ``3 ** len(rules)`` patterns regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbline.llm.frames import unpack_columns
from ebbline.llm.text import indices, let, text_or_empty
from ebbline.session import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Label model priors and their strength, as a pseudo-count of documents. The accuracies are asymmetric because a
# rule rarely flags a good document, while a bad document has only some of the possible defects.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.35
PRIOR_STRENGTH = 20

MAX_ITERATIONS = 500
TOLERANCE = 1e-7

# Regular expressions whose matches are counted in each text, keyed by output field.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_short_words": r"(?<!\S)\p{Ll}{1,3}+(?!\S)",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}+",
}
_SENTENCE_ENDS = list(".!?\"'”»)。！？")


@dataclass(frozen=True)
class QualityRule:
    """Votes good if its signal is in ``usual``, bad if it is outside ``tolerated``, and otherwise abstains.

    Attributes:
        signal: A SQL expression over the fields of :func:`text_counts`. The rule abstains when it is null.
    """

    name: str
    signal: str
    usual: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.signal)
        return (
            when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.02), (0, 0.1)),
    QualityRule(
        "capitals",
        "try_divide(n_capitals, word_chars - n_non_letters)",
        (0, 0.12),
        (0, 0.35),
    ),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", (0, 0.1), (0, 0.25)
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.08),
        (0, 0.2),
    ),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", (0.12, 0.6), (0.06, 0.8)
    ),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.7, 1),
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.5)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.15), (0, 0.5)
    ),
    QualityRule(
        "sentence_lines",
        "if(n_lines >= 4, n_sentence_lines / n_lines, null)",
        (0.5, 1),
        (0.12, 1),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model holding the fraction of good documents and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rules: int
    ) -> LabelModel:
        """Fit the model to the document counts per vote pattern using expectation-maximisation."""
        model = cls(
            PRIOR_GOOD_SHARE,
            (PRIOR_ACCURACY_ON_GOOD,) * rules,
            (PRIOR_ACCURACY_ON_BAD,) * rules,
        )
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._parameters(), model._parameters()) < TOLERANCE:
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(_logit(self.good_share))
        for index, weight in enumerate(self._vote_weights()):
            vote = votes[index]
            log_odds += (
                when(vote == GOOD, weight[GOOD])
                .when(vote == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _vote_weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(acc_good / (1 - acc_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - acc_good) / acc_bad),
            }
            for acc_good, acc_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        weights = self._vote_weights()
        good_counts = {}
        bad_counts = {}
        for votes, doc_count in sorted(pattern_counts.items()):
            log_odds = _logit(self.good_share) + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            good_counts[votes] = doc_count * (1 + math.tanh(log_odds / 2)) / 2
            bad_counts[votes] = doc_count - good_counts[votes]
        return LabelModel(
            _smoothed_rate(
                sum(good_counts.values()),
                sum(pattern_counts.values()),
                PRIOR_GOOD_SHARE,
            ),
            tuple(
                _estimate_rule_accuracy(good_counts, i, GOOD, PRIOR_ACCURACY_ON_GOOD)
                for i in range(len(weights))
            ),
            tuple(
                _estimate_rule_accuracy(bad_counts, i, BAD, PRIOR_ACCURACY_ON_BAD)
                for i in range(len(weights))
            ),
        )

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad


def score_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("*",),
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and a quality score for each document's ``text``.

    Each input row produces one output row, including duplicates. Null text is treated as empty, so it fails the
    base check. Result columns overwrite any ``keep`` columns with the same name.

    Returns:
        The ``keep`` columns, the :data:`BASE_COUNTS`, and: ``base_failed``, true if the text has fewer than
        :data:`MIN_WORDS` words or mostly repeated words; ``kept``, true if the base check passed and
        ``quality_probability`` is at least ``min_probability``; and ``objections``, the names of the rules that
        voted bad.
    """
    scored_df = _apply_quality_rules(docs, keep, rules, min_probability)
    failed_rules = array(
        *(
            when(col("votes")[index] == BAD, rule.name)
            for index, rule in enumerate(rules)
        )
    )
    result_cols = {
        name: col(name)
        for name in (*BASE_COUNTS, "base_failed", "kept", "quality_probability")
    }
    return unpack_columns(
        scored_df, **result_cols, objections=array_compact(failed_rules)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as ``kept``, unchanged."""
    return unpack_columns(
        _apply_quality_rules(docs, ("*",), rules, min_probability).filter("kept")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text counts used by the quality rules. Words are split on ASCII whitespace."""
    match_counts = [
        regexp_count(text, lit(regex)).cast("long").alias(name)
        for name, regex in _PATTERNS.items()
    ]

    def build_counts(words: Column, lines: Column) -> Column:
        last_chars = transform(
            lines, lambda line: right(rtrim(line, lit(" \t\r")), lit(1))
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(
                array_distinct(transform(words, lambda word: xxhash64(word)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_sentence_lines": size(
                F.filter(last_chars, lambda char: char.isin(_SENTENCE_ENDS))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            *match_counts,
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    all_words = regexp_extract_all(text, lit(r"\S++"), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _apply_quality_rules(
    docs: DataFrame,
    keep: Sequence[str],
    rules: Sequence[QualityRule],
    min_probability: float,
) -> DataFrame:
    # The inline generator evaluates the struct once; selecting fields individually could recompute it per field.
    counts_df = docs.select(
        struct(*keep).alias("row"), inline(array(let(text_or_empty(), text_counts)))
    )
    votes_df = materialise(
        counts_df.select(
            "row", *BASE_COUNTS, array(*(rule.vote() for rule in rules)).alias("votes")
        )
    )
    pattern_counts = {
        tuple(votes): doc_count
        for votes, doc_count in votes_df.groupBy("votes").count().collect()
    }
    probability = LabelModel.fit(pattern_counts, len(rules)).posterior(col("votes"))
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    is_kept = ~base_failed & (probability >= min_probability)
    return votes_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": is_kept,
            "quality_probability": probability,
        }
    )


def _count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding the first occurrence of each value."""

    def count_adjacent_duplicates(sorted_values: Column) -> Column:
        return size(
            F.filter(
                indices(1, size(sorted_values)),
                lambda i: sorted_values[i] == sorted_values[i - 1],
            )
        )

    return let(sort_array(values), count_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes identical n-grams adjacent. The hash is the first sort key only to keep comparisons cheap, and
    the sort is skipped when all hashes are distinct.
    """
    starts = indices(0, size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        dup_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = flatten(
            transform(
                dup_starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
            )
        )
        return size(array_distinct(positions))

    def count_from_hashes(hashes: Column) -> Column:
        def to_entry(ngram_hash: Column, start: Column) -> Column:
            return struct(
                ngram_hash,
                concat_ws(" ", *get_ngram(start)).alias("window"),
                start.alias("start"),
            )

        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(transform(hashes, to_entry)), count_covered_words)
        )

    return let(
        transform(starts, lambda start: xxhash64(*get_ngram(start))), count_from_hashes
    )


def _estimate_rule_accuracy(
    class_counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    label: int,
    prior: float,
) -> float:
    correct_votes = sum(
        count for votes, count in class_counts.items() if votes[rule_index] == label
    )
    total_votes = sum(
        count for votes, count in class_counts.items() if votes[rule_index] != ABSTAIN
    )
    return _smoothed_rate(correct_votes, total_votes, prior)


def _smoothed_rate(count: float, total: float, prior: float) -> float:
    return (count + prior * PRIOR_STRENGTH) / (total + PRIOR_STRENGTH)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
