"""Language identification using word frequencies with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean log frequency of its in-vocabulary character n-grams, using the largest n that has a match. A text's score
is the mean of its word scores.

Words and n-grams are counted over all training texts. Each language's vocabulary keeps those that reach a minimum
relative frequency, so the model has at most ``(max_ngram_size + 1) / min_frequency`` entries per language and can
be broadcast. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, log10

from ebbline.llm.batches import (
    BroadcastModel,
    TokenizedTexts,
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_indices,
    concat_ranges,
    slice_batches,
    is_utf8_start_byte,
    get_text_array,
)
from ebbline.llm.frames import checkpoint_to_storage
from ebbline.llm.text import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
MAX_KNOWN_WORD_LENGTH = 64
MIN_FREQUENCY = 4e-6
# Smoothing: a feature found only in other languages' vocabularies gets the minimum frequency divided by this factor.
UNSEEN_DISCOUNT = 20

_SLICE_BYTES = 4 * 2**20
_WHOLE_WORD = 0
_COUNTS_SCHEMA = "lang string, size int, feature string, count long"


@dataclass(frozen=True)
class FrequencyTable:
    """A sparse feature-by-language matrix in CSR layout.

    Attributes:
        offsets: Start index of each feature's entries in ``language`` and ``gain``.
        gain: The feature's log10 frequency in the language, minus that of an unseen feature.
    """

    features: pa.Array
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def totals(
        self, features: pa.Array, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's total gain per language and its number of in-vocabulary features."""
        feature_ids = lookup_indices(features, self.features)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        lengths = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entry_indices = concat_ranges(self.offsets[feature_ids], lengths)
        flat_indices = (
            np.repeat(word_ids, lengths) * shape[1] + self.language[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gain[entry_indices], math.prod(shape)
        ).reshape(shape)
        return sums, np.bincount(word_ids, minlength=shape[0])


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their frequency tables: whole words first, then n-grams by increasing size."""

    languages: list[str]
    tables: list[FrequencyTable]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its probability, computed from the mean word scores."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if not self.languages:
            return labels, confidence
        words = tokenize_words(texts)
        text_ids = lengths_to_segment_ids(words.counts)
        sums = [
            np.bincount(text_ids, scores[words.codes], len(texts))
            for scores in self.word_scores(words.distinct).T
        ]
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        means = np.column_stack(sums)[has_letters] / np.maximum(
            words.counts[has_letters, None], 1
        )
        labels[has_letters] = np.array(self.languages, object)[means.argmax(axis=1)]
        confidence[has_letters] = 1 / np.sum(
            10 ** (means - means.max(axis=1, keepdims=True)), axis=1
        )
        return labels, confidence

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language score matrix. Words with no in-vocabulary features score zero throughout."""
        scores = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        for size in (_WHOLE_WORD, *range(len(self.tables) - 1, 0, -1)):
            sums, match_counts = self.tables[size].totals(
                *_extract_features(words.take(pending), size), scores[pending].shape
            )
            scores[pending] = sums / np.maximum(match_counts, 1)[:, None]
            pending = pending[match_counts == 0]
        return scores


def fit_language_model(
    train_df: DataFrame,
    max_ngram_size: int = MAX_NGRAM_SIZE,
    min_frequency: float = MIN_FREQUENCY,
) -> LanguageModel:
    """Fit the model on rows with non-null ``text`` and ``lang``. Duplicate rows are counted each time they occur."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            for size in range(max_ngram_size + 1):
                features, word_ids = _extract_features(
                    get_text_array(batch, "feature"), size
                )
                encoded = features.dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), batch["count"].to_numpy()[word_ids]
                )
                yield _build_counts_batch(lang, size, encoded.dictionary, counts)

    texts = train_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    word_counts = _sum_counts(texts.mapInArrow(_count_words, _COUNTS_SCHEMA))
    counts = checkpoint_to_storage(
        _sum_counts(word_counts.mapInArrow(count_features, _COUNTS_SCHEMA)),
        "language-counts",
    )
    totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    candidates = counts.filter(length("feature") <= MAX_KNOWN_WORD_LENGTH)
    vocabulary = candidates.join(broadcast(totals), ["lang", "size"]).filter(
        frequency >= min_frequency
    )
    gain = log10(frequency * UNSEEN_DISCOUNT / min_frequency)
    entries = vocabulary.select("lang", "size", "feature", gain.alias("gain")).toArrow()
    languages = sorted(entries["lang"].unique().to_pylist())
    tables = [
        _build_frequency_table(entries.filter(pc.field("size") == size), languages)
        for size in range(max_ngram_size + 1)
    ]
    return LanguageModel(languages, tables)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to the ``keep`` columns, replacing any with the same name.

    Uses only the ``text`` column, without truncation, and returns one row per input row. Texts that are null or
    have no letters are labelled ``und`` with score 0, as are all texts if the model has no languages. Ties are
    broken by language name in ascending order.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_texts(
        docs,
        text_or_empty(),
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        keep,
        _SLICE_BYTES,
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words made of letters and combining marks."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return whole words or character n-grams, each with its word index. Words are space-padded if ``size >= 2``."""
    if size == _WHOLE_WORD:
        return words, np.arange(len(words))
    padded = words if size == 1 else pc.binary_join_element_wise(" ", words, " ", "")
    data, _ = to_byte_buffer(padded)
    char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    char_to_word = lengths_to_segment_ids(pc.utf8_length(padded).to_numpy())
    ngrams, word_ids = [words[:0]], [char_to_word[:0]]
    # N-grams starting at every n-th character are contiguous and non-overlapping, matching Arrow's string layout.
    for shift in range(min(size, len(char_to_word))):
        ngram_offsets = char_offsets[shift::size]
        end_word_ids = char_to_word[shift + size - 1 :: size]
        within_word = char_to_word[shift::size][: len(end_word_ids)] == end_word_ids
        ngrams.append(
            from_byte_buffer(data, ngram_offsets, pa.string()).filter(within_word)
        )
        word_ids.append(end_word_ids[within_word])
    return pa.concat_arrays(ngrams), np.concatenate(word_ids)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for batch_slice in slice_batches([batch], _SLICE_BYTES):
            words = tokenize_words(get_text_array(batch_slice))
            yield _build_counts_batch(
                lang, _WHOLE_WORD, words.distinct, np.bincount(words.codes)
            )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _build_counts_batch(
    lang: str, size: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    keys = (
        pa.repeat(lang, len(features)),
        np.full(len(features), size, np.int32),
        features,
    )
    return pa.record_batch(
        [*keys, counts.astype(np.int64)], ["lang", "size", "feature", "count"]
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "size", "feature").agg(F.sum("count").alias("count"))


def _build_frequency_table(entries: pa.Table, languages: list[str]) -> FrequencyTable:
    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    encoded = entries["feature"].cast(pa.string()).combine_chunks().dictionary_encode()
    language_ids = lookup_indices(
        entries["lang"].cast(pa.string()).combine_chunks(),
        pa.array(languages, pa.string()),
    )
    offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy()))
    return FrequencyTable(
        encoded.dictionary, offsets, language_ids, entries["gain"].to_numpy()
    )
