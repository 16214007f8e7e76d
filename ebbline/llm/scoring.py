"""Score texts with a log-bilinear language model and an add-one smoothed unigram baseline.

Texts are tokenized into ASCII-lowercased words followed by an end token. The neural model assigns a dedicated symbol
to each of the most frequent words. Other words are predicted in two steps: first the suffix bucket, then the word
within the bucket by its add-one smoothed count, with one extra count reserved for unseen words. Probabilities
therefore sum to one over the full corpus vocabulary.

All training tokens are counted and trained on. Each task trains on its own partition, and the task models are
averaged between rounds. Token counts stay in a table: only those of common words, which are bounded in number and
length, are broadcast. All other counts are looked up with a join that spreads skewed keys (words that are very
frequent in the scored texts) across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ebbline.llm.batches import (
    BroadcastModel,
    TokenizedTexts,
    to_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    lookup_indices,
    sum_segments,
    slice_batches,
    get_text_array,
)
from ebbline.llm.bilinear import LogBilinear, Trainer
from ebbline.llm.frames import checkpoint_to_storage, unpack_columns
from ebbline.llm.text import text_or_empty
from ebbline.operators.joins import join_lookups
from ebbline.session import get_shuffle_partitions

# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"
NUM_SUFFIX_BUCKETS = 256
MAX_COMMON_WORDS = 2**21
MAX_COMMON_WORD_LENGTH = 64
EPOCHS = 1
# The first round trains on 1 / WARM_UP_PARTS of the texts, giving the second round's tasks a shared warm start.
WARM_UP_PARTS = 8

_SLICE_BYTES = 6 * 2**20
_WEIGHTS_SCHEMA = "tokens long, weights array<double>"


@dataclass(frozen=True)
class Vocabulary:
    """Training token statistics shared with every task.

    Attributes:
        words: The common words, most frequent first.
        counts: The training count of each common word.
        own_symbols: The number of words with a dedicated neural model symbol. Bucket symbols follow these.
        masses: The sum of add-one smoothed word counts per symbol, plus one per bucket for unseen words.
        tokens: The total number of training tokens.
        size: The number of distinct training tokens.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    masses: np.ndarray
    tokens: int
    size: int

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol id, falling back to its suffix bucket."""
        word_indices = lookup_indices(words, self.words[: self.own_symbols])
        return np.where(
            word_indices >= 0,
            word_indices,
            self.own_symbols + get_suffix_buckets(words),
        )


@dataclass(frozen=True)
class CorpusModel:
    """The full token count table (``word``, ``count``), the common-word vocabulary and the neural model."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    symbols: int = 2048,
    context_size: int = 3,
    embedding_dim: int = 16,
    common_words: int = MAX_COMMON_WORDS,
    seed: int = 0,
    epochs: int = EPOCHS,
) -> CorpusModel:
    """Train on every ``text``. Null text is treated as empty, duplicates are kept, and the input may be empty.

    Args:
        symbols: The maximum number of words with a dedicated neural model symbol.
        context_size: The number of preceding tokens used for each prediction.
        embedding_dim: The size of the embedding vectors.
        common_words: Upper bound on the number of common words. A word within the length limit is common if its
            relative frequency exceeds ``1 / common_words``.
        epochs: The number of passes over each batch of texts, regardless of corpus size.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "word string, count long")
    counts_df = checkpoint_to_storage(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    vocabulary = _build_vocabulary(counts_df, symbols, common_words)

    network = LogBilinear.untrained(
        vocabulary.masses, context_size, embedding_dim, seed
    )
    is_warm_up = pmod(xxhash64("text"), WARM_UP_PARTS) == 0
    top_words = slice(vocabulary.own_symbols)
    training_vocabulary = replace(
        vocabulary,
        words=pa.concat_arrays([vocabulary.words[top_words]]),
        counts=vocabulary.counts[top_words],
    )
    for round_filter in (is_warm_up, ~is_warm_up):
        network = _run_training_round(
            texts_df.filter(round_filter), training_vocabulary, network, epochs, seed
        )
    return CorpusModel(counts_df, vocabulary, network)


def score_documents(
    docs: DataFrame, model: CorpusModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each ``text`` in full, returning one row per input row. Null text is scored as a single end token.

    Returns:
        The ``keep`` columns plus the following, which overwrite columns of the same name: ``n_tokens``;
        ``n_known``, the number of those tokens seen in training; ``train_tokens``; and the log10 probability of
        the text under the unigram model (``base_score``) and the neural model (``score``).
    """
    broadcast_model = BroadcastModel(
        docs.sparkSession, (model.vocabulary, model.network)
    )
    schema = "n_tokens long, n_common long, common_logs double, predicted double, rare array<string>"
    input_df = docs.select(struct(*keep).alias("kept"), "text")
    scored_df = map_texts(
        input_df,
        text_or_empty(),
        lambda texts: _score_texts(texts, *broadcast_model.value),
        schema,
        ["kept"],
        _SLICE_BYTES,
    )
    # Checkpoint the generated id so it is a stable, unique join key regardless of the document id.
    scored_df = checkpoint_to_storage(
        scored_df.withColumn("number", monotonically_increasing_id()),
        "scored-documents",
    )

    rare_words_df = scored_df.select("number", explode("rare").alias("word"))
    rare_counts_df = join_lookups(
        rare_words_df, {"word": model.counts}, "number"
    ).dropna(subset=["count"])
    rare_totals_df = rare_counts_df.groupBy("number").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    joined_df = (
        scored_df.drop("rare")
        .join(rare_totals_df, "number", "left")
        .fillna(0, ["n_rare", "logs"])
    )
    log_denominator = math.log10(model.vocabulary.tokens + model.vocabulary.size + 1)
    return unpack_columns(
        joined_df.withColumnRenamed("kept", "row"),
        n_tokens=col("n_tokens"),
        n_known=col("n_common") + col("n_rare"),
        train_tokens=lit(model.vocabulary.tokens).cast("long"),
        base_score=col("common_logs") + col("logs") - col("n_tokens") * log_denominator,
        score=col("predicted") + col("logs"),
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append :data:`END_TOKEN`."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        codes,
        words.counts + 1,
    )


def get_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word into a bucket by its last two bytes, which best indicate its language and part of speech."""
    data, offsets = to_byte_buffer(words)
    last_byte = data[offsets[1:] - 1]
    previous_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (previous_byte.astype(np.int64) * 29 + last_byte) % NUM_SUFFIX_BUCKETS


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        tokens = tokenize(get_text_array(batch))
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_counts, word_counts = np.zeros((2, NUM_SUFFIX_BUCKETS), np.int64)
    for batch in batches:
        buckets = get_suffix_buckets(get_text_array(batch, "word"))
        np.add.at(token_counts, buckets, batch["count"].to_numpy())
        np.add.at(word_counts, buckets, 1)
    yield pa.record_batch(
        {
            "bucket": np.arange(NUM_SUFFIX_BUCKETS),
            "tokens": token_counts,
            "words": word_counts,
        }
    )


def _build_vocabulary(
    counts_df: DataFrame, symbols: int, common_words: int
) -> Vocabulary:
    bucket_counts_df = counts_df.mapInArrow(
        _count_buckets, "bucket long, tokens long, words long"
    )
    bucket_totals = np.zeros((NUM_SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *sums in (
        bucket_counts_df.groupBy("bucket").sum("tokens", "words").collect()
    ):
        bucket_totals[bucket] = sums
    token_count, vocabulary_size = bucket_totals.sum(axis=0).tolist()

    is_common = (col("count") > token_count / common_words) & (
        octet_length("word") <= MAX_COMMON_WORD_LENGTH
    )
    common_counts = (
        counts_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = common_counts["word"].cast(pa.string()).combine_chunks()
    frequencies = common_counts["count"].to_numpy()
    word_masses = frequencies[:symbols] + 1
    bucket_masses = bucket_totals.sum(axis=1) + 1
    np.subtract.at(bucket_masses, get_suffix_buckets(words[:symbols]), word_masses)
    return Vocabulary(
        words,
        frequencies,
        len(word_masses),
        np.concatenate([word_masses, bucket_masses]),
        token_count,
        vocabulary_size,
    )


def _run_training_round(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinear,
    epochs: int,
    seed: int,
) -> LogBilinear:
    """Train one model replica per partition and take their token-weighted average with a two-level aggregation."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network, np.random.default_rng([seed, TaskContext.get().partitionId()])
        )
        for batch in slice_batches(batches):
            tokens = tokenize(get_text_array(batch))
            symbols = vocabulary.symbols(tokens.distinct)[tokens.codes]
            for _ in range(epochs):
                trainer.learn(symbols, tokens.counts)
        yield from _emit_weights_batch(
            trainer.tokens, trainer.tokens * trainer.model.weights.astype(float)
        )

    num_partitions = math.isqrt(get_shuffle_partitions(texts_df.sparkSession))
    partial_sums_df = (
        texts_df.mapInArrow(train_partition, _WEIGHTS_SCHEMA)
        .repartition(num_partitions)
        .mapInArrow(_sum_weights, _WEIGHTS_SCHEMA)
    )
    for total in _sum_weights(partial_sums_df.toArrow().to_batches()):
        mean_weights = (
            total["weights"].flatten().to_numpy() / total["tokens"][0].as_py()
        )
        return replace(
            network,
            weights=mean_weights.reshape(network.weights.shape).astype(np.float32),
        )
    return network


def _sum_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_count, weights = 0, 0.0
    for batch in filter(len, batches):
        token_count += pc.sum(batch["tokens"]).as_py()
        weights += (
            batch["weights"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        )
    yield from _emit_weights_batch(token_count, weights)


def _emit_weights_batch(
    token_count: int, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if token_count:
        yield pa.record_batch(
            {
                "tokens": [token_count],
                "weights": to_list_array(weights.ravel(), [0, weights.size]),
            }
        )


def _score_texts(texts: pa.Array, vocabulary: Vocabulary, network: LogBilinear) -> list:
    """Return each text's token counts and partial scores, and the rare words whose counts still need a lookup."""
    tokens = tokenize(texts)
    symbols = vocabulary.symbols(tokens.distinct)
    word_indices = lookup_indices(tokens.distinct, vocabulary.words)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[word_indices] + 1)
    conditional_log_probs = log_counts - np.log10(vocabulary.masses)[symbols]

    sequence = symbols[tokens.codes]
    symbol_log_probs = network.log_probabilities(
        sequence, network.histories(sequence, tokens.counts)
    ) / math.log(10)
    is_rare = (word_indices < 0)[tokens.codes]
    starts = lengths_to_offsets(tokens.counts)[:-1]
    n_rare = sum_segments(is_rare, tokens.counts)
    return [
        tokens.counts,
        tokens.counts - n_rare,
        np.add.reduceat(log_counts[tokens.codes], starts),
        np.add.reduceat(symbol_log_probs + conditional_log_probs[tokens.codes], starts),
        to_list_array(
            tokens.distinct.take(tokens.codes[is_rare]), lengths_to_offsets(n_rare)
        ),
    ]
