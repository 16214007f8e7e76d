"""Jobs that run each corpus operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from ebbline.llm import (
    bpe,
    language,
    lines,
    mixing,
    near_duplicates,
    quality,
    scoring,
    token_files,
)
from ebbline.llm.frames import read_corpus_table, new_scratch_path
from ebbline.llm.neighbours import PermutationIndex
from ebbline.llm.pages.extraction import extract_main_text, fit_extractor
from ebbline.llm.pieces import resolve_tokenizer_path
from ebbline.llm.text import in_fold
from ebbline.settings import Settings

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language of every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", in_fold(4, 2).alias("held_out")
    )
    return language.identify_languages(
        docs,
        language.fit_language_model(docs.filter("NOT held_out")),
        ["doc_id", "held_out"],
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's defects and score its quality by a weighted vote of the rules."""
    return quality.score_quality(read_corpus_table(spark, data_dir), keep=["doc_id"])


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, notices, adverts and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(
        pages, fit_extractor(pages, seed=Settings.from_session(spark).seed)
    )


def source_mix(spark: SparkSession, data_dir: str, power: float = 0.5) -> DataFrame:
    """Assign each document a position in a mixed stream, weighted so that no source dominates."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source")
    return mixing.assign_mix_positions(
        docs,
        mixing.compute_tempered_weights(docs, power),
        seed=Settings.from_session(spark).seed,
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each embedding whose id is divisible by ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(embeddings, seed=Settings.from_session(spark).seed)
    return index.search(embeddings.filter(col("vec_id") % every == 0), k)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of its exact and near duplicates."""
    return near_duplicates.duplicate_classes(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.ByteBpe.from_rank_file(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    encoded_df = bpe.encode_documents(
        read_corpus_table(spark, data_dir),
        vocabulary,
        ["n_tokens", "packed_ids", "decoded"],
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def binary_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as flat token id files, then read them back and return each one's offset and checksum.

    If ``output_dir`` is not set, the files are written to the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line spans from each document that already appear earlier in the corpus."""
    return lines.deduplicate_chunks_with_stats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unigram and log-bilinear models on six sevenths of the documents, then score every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    model = scoring.fit_language_model(
        docs.filter("NOT held_out"), seed=Settings.from_session(spark).seed
    )
    return scoring.score_documents(docs, model, ["doc_id", "held_out"])
