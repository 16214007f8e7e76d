"""Build a filtered, deduplicated, mixed and tokenised training stream from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, xxhash64

from ebbline.llm import bpe, lines, mixing, near_duplicates, quality
from ebbline.llm.frames import read_corpus_table, checkpoint_to_storage
from ebbline.llm.jobs import BYTE_RANKS_FILE
from ebbline.llm.pieces import resolve_tokenizer_path
from ebbline.settings import Settings


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents left empty."""
    deduped_df = lines.deduplicate_chunks(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, dropping documents beyond each source's quota."""
    return mixing.build_mixed_stream(
        docs,
        mixing.compute_tempered_weights(docs),
        seed=Settings.from_session(spark).seed,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether they decode back to the original text."""
    tokenizer = bpe.ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    hashed_df = docs.select(
        "doc_id",
        "source",
        "text",
        xxhash64(coalesce("text", lit(""))).alias("checksum"),
    )
    output_cols = ["n_tokens", "token_ids", "decoded"]
    encoded_df = bpe.encode_documents(
        hashed_df, tokenizer, output_cols, keep=["doc_id", "source", "checksum"]
    )
    return encoded_df.withColumn(
        "round_trips", xxhash64("decoded") == col("checksum")
    ).drop("checksum", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
