"""Small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from ebbline.operators.frames import create_small_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
FUNCTION_WORDS = "the of and a to in is it".split()

# Synthetic edge cases: null, empty, whitespace, repetition, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "12 34 -- !!",
    "a a a a",
    "Same line\nSame line\n\n\nSame line \nSame line\n",
    "\nstarts and ends with a line feed\n",
    "naïve Straße İstanbul ΟΔΟΣ e\u0301 日本語のテキスト 👩\u200d👩\u200d👧 🙂",
    "no\u00a0break \u00a0 \u2003wide\u3000spaces \x85 next\x1c\x00nul",
    "don't we'll I'M <|endoftext|> x  y   \n\n z ",
]


def prose(seed: int, words: int = 120, per_line: int = 15) -> str:
    """Generate sentences of synthetic words, one per line. Texts from different seeds share no word 5-gram."""
    rng = Random(seed)

    def make_word(position: int) -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    lines = (
        map(make_word, range(start, min(start + per_line, words)))
        for start in range(0, words, per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Return the text on one line, replacing each word at ``positions`` with ``prefix`` plus its index."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to each text's index."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' temporary and output columns, plus a dotted name and a map column."""
    names = [
        "row",
        "key",
        "size",
        "count",
        "word",
        "number",
        "node",
        "doc",
        "_salt",
        "_range",
        "odd.name",
        *extra_names,
    ]
    unhashable = create_map(lit(1), lit(2)).alias("map")
    return df.select("*", *(lit("mine").alias(name) for name in names), unhashable)
