import re
from itertools import product
from random import Random

from pyspark.sql.functions import col, length

from ebbline.llm import lines
from tests.comparing import assert_same_rows, to_indexed_pandas, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)

PASSAGE = prose(0, words=200, per_line=5)


def collect_chunks(spark, texts):
    chunked_df = make_documents_df(spark, texts).select(
        "doc_id", lines.split_into_chunks(col("text")).alias("chunks")
    )
    return [
        [] if chunks is None else list(chunks)
        for chunks in to_indexed_pandas(chunked_df).chunks
    ]


def split_lines(text):
    return re.split(r"\n(?=[^\S\n]*\S)", text, flags=re.ASCII)


def compute_expected_rows(spark, texts):
    """Compute the expected rows by brute force, comparing all chunks and all line spans of any length."""
    seen, first_ends, expected = set(), {}, []
    for doc_id, (text, chunks) in enumerate(zip(texts, collect_chunks(spark, texts))):
        doc_lines, removed = split_lines(text or ""), set()
        line_to_chunk = [
            chunk_index
            for chunk_index, chunk in enumerate(chunks)
            for _ in split_lines(chunk)
        ]
        for chunk_index, chunk in enumerate(chunks):
            if (
                chunk.rstrip("\n") in seen
                and sum(bool(split_words(line)) for line in chunk.split("\n")) >= 2
            ):
                removed.update(
                    i
                    for i, line_chunk in enumerate(line_to_chunk)
                    if line_chunk == chunk_index
                )
            seen.add(chunk.rstrip("\n"))
        word_counts = [len(split_words(line)) for line in doc_lines]
        for start in range(len(doc_lines)):
            for stop in range(start + 2, len(doc_lines) + 1):
                if (
                    sum(word_counts[start:stop]) > 50
                    and sum(map(bool, word_counts[start:stop])) >= 2
                ):
                    first_end = first_ends.setdefault(
                        "\n".join(doc_lines[start:stop]).rstrip("\n"), (doc_id, stop)
                    )
                    removed.update(
                        range(start, stop) if first_end <= (doc_id, start) else ()
                    )
        remaining_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        expected.append(
            (
                doc_id,
                text and remaining_text,
                len({line_to_chunk[i] for i in removed}),
                len(text or "") - len(remaining_text),
            )
        )
    return expected


def test_chunks_span_multiple_lines_and_reconstruct_text(spark):
    texts = [prose(seed, words=5 * seed, per_line=5) for seed in range(2, 40)]
    assert all(
        "\n" in chunk for chunks in collect_chunks(spark, texts) for chunk in chunks
    )
    texts += [*EDGE_CASE_TEXTS, prose(1, words=100_000, per_line=2)]
    assert ["\n".join(chunks) for chunks in collect_chunks(spark, texts)] == [
        text or "" for text in texts
    ]


def test_chunk_boundaries_are_stable_when_lines_are_prepended(spark):
    baseline, *shifted = collect_chunks(
        spark,
        [PASSAGE] + [f"{prose(seed, 5 * seed, 5)}\n{PASSAGE}" for seed in range(1, 9)],
    )
    assert len(baseline) > 8 and all(
        chunks[-len(baseline) + 2 :] == baseline[2:] for chunks in shifted
    )


def test_removes_all_but_first_occurrence(spark):
    rng = Random(0)
    parts = [prose(seed, 5 * seed, 5) for seed in range(1, 14)]
    mixed = [
        rng.choice(["\n", "\n\n"]).join(rng.choices(parts, k=3)) for _ in range(60)
    ]
    texts = [
        *mixed,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{prose(100 + seed)}\n{PASSAGE}" for seed in range(150)),
    ]
    expected = compute_expected_rows(spark, texts)
    assert_same_rows(
        collect_rows(
            lines.deduplicate_chunks_with_stats(make_documents_df(spark, texts))
        ),
        expected,
    )
    assert all(
        removed_chars > 0.8 * len(PASSAGE) for *_, removed_chars in expected[-100:]
    )


def test_removes_entire_multi_paragraph_duplicates_mid_document(spark):
    texts, expected = [], []
    for seed, (num_paragraphs, words_per_paragraph) in enumerate(
        product(range(2, 7), [26, 60, 90])
    ):
        passage = prose(seed, num_paragraphs * words_per_paragraph, words_per_paragraph)
        for copy_index, ending in enumerate(["\n", "\n", "\n\n", "\n \n"]):
            before = prose(1000 + len(texts), 60 * (copy_index + 1), 60)
            after = prose(2000 + len(texts), 180, 60)
            texts.append(f"{before}\n{passage}{ending}{after}")
            expected.append(f"{before}\n{after}" if copy_index else texts[-1])
    assert (
        list(
            to_indexed_pandas(
                lines.deduplicate_chunks_with_stats(make_documents_df(spark, texts))
            ).text
        )
        == expected
    )
    assert (
        list(
            to_indexed_pandas(
                lines.deduplicate_chunks(make_documents_df(spark, texts))
            ).text
        )
        == expected
    )


def test_deduplicates_variable_length_overlapping_and_periodic_passages(spark):
    rng = Random(1)
    line_pool = [
        prose(seed, rng.choice([1, 2, 5, 24, 25, 26, 49, 50, 70]), 70)
        for seed in range(60)
    ]
    excerpts = [
        "\n".join(line_pool[start : start + size])
        for start in range(60)
        for size in range(1, 8)
    ]
    texts = [f"\nfiller{i}\n".join(rng.choices(excerpts, k=2)) for i in range(80)]
    texts += [
        "\n".join([prose(100 + repeats, 30, 30)] * repeats) for repeats in range(2, 8)
    ]
    assert_same_rows(
        collect_rows(
            lines.deduplicate_chunks_with_stats(make_documents_df(spark, texts))
        ),
        compute_expected_rows(spark, texts),
    )


def test_removing_long_duplicate_leaves_no_blank_lines(spark):
    text = prose(1, words=40_000, per_line=2)
    assert list(
        to_indexed_pandas(
            lines.deduplicate_chunks_with_stats(
                make_documents_df(spark, [text, f" \n\n{text}\n"])
            )
        ).text
    ) == [text, ""]


def test_keeps_single_shared_line(spark):
    texts = [
        f"{prose(seed)}\nAll rights reserved.\n{prose(seed + 50)}" for seed in range(20)
    ]
    assert (
        list(
            to_indexed_pandas(
                lines.deduplicate_chunks_with_stats(make_documents_df(spark, texts))
            ).text
        )
        == texts
    )


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        lines, "fingerprint", lambda content: length(content).cast("long")
    )
    result = to_indexed_pandas(
        lines.deduplicate_chunks_with_stats(
            make_documents_df(spark, ["aa\nbb", "cc\ndd", "aa\nbb"])
        )
    )
    assert list(result.text) == ["aa\nbb", "cc\ndd", ""]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    texts = [prose(1), prose(1), prose(2), prose(2), prose(2), None]
    ids = [1, None, 2, 2, 3, 4]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids),
        "removed",
        "rest",
        "chunks",
        "removed_chunks",
    )
    assert_same_rows(
        collect_rows(lines.deduplicate_chunks(docs_df)),
        collect_rows(docs_df.where("nvl(doc_id, 0) % 2 = 0")),
    )
    assert (
        lines.deduplicate_chunks_with_stats(docs_df).where("removed_chunks > 0").count()
        == 2
    )
