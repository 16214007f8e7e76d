"""Deduplicate multi-line spans across a corpus.

Texts are split by content-defined chunking, with a boundary at each local minimum of a rolling hash over the line
hashes. A boundary depends only on nearby lines, so duplicate text is split the same way regardless of what precedes
it. Boundaries are never adjacent: a chunk has at least two lines, and three on average. Later occurrences of a
chunk are removed regardless of word count.

A passage is any span of two or more lines with more than ``PASSAGE_WORDS`` words. Its later occurrences are removed
in full, regardless of chunk boundaries. To achieve this, the shortest passage starting at each line and the shortest
ending at each line are also matched. Together they cover every longer passage.

Chunks and passages are matched by fingerprint first. Overlapping matches are merged into runs, and only those runs
are shuffled as bytes for comparison with their first occurrence. Everything is implemented as column expressions,
and the corpus text is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from ebbline.llm.frames import pack_columns, checkpoint_to_storage, unpack_columns
from ebbline.llm.text import indices, let
from ebbline.operators.joins import skew_join

WINDOW = 2
PASSAGE_WORDS = 50

# Split only on newlines followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def deduplicate_chunks_with_stats(
    docs: DataFrame, window_size: int = WINDOW
) -> DataFrame:
    """Deduplicate multi-line chunks and passages in ``text``, keeping the first by ``doc_id`` and position.

    A passage that overlaps its own first occurrence is not considered a duplicate.

    Returns one row per input row. Null, empty and single-line texts are unchanged, and a text that has all its words
    removed becomes empty. Rows with the same id and text are treated as one document and get the same result.
    Null ids sort first.

    Args:
        window_size: Number of lines in the rolling hash window.

    Returns:
        All input columns with ``text`` deduplicated, followed by ``removed_chunks`` (the number of chunks fully or
        partly removed) and ``removed_chars``. These replace any existing columns with the same name.
    """
    return _deduplicate(docs, window_size, report=True)


def deduplicate_chunks(docs: DataFrame, window_size: int = WINDOW) -> DataFrame:
    """Like :func:`deduplicate_chunks_with_stats`, but add no columns and drop documents emptied by deduplication."""
    return _deduplicate(docs, window_size, report=False)


def split_into_chunks(text: Column, window_size: int = WINDOW) -> Column:
    """Split a text into an array of chunks. Joining them with newlines reproduces the original text."""

    def build_chunks(lines: Column) -> Column:
        return transform(
            _chunk_spans(lines, window_size),
            lambda span: _join_lines(lines, _line_numbers(span)),
        )

    return let(split(text, _LINE_BREAK), build_chunks)


def fingerprint(content: Column) -> Column:
    """Hash a chunk or passage to find candidate duplicates before the byte-for-byte comparison."""
    return xxhash64(content)


def _deduplicate(docs: DataFrame, window_size: int, report: bool) -> DataFrame:
    text = col("row.text")
    keyed_df = pack_columns(
        docs, doc=struct("doc_id", xxhash64("text").alias("version"))
    )
    fingerprints = checkpoint_to_storage(
        _compute_fingerprints(keyed_df, window_size), "span-fingerprints"
    )

    position = struct("doc", "start")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(position).alias("first"), count("*").alias("size")
    )
    groups = checkpoint_to_storage(groups.filter(col("size") > 1), "repeated-spans")
    runs = checkpoint_to_storage(
        _merge_duplicate_spans(
            skew_join(fingerprints, groups, "fingerprint", position, sizes=groups)
        ),
        "repeated-runs",
    )
    source_counts = runs.groupBy("source").agg(count("*").alias("size"))
    originals = source_counts.groupBy(col("source.doc").alias("doc")).agg(
        collect_list("source").alias("firsts")
    )
    duplicates = runs.groupBy("doc").agg(
        collect_list(struct("span", "source")).alias("laters")
    )
    marked = checkpoint_to_storage(
        keyed_df.join(originals.join(duplicates, "doc", "full"), "doc", "left"),
        "marked-documents",
    )

    has_candidates = col("laters").isNotNull()
    verified_df = marked.filter(has_candidates).join(
        _verify_duplicate_spans(marked, source_counts), "doc", "left"
    )
    removed_lines = coalesce(
        flatten(transform("removed", _line_numbers)), array().cast("array<int>")
    )
    deduplicated_df = verified_df.select(
        "row",
        _remove_spans(text, removed_lines),
        _count_affected_chunks(text, removed_lines, window_size),
    )
    results = (
        marked.filter(~has_candidates)
        .select("row", text.alias("rest"), lit(0).alias("chunks"))
        .union(deduplicated_df)
    )

    remaining_text = col("rest")
    removed_chunks = col("chunks")
    if not report:
        return unpack_columns(
            results.filter((removed_chunks == 0) | (remaining_text != "")),
            text=remaining_text,
        )
    removed_chars = coalesce(length(text) - length(remaining_text), lit(0))
    return unpack_columns(
        results,
        text=remaining_text,
        removed_chunks=removed_chunks.cast("long"),
        removed_chars=removed_chars.cast("long"),
    )


def _compute_fingerprints(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc``, ``start``, ``stop`` and ``fingerprint`` for every multi-line chunk and shortest passage."""

    def fingerprint_spans(lines: Column) -> Column:
        def add_fingerprint(span: Column) -> Column:
            return span.withField(
                "fingerprint", fingerprint(_get_span_text(lines, span))
            )

        def get_multiline_spans(words: Column) -> Column:
            spans = _deduplicate_spans(
                concat(_chunk_spans(lines, window_size), _passage_spans(words))
            )
            # Only the first line of a text can be blank.
            return F.filter(
                spans,
                lambda span: span.stop - span.start
                > when(words[span.start] > 0, 1).otherwise(2),
            )

        word_counts = transform(lines, lambda line: regexp_count(line, lit(r"\S+")))
        return transform(let(word_counts, get_multiline_spans), add_fingerprint)

    return keyed_df.select(
        "doc", inline(let(split("row.text", _LINE_BREAK), fingerprint_spans))
    )


def _merge_duplicate_spans(matched_df: DataFrame) -> DataFrame:
    """Merge overlapping duplicates of the same source text into rows of ``doc``, ``span`` and ``source``."""
    start = col("start")
    stop = col("stop")
    shift = col("shift")
    origin = col("origin")
    aligned_df = matched_df.withColumns(
        {"origin": col("first.doc"), "shift": col("first.start") - start}
    )
    duplicates = aligned_df.filter((origin != col("doc")) | (stop + shift <= start))

    window_spec = Window.partitionBy("doc", "origin", "shift").orderBy("start", "stop")
    prev_max_stop = F.max(stop).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = duplicates.withColumn(
        "opening", when(start >= coalesce(prev_max_stop, lit(0)), start)
    )
    with_run_ids = with_run_starts.withColumn("run", F.max("opening").over(window_spec))
    runs = with_run_ids.groupBy("doc", "origin", "shift", "run").agg(
        F.min(start).alias("start"), F.max(stop).alias("stop")
    )
    source = struct(
        origin.alias("doc"), _span(start + shift, stop + shift).alias("span")
    )
    return runs.select("doc", _span(start, stop).alias("span"), source.alias("source"))


def _verify_duplicate_spans(marked: DataFrame, source_counts: DataFrame) -> DataFrame:
    """Collect each document's candidate spans that match their source byte for byte into ``removed``."""

    def explode_runs(runs_col: str, output_col: str) -> DataFrame:
        def extract_run_texts(lines: Column) -> Column:
            return transform(
                runs_col,
                lambda run: struct(
                    run.alias("run"), _get_span_text(lines, run.span).alias(output_col)
                ),
            )

        return marked.filter(F.size(runs_col) > 0).select(
            "doc", inline(let(split("row.text", _LINE_BREAK), extract_run_texts))
        )

    originals = explode_runs("firsts", "original").select(
        col("run").alias("source"), "original"
    )
    duplicates = explode_runs("laters", "copy").select("doc", "run.*", "copy")
    joined_df = skew_join(
        duplicates, originals, "source", struct("doc", "span"), sizes=source_counts
    )
    is_exact_match = col("copy") == col("original")
    return joined_df.groupBy("doc").agg(
        collect_set(when(is_exact_match, col("span"))).alias("removed")
    )


def _remove_spans(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return _join_lines(
            lines, array_except(indices(0, F.size(lines)), removed_lines)
        )

    return let(
        let(split(text, _LINE_BREAK), join_remaining_lines),
        lambda remaining: when(remaining.rlike(r"\S"), remaining).otherwise(""),
    )


def _count_affected_chunks(
    text: Column, removed_lines: Column, window_size: int
) -> Column:
    """Count the chunks that contain at least one of ``removed_lines``."""
    spans = let(
        split(text, _LINE_BREAK), lambda lines: _chunk_spans(lines, window_size)
    )
    chunk_ids = _sizes_to_segment_ids(
        transform(spans, lambda span: span.stop - span.start)
    )
    return F.size(
        array_distinct(
            let(
                chunk_ids,
                lambda line_to_chunk: transform(
                    removed_lines, lambda i: line_to_chunk[i]
                ),
            )
        )
    )


def _chunk_spans(lines: Column, window_size: int) -> Column:
    hashes = transform(lines, lambda line: xxhash64(substring_index(line, "\n", 1)))
    minima = let(
        let(
            hashes, lambda line_hashes: _compute_rolling_hash(line_hashes, window_size)
        ),
        _find_local_minima,
    )

    def build_spans(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: _span(start, coalesce(get(starts, i + 1), F.size(lines))),
        )

    return let(concat(array(lit(0)), transform(minima, lambda i: i + 1)), build_spans)


def _passage_spans(words: Column) -> Column:
    """Return the shortest passages starting and ending at each line, given per-line word counts in ``words``."""

    def build_spans(word_to_line: Column) -> Column:
        def get_shortest_passages(first_word: Column) -> Column:
            line = word_to_line[first_word]
            end_line = get(word_to_line, first_word + PASSAGE_WORDS)
            start_line = get(word_to_line, first_word + words[line] - 1 - PASSAGE_WORDS)
            return array(
                when(
                    end_line.isNotNull() & (line + 1 < F.size(words)),
                    _span(line, greatest(end_line, line + 1) + 1),
                ),
                when(
                    start_line.isNotNull() & (line > 0),
                    _span(least(start_line, line - 1), line + 1),
                ),
            )

        first_words = F.filter(
            indices(0, F.size(word_to_line)),
            lambda i: ~word_to_line[i].eqNullSafe(get(word_to_line, i - 1)),
        )
        return F.filter(
            flatten(transform(first_words, get_shortest_passages)),
            lambda span: span.isNotNull(),
        )

    return let(_sizes_to_segment_ids(words), build_spans)


def _span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open line range ``[start, stop)``."""
    return struct(start.alias("start"), stop.alias("stop"))


def _deduplicate_spans(spans: Column) -> Column:
    """Return the distinct spans. They are packed into longs first because Spark compares array structs pairwise."""

    def unpack_span(packed_span: Column) -> Column:
        start = shiftright(packed_span, 32).cast("int")
        return _span(start, start + (packed_span % 2**32).cast("int"))

    packed_spans = transform(
        spans,
        lambda span: shiftleft(span.start.cast("long"), 32) + (span.stop - span.start),
    )
    return transform(array_distinct(packed_spans), unpack_span)


def _sizes_to_segment_ids(sizes: Column) -> Column:
    """Expand segment sizes into one segment id per element, e.g. ``[2, 1]`` becomes ``[0, 0, 1]``."""
    return flatten(
        transform(sizes, lambda size, segment_id: array_repeat(segment_id, size))
    )


def _line_numbers(span: Column) -> Column:
    return indices(span.start, span.stop)


def _join_lines(lines: Column, numbers: Column) -> Column:
    return array_join(transform(numbers, lambda i: get(lines, i)), "\n")


def _get_span_text(lines: Column, span: Column) -> Column:
    """Return the text of a multi-line span without trailing blank lines, which depend on the text that follows."""
    last_line = substring_index(get(lines, span.stop - 1), "\n", 1)
    return concat(
        _join_lines(lines, indices(span.start, span.stop - 1)), lit("\n"), last_line
    )


def _compute_rolling_hash(hashes: Column, window_size: int) -> Column:
    """Compute a cyclic polynomial hash: the XOR of the last ``window_size`` line hashes, each rotated by its lag."""

    def hash_window(current_hash: Column, i: Column) -> Column:
        lagged_hashes = (
            _rotate_left(coalesce(get(hashes, i - lag), lit(0)), lag)
            for lag in range(1, window_size)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, current_hash)

    return transform(hashes, hash_window)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _find_local_minima(hashes: Column) -> Column:
    """Return the line indices to split after, excluding any that would leave a single-line first or last chunk."""
    candidates = indices(1, F.size(hashes) - 2)
    return F.filter(
        candidates, lambda i: (hashes[i] < hashes[i - 1]) & (hashes[i] <= hashes[i + 1])
    )
