from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ebbline.errors import ConfigurationError
from ebbline.llm.mixing import (
    MAX_PERIOD,
    MixWeights,
    assign_mix_positions,
    build_mixed_stream,
    build_pfair_schedule,
    compute_tempered_weights,
)
from ebbline.operators.frames import create_small_df
from tests.comparing import to_indexed_pandas, collect_rows
from tests.llm.corpora import with_conflicting_columns


def make_corpus_df(spark, source_counts):
    return create_small_df(
        spark,
        enumerate(Counter(source_counts).elements()),
        "doc_id long, source string",
    ).repartition(3)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12).filter(any))
def test_pfair_schedule_keeps_lag_below_one_block(slot_counts):
    period = sum(slot_counts)
    schedule = build_pfair_schedule(slot_counts)
    assert sorted(slot for source_slots in schedule for slot in source_slots) == list(
        range(period)
    )
    for slot_count, source_slots in zip(slot_counts, schedule):
        for step in range(period + 1):
            assert (
                abs(
                    sum(slot < step for slot in source_slots)
                    - Fraction(slot_count * step, period)
                )
                < 1
            )


def test_converts_weights_to_integer_slot_counts():
    assert MixWeights({"a": 0.5, "b": 0.3}, others=0.2).slots_per_period() == [5, 3, 2]
    assert MixWeights({"a": 1, "b": 1, "c": 1}).slots_per_period() == [1, 1, 1, 0]
    rounding_error = np.array([np.pi, np.e, 1]) / (np.pi + np.e + 1) * MAX_PERIOD
    rounding_error -= MixWeights({"a": np.pi, "b": np.e}, others=1).slots_per_period()
    assert ((0 <= rounding_error) & (rounding_error < 1)).all()
    with pytest.raises(ConfigurationError):
        MixWeights({"a": 0}).slots_per_period()


def test_every_prefix_matches_target_weights_until_a_source_is_exhausted(spark):
    weights = {"hot": 0.5, "small": 0.3, None: 0.2}
    docs_df = make_corpus_df(
        spark, {"hot": 3000, "small": 300, None: 400, "unlisted": 50}
    )
    positions = to_indexed_pandas(assign_mix_positions(docs_df, MixWeights(weights)))
    stream = positions[positions.in_mix].sort_values("slot")
    assert len(positions) == 3750 and list(stream.slot) == list(range(len(stream)))
    assert (stream.source == "small").sum() == 300 and positions.slot[
        positions.source == "unlisted"
    ].isna().all()
    assert ((stream.release <= stream.slot) & (stream.slot < stream.deadline)).all()
    for source, weight in weights.items():
        cumulative_counts = np.cumsum([name == source for name in stream.source])
        assert (
            np.abs(cumulative_counts - weight * np.arange(1, len(stream) + 1)).max() < 1
        )
    assert [
        doc_id
        for doc_id, _ in collect_rows(
            build_mixed_stream(docs_df.repartition(7), MixWeights(weights))
        )
    ] == list(stream.index)


def test_blocks_can_be_measured_in_characters(spark):
    length = when(col("source") == "long", 50).otherwise(10)
    docs_df = make_corpus_df(spark, {"long": 200, "short": 500})
    stream = collect_rows(
        build_mixed_stream(
            docs_df, MixWeights({"short": 1, "long": 1}), block_size=100, size=length
        )
    )
    assert [source for _, source in stream] == (["short"] * 10 + ["long"] * 2) * 50


def test_tempered_weights_downsample_dominant_source_and_keep_tiny_source(spark):
    docs_df = make_corpus_df(
        spark, {"hot": 1600, "a": 100, "b": 100, "c": 100, "tiny": 1}
    )
    mix_weights = compute_tempered_weights(docs_df)
    assert mix_weights.weights == {"hot": 400, "a": 100, "b": 100, "c": 100, "tiny": 1}
    # "hot" also fills the first two slots of the second period, before the schedule reaches an exhausted source.
    assert Counter(
        source for _, source in collect_rows(build_mixed_stream(docs_df, mix_weights))
    ) == {**mix_weights.weights, "hot": 402}


def test_groups_many_tiny_sources_into_others(spark):
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS source")
    mix_weights = compute_tempered_weights(docs_df)
    assert (
        mix_weights == MixWeights({}, others=30_000)
        and build_mixed_stream(docs_df, mix_weights).count() == 30_000
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "b", ""),
        (None, "b", "long " * 200_000),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, source string, text string"),
        "slot",
        "lane",
    )
    mix_weights = MixWeights({"a": 1, "b": 1})
    assert sorted(
        collect_rows(
            assign_mix_positions(docs_df, mix_weights).select("slot", "source")
        )
    ) == list(enumerate("abab"))
    assert build_mixed_stream(docs_df, mix_weights).columns == docs_df.columns
