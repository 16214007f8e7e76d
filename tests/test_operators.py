"""Test distributed operators against brute-force Python implementations."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id, sqrt, when

from ebbline.operators import grouping, joins, quantiles, ranking, sampling
from ebbline.operators.frames import create_small_df
from ebbline.operators.mann_whitney import mann_whitney
from ebbline.operators.scaling import ScalingStats
from ebbline.session import BROADCAST_LIMIT_KEY
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return rows with a skewed leading sort key, as both a sorted list and a shuffled DataFrame."""
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "", "é", "z", "hot", "hot", "hot", "hot"]), 2**62 + i)
        for i in range(3000)
    ]
    df = create_small_df(spark, rows, "name string, id long").repartition(4)
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])), df


def test_row_numbers_follow_global_sort_order(lopsided):
    sorted_rows, df = lopsided
    numbered_df = ranking.with_row_number(df, ["name", "id"], "position")
    assert_same_rows(
        collect_rows(numbered_df),
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_skewed_leading_key_is_split_across_ranges(lopsided):
    sorted_rows, df = lopsided
    range_sizes = dict(
        ranking.with_range_id(df, ["name", "id"], "range")
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(range_sizes.values()) < len(sorted_rows) / 10


def test_query_plan_stays_small_with_thousands_of_ranges(spark, monkeypatch, capsys):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", ranking.SAMPLES_PER_RANGE)
    single_range_df = ranking.with_range_id(spark.range(80_000), ["id"], "range").where(
        "range = 4321"
    )
    assert [row.id for row in single_range_df.collect()] == list(
        range(4321 * 16, 4322 * 16)
    )
    single_range_df.explain()
    assert capsys.readouterr().out.count("CASE WHEN") == 13


@pytest.mark.parametrize("sizes", [[1, 2998, 1], [0, 700, 0, 0, 2300, 0], [3000]])
def test_slices_match_requested_sizes(lopsided, sizes):
    sorted_rows, df = lopsided
    slice_ids = [slice_id for slice_id, size in enumerate(sizes) for _ in range(size)]
    sliced_df = ranking.with_slice_id(df, ["name", "id"], sizes, "slice")
    assert_same_rows(
        collect_rows(sliced_df),
        [(*row, slice_id) for row, slice_id in zip(sorted_rows, slice_ids)],
    )


def test_running_totals_accumulate_across_ranges_of_extreme_doubles(spark):
    values = [
        -math.inf,
        -1e300,
        *(1 + step * 2**-52 for step in range(900)),
        1e300,
        math.inf,
    ]
    weights = [i % 5 for i in range(len(values))]
    df = create_small_df(
        spark, zip(values, weights), "value double, weight long"
    ).repartition(3)
    totals_df = ranking.with_running_totals(df, ["value"], {"total": col("weight")})
    assert [row.total for row in sorted(totals_df.collect())] == list(
        accumulate(weights)
    )


@pytest.mark.parametrize(("size", "last"), [(0, None), (9, "K9"), (10, "K10")])
def test_surrogate_key_width_matches_row_count_digits(spark, size, last):
    keys = [
        row.key
        for row in ranking.with_surrogate_key(
            spark.range(size), ["id"], "key", "K"
        ).collect()
    ]
    assert len(set(keys)) == size and max(keys, default=None) == last


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.lognormal(5, 3, 4000).tolist(),
        "one hot value": [7.0] * 2000 + rng.normal(7, 1, 1000).tolist(),
        "pair": [-1.0, 2.0],
        "single": [3.5],
    }
    rows = [
        (name, value)
        for name, values in {**groups, "nulls": []}.items()
        for value in [*values, None]
    ]
    probabilities = {
        "min": 0.0,
        "low": 0.001,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.999,
        "max": 1.0,
    }
    actual_df = quantiles.exact_quantiles(
        create_small_df(spark, rows, "name string, value double"),
        ["name"],
        probabilities,
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = create_small_df(
        spark, [("b", 2), ("a", 2), ("A", 1), (None, 9)], "value string, n long"
    )
    assert counts_df.agg(grouping.most_frequent("value", "n")).first()[0] == "a"


def test_first_and_last_row_per_key_preserve_nulls(spark):
    df = create_small_df(
        spark,
        [("k", 2, "late"), ("k", 1, None), ("k", 3, None)],
        "key string, n int, note string",
    )
    assert collect_rows(grouping.first_per(df, "key", ["n"], ["note"])) == [
        ("k", 1, None)
    ]
    assert collect_rows(grouping.last_per_key(df, "key", ["n"], ["note"])) == [
        ("k", 3, None)
    ]


@pytest.fixture
def skewed_keys(spark):
    """Return a skewed DataFrame (1/3 key 7, 1/3 null) and a lookup table covering most keys, in an isolated session."""
    session = spark.newSession()
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1100)
    lookup_df = session.range(1000).selectExpr(
        "id as key", "concat('label ', id) as label"
    )
    return session.range(30_000).withColumn("key", join_key), lookup_df


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [("1MB", "BroadcastHashJoin"), ("30k", "SortMergeJoin"), ("-1", "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    skewed_keys, capsys, limit, strategy
):
    df, lookup_df = skewed_keys
    df.sparkSession.conf.set(BROADCAST_LIMIT_KEY, limit)
    joined_df = joins.join_lookups(df, {"key": lookup_df}, "id")
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", "left"))
    )


def test_shuffle_lookup_join_spreads_hot_and_null_keys_across_partitions(skewed_keys):
    df, lookup_df = skewed_keys
    df.sparkSession.conf.set(BROADCAST_LIMIT_KEY, "-1")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = joins.join_lookups(df, {"key": lookup_df}, "id").withColumn(
        "task", spark_partition_id()
    )
    assert max(Counter(collect_rows(joined_df.select("key", "task"))).values()) < 7000


def test_skew_join_spreads_hot_key_across_all_partitions(skewed_keys):
    df, lookup_df = skewed_keys
    df.sparkSession.conf.set(BROADCAST_LIMIT_KEY, "-1")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = joins.skew_join(df, lookup_df, "key", col("id"), salts_per_task=32)
    assert_same_rows(collect_rows(joined_df), collect_rows(df.join(lookup_df, "key")))
    partition_assignments = (
        joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert partition_assignments.query("key == 7").task.nunique() == 3


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "concat('C', id) as name", f"int(id < {num_positives}) as label"
    )


@pytest.mark.parametrize(
    ("zeros", "ones", "tested"),
    [(1003, 502, (201, 100)), (2, 3, (0, 1)), (40, 0, (8, 0))],
)
def test_stratified_split_has_exact_sizes_per_class(spark, zeros, ones, tested):
    split_rows = sampling.with_stratified_split(
        make_labelled_df(spark, zeros, ones), "name", "label", seed=42
    ).collect()
    sizes = Counter((row.label, row.split, row.fold) for row in split_rows)
    for label, class_size in enumerate([zeros, ones]):
        fold_sizes = [sizes[label, "train", fold] for fold in range(sampling.NUM_FOLDS)]
        assert sizes[label, "test", None] == tested[label]
        assert (
            sum(fold_sizes) == class_size - tested[label]
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_stratified_split_depends_on_seed_but_not_partitioning(spark):
    def get_holdout_keys(df, seed):
        return {
            row.name
            for row in sampling.with_stratified_split(df, "name", "label", seed)
            .where("split = 'test'")
            .collect()
        }

    df = make_labelled_df(spark, 3000, 2000)
    holdout_keys = get_holdout_keys(df, 42)
    assert holdout_keys == get_holdout_keys(df.repartition(7), 42)
    assert len(holdout_keys & get_holdout_keys(df, 43)) == pytest.approx(
        len(holdout_keys) / 5, rel=0.25
    )
    assert np.mean([int(key[1:]) for key in holdout_keys]) == pytest.approx(
        2500, rel=0.05
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(10, {0: 7, 1: 3}), (0, {}), (5000, {0: 750, 1: 250})]
)
def test_stratified_sample_preserves_class_proportions_rounding_half_up(
    spark, size, expected
):
    sample_df = sampling.with_stratified_sample(
        make_labelled_df(spark, 750, 250), "name", "label", size, seed=42
    )
    assert (
        Counter(row.label for row in sample_df.where("sampled").collect()) == expected
    )


def test_scaling_uses_population_stddev_and_maps_constant_features_to_zero(spark):
    df = create_small_df(
        spark,
        [([float(value), 0.1],) for value in (1, 2, 3, 4)],
        "vector array<double>",
    )
    scaled_df = df.select(ScalingStats.fit(df, "vector").apply("vector"))
    expected = [[(value - 2.5) / math.sqrt(1.25), 0.0] for value in (1, 2, 3, 4)]
    np.testing.assert_allclose(sorted(row[0] for row in scaled_df.collect()), expected)


def test_scaling_is_independent_of_row_order(spark):
    df = spark.range(5000).select(
        array(sqrt("id") * 1e6, col("id") % 7 / 10).alias("vector")
    )
    assert ScalingStats.fit(df, "vector") == ScalingStats.fit(
        df.repartition(5), "vector"
    )


def run_mann_whitney(spark, first, second):
    rows = (
        [(value, True) for value in first]
        + [(value, False) for value in second]
        + [(None, True), (1, None)]
    )
    return mann_whitney(
        create_small_df(spark, rows, "x int, first boolean"),
        col("x"),
        col("first"),
        ~col("first"),
    )


def test_mann_whitney_matches_mid_rank_reference(spark):
    rng = np.random.default_rng(3)
    first = rng.poisson(40, 700) * rng.integers(2, size=700)
    second = rng.poisson(25, 400)
    pooled = np.concatenate([first, second])
    mid_ranks = (pooled[:, None] > pooled).sum(axis=1) + (
        (pooled[:, None] == pooled).sum(axis=1) + 1
    ) / 2
    u = mid_ranks[:700].sum() - 700 * 701 / 2
    z = (abs(u - 700 * 400 / 2) - 0.5) / math.sqrt(700 * 400 / 1099 * mid_ranks.var())
    actual = run_mann_whitney(spark, first.tolist(), second.tolist())
    assert actual == pytest.approx((700, 400, u, z, math.erfc(z / math.sqrt(2))))


@pytest.mark.parametrize(
    ("first", "second", "u"), [([5, 5], [5], 1.0), ([1, 2], [], 0.0), ([], [], 0.0)]
)
def test_mann_whitney_has_no_z_or_p_value_for_empty_or_all_tied_samples(
    spark, first, second, u
):
    assert run_mann_whitney(spark, first, second) == (
        len(first),
        len(second),
        u,
        None,
        None,
    )
