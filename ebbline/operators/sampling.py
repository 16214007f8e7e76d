"""Exact-size stratified splits and samples that are deterministic across runs and partitionings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from ebbline.functions.draws import seeded_hash
from ebbline.operators.ranking import SortOrder, with_slice_id

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5


def count_by_class(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def with_stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    test_fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a zero-based cross-validation ``fold``.

    Within each class of the binary label, the test set size is rounded to the nearest row, and fold sizes
    differ by at most one row.
    """
    part_sizes = []
    for class_size in count_by_class(df, label_col):
        test_size = _round_half_up(class_size * test_fraction)
        part_sizes.append(
            [
                test_size,
                *(
                    (class_size - test_size + fold) // num_folds
                    for fold in range(num_folds)
                ),
            ]
        )
    is_train = col("_part") > 0
    return _assign_stratified_parts(
        df, [label_col, seeded_hash(seed, "split", key_col), key_col], part_sizes
    ).select(
        *df.columns,
        when(is_train, "train").otherwise("test").alias("split"),
        when(is_train, col("_part") - 1).alias("fold"),
    )


def with_stratified_sample(
    df: DataFrame, key_col: str, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Flag exactly ``sample_size`` rows (or all, if fewer) as ``sampled``, stratified by the binary label."""
    negatives, positives = count_by_class(df, label_col)
    sample_size = min(sample_size, negatives + positives)
    sampled_positives = _round_half_up(
        Fraction(sample_size * positives, max(negatives + positives, 1))
    )
    sampled_negatives = sample_size - sampled_positives
    part_sizes = [
        [sampled_negatives, negatives - sampled_negatives],
        [sampled_positives, positives - sampled_positives],
    ]
    assigned_df = _assign_stratified_parts(
        df, [label_col, seeded_hash(seed, "sample", key_col), key_col], part_sizes
    )
    return assigned_df.select(*df.columns, (col("_part") == 0).alias("sampled"))


def _assign_stratified_parts(
    df: DataFrame, sort_order: SortOrder, part_sizes: Sequence[Sequence[int]]
) -> DataFrame:
    """Split each class into the given sizes, adding a zero-based ``_part``. ``sort_order`` must start with the label."""
    sliced_df = with_slice_id(
        df,
        sort_order,
        [size for class_part_sizes in part_sizes for size in class_part_sizes],
        "_part",
    )
    return sliced_df.withColumn("_part", col("_part") % len(part_sizes[0]))


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))
