"""Tune the boosted trees by cross-validation, without leaking oversampled rows into the validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ebbline.features.oversampling import oversample
from ebbline.models.families import BoostedTrees, boost_together
from ebbline.models.training import TrainingSet
from ebbline.operators.sampling import NUM_FOLDS
from ebbline.session import run_concurrently


class ConfusionMatrix(NamedTuple):
    """A model's confusion counts on one validation fold."""

    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def f1(self) -> float:
        return 2 * self.tp / max(2 * self.tp + self.fp + self.fn, 1)


def get_candidate_settings(baseline: BoostedTrees) -> list[BoostedTrees]:
    """Return the baseline and two variants with fewer, shallower trees and higher learning rates."""
    return [
        baseline,
        BoostedTrees(max(baseline.trees // 2, 1), depth=3, learning_rate=0.2),
        BoostedTrees(max(baseline.trees // 5, 1), depth=4, learning_rate=0.3),
    ]


def cross_validate(
    train_df: DataFrame, candidates: Sequence[BoostedTrees], seed: int
) -> dict[BoostedTrees, list[ConfusionMatrix]]:
    """Evaluate each candidate on each fold's real clients, oversampling and training on the other folds only."""

    def build_training_set(fold: int) -> TrainingSet:
        return TrainingSet.in_place(
            oversample(train_df.filter(col("fold") != fold), "features", seed),
            "features",
        )

    def evaluate_fold(candidate: BoostedTrees, fold: int) -> ConfusionMatrix:
        model = models[candidate, fold]
        predicted = col("score") >= model.cut
        actual = col("churn") == 1
        conditions = (
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        )
        return ConfusionMatrix(
            *model.score(train_df.filter(col("fold") == fold))
            .agg(*map(count_if, conditions))
            .first()
        )

    spark = train_df.sparkSession
    folds = range(NUM_FOLDS)
    training_sets = run_concurrently(
        spark, {fold: partial(build_training_set, fold) for fold in folds}
    )
    models = boost_together(candidates, list(training_sets.values()), seed)
    results = run_concurrently(
        spark, {trial: partial(evaluate_fold, *trial) for trial in models}
    )
    return {
        candidate: [results[candidate, fold] for fold in folds]
        for candidate in candidates
    }


def mean_f1(fold_results: Sequence[ConfusionMatrix]) -> float:
    """Return the mean F1 score across folds, the metric used to rank candidates."""
    return fmean(result.f1 for result in fold_results)
