"""Train six model families, with and without oversampling, and rank them on the same test set."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.features.encoding import is_train
from ebbline.features.oversampling import oversample
from ebbline.models import knn
from ebbline.models.families import BoostedTrees, Forest
from ebbline.models.training import (
    Classifier,
    Learner,
    TrainingSet,
    compute_holdout_confusion,
)
from ebbline.operators.classification import (
    CONFUSION_COUNTS,
    METRICS,
    evaluate,
    roc_points,
)
from ebbline.operators.frames import create_small_df
from ebbline.session import materialise, run_concurrently

BASELINE_MODEL = "logistic"

# Margin- and distance-based models need scaled features. Trees split on one feature at a time, so they do not.
VECTOR_COLUMN_BY_MODEL = {
    "boosted": "features",
    "forest": "features",
    "svm": "scaled",
    "knn": "scaled",
    "tree": "features",
    "logistic": "scaled",
}

# These families train on exact counts, so their results do not depend on row order.
_COUNTING_FAMILIES = (BoostedTrees, Forest)

RANKING_SCHEMA = (
    "model string, smote boolean, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double, "
    "recall double, f1 double, auc double, f1_rank int, recall_rank int, training_seconds double"
)


class Trial(NamedTuple):
    """A fitted model and its test metrics. For k-NN, ``classifier`` is None and ``seconds`` is the search time."""

    classifier: Classifier | None
    metrics: dict[str, Any]
    roc_curve: DataFrame
    seconds: float


def run_trials(
    features_df: DataFrame,
    family_factories: Mapping[str, Callable[[], Learner | knn.Neighbours]],
    seed: int,
) -> dict[tuple[str, bool], Trial]:
    """Train and evaluate each family with and without oversampling. ``BASELINE_MODEL`` is only trained without it.

    Each factory returns a family's hyperparameters, tuning them first if needed. Tuning and oversampling
    run concurrently. Models are then fitted sequentially so their timings do not affect each other,
    and finally evaluated concurrently.
    """
    spark = features_df.sparkSession
    train_df = features_df.filter(is_train())
    test_df = features_df.filter(~is_train())

    def balance_classes(vector_column: str) -> DataFrame:
        return materialise(oversample(train_df, vector_column, seed))

    fit_inputs = run_concurrently(
        spark,
        {
            **family_factories,
            **{
                column: partial(balance_classes, column)
                for column in VECTOR_COLUMN_BY_MODEL.values()
            },
        },
    )
    fit_results = {
        (name, smote): _fit_and_score(
            fit_inputs[name],
            VECTOR_COLUMN_BY_MODEL[name],
            seed,
            test_df,
            fit_inputs[VECTOR_COLUMN_BY_MODEL[name]] if smote else train_df,
        )
        for name in family_factories
        for smote in ((False,) if name == BASELINE_MODEL else (False, True))
    }
    return run_concurrently(
        spark,
        {
            variant: partial(_evaluate_trial, *result)
            for variant, result in fit_results.items()
        },
    )


def _fit_and_score(
    family: Learner | knn.Neighbours,
    vector_column: str,
    seed: int,
    test_df: DataFrame,
    train_df: DataFrame,
) -> tuple[Classifier | None, DataFrame, float]:
    """Fit a model and return it with its test set scores and the fit time in seconds."""
    start_time = time.perf_counter()
    if isinstance(family, knn.Neighbours):
        classifier = None
        scored_df = materialise(family.score(test_df, train_df))
    else:
        build_training_set = (
            TrainingSet.in_place
            if isinstance(family, _COUNTING_FAMILIES)
            else TrainingSet.of
        )
        classifier = family.fit(build_training_set(train_df, vector_column), seed)
        scored_df = classifier.score(test_df)
    return classifier, scored_df, time.perf_counter() - start_time


def _evaluate_trial(
    classifier: Classifier | None, scored_df: DataFrame, training_seconds: float
) -> Trial:
    confusion_df = materialise(compute_holdout_confusion(scored_df))
    threshold = classifier.cut if classifier else knn.CUT
    return Trial(
        classifier,
        evaluate(confusion_df, threshold),
        roc_points(confusion_df),
        training_seconds,
    )


def get_roc_curves(trials: dict[tuple[str, bool], Trial]) -> DataFrame:
    """Union the ROC points of all trials for plotting in one chart."""
    curves = (
        trial.roc_curve.select(
            lit(model).alias("model"), lit(smote).alias("smote"), "*"
        )
        for (model, smote), trial in trials.items()
    )
    return reduce(DataFrame.union, curves)


def rank_trials(
    spark: SparkSession, trials: dict[tuple[str, bool], Trial]
) -> DataFrame:
    """Return one row per trial, sorted by descending F1. Ties share a rank, as with SQL ``RANK``."""

    def rank(trial: Trial, metric: str) -> int:
        return 1 + sum(
            other.metrics[metric] > trial.metrics[metric] for other in trials.values()
        )

    rows = [
        (
            *variant,
            *(trial.metrics[name] for name in (*CONFUSION_COUNTS, *METRICS, "auc")),
            rank(trial, "f1"),
            rank(trial, "recall"),
            trial.seconds,
        )
        for variant, trial in sorted(
            trials.items(), key=lambda entry: rank(entry[1], "f1")
        )
    ]
    return create_small_df(spark, rows, RANKING_SCHEMA)
