"""Test models against reference solutions for small cases and check their holdout accuracy.

Ensembles use few trees in these tests, which only makes the accuracy thresholds harder to meet.
"""

import json
import shutil
import time
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ebbline.errors import InvalidDataError
from ebbline.features.encoding import is_train
from ebbline.models.support_vectors import LinearSVM
from ebbline.models.training import TrainingSet
from ebbline.operators.frames import create_small_df
from ebbline.operators.sampling import NUM_FOLDS
from ebbline.plans import learning, tables
from ebbline.plans.workspace import Workspace
from tests.comparing import to_indexed_pandas, pairwise_distances, compute_roc_auc

MIN_AUC_BY_MODEL = {
    "forest": 0.82,
    "boosted": 0.82,
    "tree": 0.76,
    "logistic": 0.64,
    "svm": 0.60,
    "knn": 0.55,
}


@pytest.fixture(scope="module")
def matrix(spark, medium_data):
    return to_indexed_pandas(learning.get_model_matrix(Workspace(spark, medium_data)))


@pytest.fixture(scope="module")
def toy_clients(spark):
    """Return synthetic clients with no distance ties. Churn is a noisy function of the first two features."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 3))
    churn = vectors[:, 0] * vectors[:, 1] + rng.normal(scale=0.4, size=400) > 0.1
    rows = [
        (f"C{i:03d}", int(churn[i]), "train", i % NUM_FOLDS, vectors[i].tolist())
        for i in range(400)
    ]
    return create_small_df(
        spark,
        rows,
        "customer_no string, churn int, split string, fold int, scaled array<double>",
    )


def compute_holdout_auc(predictions, score_col="probability"):
    holdout = predictions[predictions.split == "test"]
    return compute_roc_auc(holdout.churn, holdout[score_col])


def compute_f1(labels, predictions):
    return 2 * np.sum(labels & predictions) / (np.sum(labels) + np.sum(predictions))


@pytest.mark.parametrize("learner", [LinearSVM(), LinearSVM(most_newton_features=0)])
def test_svm_minimises_hinge_objective(toy_clients, learner):
    relabelled_df = toy_clients.withColumn(
        "churn", (col("scaled")[0] + 0.3 * col("churn") > 0.4).cast("int")
    )
    clients = to_indexed_pandas(relabelled_df)
    model = learner.fit(TrainingSet.of(relabelled_df, "scaled"), 42)

    def objective(weights):
        margins = (np.stack(clients.scaled) @ weights[1:] + weights[0]) * (
            2 * clients.churn.to_numpy() - 1
        )
        return weights[1:] @ weights[1:] / 2 + np.maximum(1 - margins, 0).sum()

    solution = np.array([model.intercept, *model.coefficients])
    perturbed = [
        solution * 0.9,
        solution * 1.1,
        *(solution + np.random.default_rng(0).normal(scale=0.03, size=(300, 4))),
    ]
    assert objective(solution) <= min(map(objective, perturbed)) * (1 + 1e-4)
    assert np.allclose(
        to_indexed_pandas(model.score(relabelled_df)).score,
        np.stack(clients.scaled) @ solution[1:] + solution[0],
    )


@pytest.mark.parametrize("cost, slope", [(1.0, 1.0), (0.1, 0.4)])
def test_svm_matches_analytic_solution_for_two_duplicate_pairs(spark, cost, slope):
    """For pairs at distance 2, the objective is ``w * w / 2 + 4 * cost * (1 - w)`` when ``w <= 1``."""
    clients_df = spark.range(4).selectExpr(
        "id customer_no", "int(id % 2) churn", "array(id % 2 * 2d + 3, 0d) scaled"
    )
    model = LinearSVM(cost).fit(TrainingSet.of(clients_df, "scaled"), 42)
    assert model.coefficients == pytest.approx([slope, 0], abs=2e-3)


def test_svm_trained_on_single_class_predicts_that_class(toy_clients):
    no_churn_df = toy_clients.withColumn("churn", lit(0))
    assert (
        to_indexed_pandas(
            LinearSVM()
            .fit(TrainingSet.of(no_churn_df, "scaled"), 42)
            .score(no_churn_df)
        )
        .score.le(-1)
        .all()
    )


def test_empty_training_set_raises(toy_clients):
    with pytest.raises(InvalidDataError, match="no clients"):
        TrainingSet.of(toy_clients.where(~is_train()), "scaled")


def compute_expected_knn_scores(params, queries, train):
    distances = pairwise_distances(
        np.stack(queries.scaled), np.stack(train.scaled), params.metric
    )
    neighbour_indices = np.argsort(distances)[:, : params.k]
    weights = (
        1 / np.take_along_axis(distances, neighbour_indices, axis=1)
        if params.weights == "distance"
        else None
    )
    return np.average(
        train.churn.to_numpy()[neighbour_indices], axis=1, weights=weights
    )
