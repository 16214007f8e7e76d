"""Datasets and artifacts shared by the modelling jobs, cached in the workspace like their source tables.

get_client_table -+-> get_client_splits -> get_encoder, get_scaling_stats -> get_model_matrix -+-> get_best_tree_params
                  |                                                                            +-> load_or_train_model
                  +-> get_client_points -> get_segmented_clients -> get_client_anomaly_scores
"""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from ebbline.features.encoding import FeatureEncoder, is_train
from ebbline.features.oversampling import oversample
from ebbline.models.decision_tree import Tree, best_of, cross_validate
from ebbline.models.families import BoostedTrees
from ebbline.models.saved import ChurnModel
from ebbline.models.training import SparkClassifier, TrainingSet
from ebbline.operators.sampling import with_stratified_split
from ebbline.operators.scaling import ScalingStats
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.segments import isolation, kmeans, space
from ebbline.sources.folder import Folder

logger = logging.getLogger(__name__)

MODEL_NAME = "model"


def get_client_splits(workspace: Workspace) -> DataFrame:
    """Return the client table with each client's train/test ``split`` and cross-validation ``fold``."""
    seed = workspace.settings.seed
    return workspace.table(
        "split_clients",
        lambda: with_stratified_split(
            tables.get_client_table(workspace), "customer_no", "churn", seed
        ),
    )


def get_encoder(workspace: Workspace) -> FeatureEncoder:
    """Return the feature encoder fitted on this extract's clients."""
    folder = workspace.staging / "encoder"
    return FeatureEncoder.load(
        folder,
        workspace.value(
            "encoder",
            lambda: FeatureEncoder.fit(get_client_splits(workspace)).save(folder),
        ),
    )


def _encode_clients(workspace: Workspace) -> DataFrame:
    encoded_df = get_encoder(workspace).encode(
        get_client_splits(workspace), "customer_no"
    )
    return encoded_df.select("customer_no", "churn", "split", "fold", "features")


def _get_encoded_clients(workspace: Workspace) -> DataFrame:
    return workspace.table("encoded_clients", lambda: _encode_clients(workspace))


def _encode_train_clients(workspace: Workspace) -> DataFrame:
    """Return the encoded training clients without storing them: writing vectors costs more than a few recomputations."""
    encoded_df = (
        _get_encoded_clients(workspace)
        if workspace.is_current("encoded_clients")
        else _encode_clients(workspace)
    )
    return encoded_df.filter(is_train())


def get_scaling_stats(workspace: Workspace) -> ScalingStats:
    """Return each feature's mean and standard deviation over the training set."""

    def fit() -> dict:
        return asdict(ScalingStats.fit(_encode_train_clients(workspace), "features"))

    return ScalingStats(**workspace.value("scaling", fit))


def get_model_matrix(workspace: Workspace) -> DataFrame:
    """Return each client's label, split and fold, with the unscaled ``features`` and ``scaled`` vectors."""
    return _get_encoded_clients(workspace).withColumn(
        "scaled", get_scaling_stats(workspace).apply("features")
    )


def get_training_set(workspace: Workspace, features_col: str) -> TrainingSet:
    """Return the Spark ML training set built from either the 'features' or the 'scaled' column."""
    return TrainingSet.of(get_model_matrix(workspace).filter(is_train()), features_col)


def get_best_tree_params(
    workspace: Workspace, scores: dict[Tree, list[float]] | None = None
) -> Tree:
    """Return the best cross-validated decision tree hyperparameters. Pass new ``scores`` to update the cached result."""

    def select_best_params() -> dict:
        cv_scores = scores or cross_validate(
            get_training_set(workspace, "features"), workspace.settings.seed
        )
        return asdict(best_of(cv_scores))

    return Tree(
        **workspace.value("best_tree", select_best_params, refresh=scores is not None)
    )


def get_balanced_training_set(workspace: Workspace) -> TrainingSet:
    """Return the oversampled, unscaled training set used to fit the scoring model."""
    balanced_df = oversample(
        _encode_train_clients(workspace), "features", workspace.settings.seed
    )
    return TrainingSet.in_place(balanced_df, "features")


def publish_model(workspace: Workspace, classifier: SparkClassifier) -> None:
    """Save boosted trees as the workspace's model, with their column order, frequencies and scaling statistics."""
    workspace.value(
        MODEL_NAME, lambda: _save_model(workspace, classifier), refresh=True
    )


def load_or_train_model(
    workspace: Workspace, model_dir: str | None = None
) -> ChurnModel:
    """Load the model from ``model_dir`` if given. Otherwise load the workspace's, training it if missing or stale."""
    if model_dir:
        return ChurnModel.load(Folder(workspace.spark, model_dir))
    default_settings = BoostedTrees()
    workspace.value(
        MODEL_NAME,
        lambda: _save_model(
            workspace,
            default_settings.fit(
                get_balanced_training_set(workspace), workspace.settings.seed
            ),
        ),
    )
    model = ChurnModel.load(workspace.root / MODEL_NAME)
    if model.settings != default_settings:
        logger.warning(
            "The saved model is %s, not the usual %s.", model.settings, default_settings
        )
    return model


def _save_model(workspace: Workspace, classifier: SparkClassifier) -> None:
    ChurnModel(get_encoder(workspace), classifier).save(
        workspace.publishing(MODEL_NAME), get_scaling_stats(workspace)
    )


def get_client_points(workspace: Workspace) -> DataFrame:
    """Return each client as a point in the standardised five-dimensional feature space."""
    return workspace.table(
        "client_points", lambda: space.with_points(tables.get_client_table(workspace))
    )


def get_segmented_clients(workspace: Workspace) -> DataFrame:
    """Return the client points with their k-means ``segment``."""
    seed = workspace.settings.seed
    return workspace.table(
        "segmented_clients",
        lambda: kmeans.with_cluster(
            get_client_points(workspace), kmeans.NUM_SEGMENTS, seed, "segment"
        ),
    )


def get_client_anomaly_scores(workspace: Workspace) -> DataFrame:
    """Return each client's anomaly score, anomaly flag and segment."""

    def score_anomalies() -> DataFrame:
        scored_df = isolation.with_anomaly_score(
            get_segmented_clients(workspace), workspace.settings.seed
        )
        flagged_df = isolation.with_anomaly_flag(
            scored_df.select("customer_no", "anomaly_score", "segment")
        )
        return flagged_df.select(
            "customer_no", "anomaly_score", "is_anomaly", "segment"
        )

    return workspace.table("screened_clients", score_anomalies)
