"""Training set preparation and scoring utilities shared by the Spark ML classifiers."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from ebbline.errors import InvalidDataError
from ebbline.operators.classification import confusion_by_threshold
from ebbline.operators.sampling import with_stratified_sample
from ebbline.session import get_checkpoint_dir, materialise
from ebbline.sources.folder import Folder

FEATURES_COL = "ml_input"
LABEL_COL = "churn"

# Iterative learners incur per-task overhead on every pass, so partitions grow first in number and then in size.
MIN_PARTITIONS = 2
SMALL_PARTITION_ROWS = 32_768
MAX_SMALL_PARTITIONS = 256
LARGE_PARTITION_ROWS = 500_000

# Declaring both classes saves Spark ML a pass over the data and keeps the label binary even if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Training data prepared for Spark ML.

    Spark ML seeds each partition separately. Rows are therefore partitioned and sorted by their content alone,
    so a model depends on the data and the seed but not on the cluster it was trained on.

    Attributes:
        rows: The training rows, with the feature vector in ``FEATURES_COL``.
        size: The row count.
        vector: Name of the array column that ``FEATURES_COL`` was built from.
    """

    rows: DataFrame
    size: int
    vector: str

    @classmethod
    def of(cls, clients_df: DataFrame, array_col: str) -> TrainingSet:
        """Build a deterministically partitioned training set from an array column of real or synthetic clients."""
        train = cls.in_place(clients_df, array_col)
        return replace(
            train,
            rows=_repartition_deterministically(train.rows.drop(array_col), train.size),
        )

    @classmethod
    def in_place(cls, clients_df: DataFrame, array_col: str) -> TrainingSet:
        """Build a training set from materialised rows without repartitioning, for order-independent learners."""
        row_count = clients_df.count()
        if not row_count:
            raise InvalidDataError("There are no clients to learn from.")
        label = col(LABEL_COL).alias(LABEL_COL, metadata=_BINARY_LABEL_METADATA)
        df = clients_df.select(
            *_get_key_columns(clients_df),
            label,
            array_to_vector(array_col).alias(FEATURES_COL),
            array_col,
        )
        return cls(df, row_count, array_col)

    @property
    def array(self) -> Column:
        """The features as an array of doubles. Uses the source column, if present, to avoid two conversions."""
        return (
            col(self.vector).cast("array<double>")
            if self.vector in self.rows.columns
            else vector_to_array(FEATURES_COL)
        )

    @property
    def identity(self) -> list[str]:
        """The key columns that uniquely identify a row."""
        return _get_key_columns(self.rows)

    def at_most(self, max_rows: int, seed: int) -> TrainingSet:
        """Downsample to ``max_rows``, stratified by label. Return this set unchanged if it is within the limit."""
        if self.size <= max_rows:
            return self
        keyed_df = self.rows.withColumn(
            "key", concat_ws(" ", *_get_key_columns(self.rows))
        )
        sample_df = (
            with_stratified_sample(keyed_df, "key", LABEL_COL, max_rows, seed)
            .filter("sampled")
            .select(*self.rows.columns)
        )
        return replace(
            self,
            rows=_repartition_deterministically(sample_df, max_rows),
            size=max_rows,
        )


def _get_key_columns(df: DataFrame) -> list[str]:
    return [name for name in ("customer_no", "copy_no", "fold") if name in df.columns]


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    num_small_partitions = min(
        math.ceil(row_count / SMALL_PARTITION_ROWS), MAX_SMALL_PARTITIONS
    )
    num_partitions = max(
        MIN_PARTITIONS,
        num_small_partitions,
        math.ceil(row_count / LARGE_PARTITION_ROWS),
    )
    return materialise(
        df.repartition(num_partitions, *_get_key_columns(df)).sortWithinPartitions(
            *_get_key_columns(df)
        )
    )


class Classifier(Protocol):
    """A fitted model that predicts churn for scores at or above the threshold ``cut``."""

    cut: float

    def score(self, clients: DataFrame) -> DataFrame:
        """Add a ``score`` column, where higher values mean churn is more likely."""


class Learner(Protocol):
    """A model family and its hyperparameters."""

    def fit(self, train: TrainingSet, seed: int) -> Classifier:
        """Fit a classifier on ``train``. Deterministic learners ignore the seed."""


@dataclass(frozen=True)
class SparkClassifier:
    """Wraps a Spark ML model that predicts churn probability from the array column ``vector``."""

    model: Model
    vector: str
    cut: float = 0.5

    def score(self, clients: DataFrame) -> DataFrame:
        """Add a ``score`` column, where higher values mean churn is more likely."""
        scored_df = self.model.transform(
            clients.withColumn(FEATURES_COL, array_to_vector(self.vector))
        )
        return scored_df.select(
            *clients.columns, vector_to_array("probability")[1].alias("score")
        )

    def importances(self) -> list[float]:
        """Return a tree ensemble's feature importances, as fractions of the total split gain."""
        return self.model.featureImportances.toArray().tolist()


def read_tree_nodes(model: Model, spark: SparkSession, schema: str) -> DataFrame:
    """Save a tree model and read back its nodes, since PySpark exposes per-node counts only in the saved model."""
    model_dir = Folder(spark, get_checkpoint_dir(spark)) / f"tree-{uuid.uuid4().hex}"
    model.write().session(spark).save(model_dir.path)
    return model_dir.read_table("data", schema)


def compute_holdout_confusion(scored_df: DataFrame) -> DataFrame:
    """Compute the test split's confusion counts at every score threshold, for use in metrics and the ROC curve."""
    return confusion_by_threshold(
        scored_df.filter(col("split") == "test"), "score", LABEL_COL
    )
