"""Jobs that build, profile and encode the client features."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.features import diagnostics
from ebbline.features.encoding import (
    NUMERIC_FEATURES,
    ONE_HOT_ENCODED,
    FrequencyEncoding,
    OneHotEncoding,
    is_train,
)
from ebbline.features.oversampling import oversample
from ebbline.features.requests import as_profiles
from ebbline.kpi.reporting import aggregate_client_churn
from ebbline.operators.sampling import with_stratified_sample, with_stratified_split
from ebbline.plans import learning, tables
from ebbline.plans.workspace import Workspace
from ebbline.session import materialise


def _load_client_labels(workspace: Workspace) -> DataFrame:
    with tables.use_task_options(workspace):
        return materialise(
            aggregate_client_churn(tables.get_labelled_events(workspace))
        )


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per client from the warehouse as CSV, loading the warehouse first if it is unavailable."""
    workspace = Workspace(spark, data_dir)
    tables.get_exported_clients(workspace, refresh=True)
    return tables.get_warehouse_clients(workspace)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the client churn label and the no-churn baseline accuracy."""
    return diagnostics.compute_class_balance(
        aggregate_client_churn(tables.get_labelled_events(Workspace(spark, data_dir)))
    )


def leakage_by_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label leakage by comparing client churn where a feature is missing and where it is present."""
    return diagnostics.compute_missingness_leakage(
        tables.reporting_events(Workspace(spark, data_dir))
    )


def leakage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label leakage by reporting client churn per value of every flag and low-cardinality feature."""
    clients = tables.get_client_table(Workspace(spark, data_dir))
    return diagnostics.churn_by_category(clients, [*ONE_HOT_ENCODED, "salary_missing"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric client features and churn."""
    return diagnostics.compute_correlations(
        tables.get_client_table(Workspace(spark, data_dir))
    )


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the per-client contract count is redundant with the account count."""
    return diagnostics.compare_contract_and_account_counts(
        tables.repaired_events(Workspace(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clients 80/20 into the train and test sets used by the models, stratified by churn."""
    workspace = Workspace(spark, data_dir)
    labels = _load_client_labels(workspace)
    return with_stratified_split(
        labels, "customer_no", "churn", workspace.settings.seed
    ).drop("fold")


def stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Flag a deterministic sample of exactly ``size`` clients, stratified by churn."""
    workspace = Workspace(spark, data_dir)
    labels = _load_client_labels(workspace)
    return with_stratified_sample(
        labels, "customer_no", "churn", size, workspace.settings.seed
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the six low-cardinality client attributes and write the ordered indicator names."""
    workspace = Workspace(spark, data_dir)
    clients = tables.get_client_table(workspace)
    encoder = OneHotEncoding.fit(clients)
    workspace.outputs.write_json("indicator_names.json", encoder.names)
    return clients.select(
        "customer_no",
        lit(len(encoder.names)).alias("width"),
        encoder.hot_names().alias("hot_names"),
        encoder.hot_positions().alias("hot_positions"),
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode branch and industry using the training split and write the frequency table."""
    workspace = Workspace(spark, data_dir)
    clients = learning.get_client_splits(workspace)
    encoder = FrequencyEncoding.fit(clients.filter(is_train()))
    workspace.outputs.write_table("frequencies", encoder.shares)
    return encoder.apply(clients, "customer_no").select(
        "customer_no",
        "churn",
        "split",
        "branch",
        "industry",
        "branch_freq",
        "industry_freq",
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build client feature vectors, unscaled and standardised on the training split, and write their layout."""
    workspace = Workspace(spark, data_dir)
    layout = {
        "columns": learning.get_encoder(workspace).columns,
        **asdict(learning.get_scaling_stats(workspace)),
    }
    workspace.outputs.write_json("model_matrix_layout.json", layout)
    return learning.get_model_matrix(workspace).drop("fold")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training split with SMOTE, interpolating between near neighbours in the minority class."""
    workspace = Workspace(spark, data_dir)
    return oversample(
        learning.get_model_matrix(workspace).filter(is_train()),
        "scaled",
        workspace.settings.seed,
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid scoring request with the features the model was trained on."""
    workspace = Workspace(spark, data_dir)
    encoder = learning.get_encoder(workspace)
    profiles = as_profiles(
        workspace.inputs.table("scoring_requests").dropDuplicates(["request_id"])
    )
    return encoder.encode(profiles.filter("valid"), "request_id").select(
        "request_id",
        *NUMERIC_FEATURES,
        "industry_freq",
        "branch_freq",
        encoder.indicators.hot_names().alias("hot_names"),
    )
