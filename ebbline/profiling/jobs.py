"""Jobs that profile the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.profiling import closures, columns, numbers, sketches
from ebbline.session import WIDE_ROW_OPTIONS, default_options, materialise
from ebbline.settings import Settings


def _load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.get_raw_rows(Workspace(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field: missing values, cardinality and most frequent value."""
    return columns.build_column_profile(_load_raw_rows(spark, data_dir))


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of the number of null fields per row."""
    return columns.count_missing_per_row(_load_raw_rows(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and duplicate customer-account pairs."""
    workspace = Workspace(spark, data_dir)
    with default_options(spark, WIDE_ROW_OPTIONS | tables.get_task_options(workspace)):
        return materialise(columns.repeats(tables.get_raw_rows(workspace)))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of the key categorical fields."""
    return columns.get_frequent_values(_load_raw_rows(spark, data_dir))


def kyc_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate KYC score by account status, with totals and row percentages."""
    return columns.crosstab(
        _load_raw_rows(spark, data_dir), "score_kyc", "account_status"
    )


def profile_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric fields: moments, exact quartiles and skewness."""
    return numbers.profile_numeric_fields(_load_raw_rows(spark, data_dir))


def describe_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe age and balance per account status."""
    return numbers.describe_age_and_balance_by_status(
        _load_raw_rows(spark, data_dir), Settings.from_session(spark).as_of
    )


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact salary quantiles and count outliers using the interquartile range (IQR) rule."""
    return numbers.compute_quantiles_and_outliers(
        _load_raw_rows(spark, data_dir), "salary"
    )


def birth_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the birth years before 1900."""
    return numbers.find_invalid_birth_years(_load_raw_rows(spark, data_dir))


def raw_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of closed rows by marital status, client type, KYC score, opening year and industry."""
    return closures.compute_closure_rates(_load_raw_rows(spark, data_dir))


def salary_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether salaries differ between active and closed accounts (two-sided Mann-Whitney)."""
    return closures.compare_salaries_by_status(_load_raw_rows(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every field, to help choose keys and encodings."""
    return sketches.estimate_cardinalities(_load_raw_rows(spark, data_dir))


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary, balance and amount quantiles per account status."""
    return sketches.estimate_money_quantiles(_load_raw_rows(spark, data_dir))


def approx_clients_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct client count for every slice of branch, product line and account status."""
    return sketches.estimate_clients_by_slice(_load_raw_rows(spark, data_dir))
