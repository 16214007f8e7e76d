"""Data quality jobs for the cleaned events. None of them depends on the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.preparation.cleaning import is_event
from ebbline.quality import checks, coverage, missing
from ebbline.session import materialise

logger = logging.getLogger(__name__)


def _run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    load_events: tables.TableLoader,
    *categories: str,
) -> DataFrame:
    """Run the checks in ``categories``. ``load_events`` should load the cheapest table with the required columns."""
    workspace = Workspace(spark, data_dir)
    return checks.run_checks(
        load_events(workspace), workspace.settings.as_of, categories
    )


def dq_completeness_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the critical columns, and values outside their allowed domains."""
    return _run_quality_checks(
        spark, data_dir, tables.filled_events, "completeness", "domain"
    )


def dq_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events whose status, dates, closure reason, product and amounts contradict each other."""
    return _run_quality_checks(spark, data_dir, tables.clean_events, "cross_column")


def dq_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with out-of-order or future dates."""
    return _run_quality_checks(spark, data_dir, tables.filled_events, "temporal")


def dq_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for accounts with multiple events, customers or products."""
    return _run_quality_checks(spark, data_dir, tables.repaired_events, "cardinality")


def consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 32 checks, log failures by descending anomaly count, and summarise the results per category."""
    results_df = materialise(
        _run_quality_checks(spark, data_dir, tables.clean_events, *checks.CATEGORIES)
    )
    for failure in checks.get_failed_checks(results_df).collect():
        logger.warning(
            "[%s] %s: %d", failure.severity, failure.check_name, failure.anomalies
        )
    return checks.summarise_checks(results_df)


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column after cleaning, and flag those in non-nullable columns."""
    return missing.audit_nulls(tables.clean_events(Workspace(spark, data_dir)))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the source data that are missing from the code tables."""
    workspace = Workspace(spark, data_dir)
    events_df = tables.get_typed_rows(workspace).filter(is_event())
    return coverage.find_unmatched_codes(
        events_df, workspace.inputs.code_tables(), workspace.settings.bank_name
    )
