"""Churn KPI reporting jobs.

The ``filters`` restrict a KPI to clients with the given segments, lines of business or KYC scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from ebbline.kpi import breakdowns, dashboard, portfolio, reconciliation, risk, trends
from ebbline.kpi.dashboard import (
    DEFAULT_KYC_SCORES,
    DEFAULT_SEGMENTS,
    ClientFilters,
    passes,
)
from ebbline.kpi.reporting import aggregate_churn
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.session import materialise
from ebbline.warehouse.codes import get_industry_labels


def _events(spark: SparkSession, data_dir: str, filters: ClientFilters) -> DataFrame:
    return tables.reporting_events(Workspace(spark, data_dir)).filter(passes(filters))


def _load_labelled_events(
    spark: SparkSession, data_dir: str, filters: ClientFilters
) -> DataFrame:
    if any(filters.values()):
        return _events(spark, data_dir, filters)
    return tables.get_labelled_events(Workspace(spark, data_dir))


def portfolio_overview(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute churn at event, account and client grain, plus retention and total balance."""
    return portfolio.build_overview(_load_labelled_events(spark, data_dir, filters))


def balance_salary_by_status(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compare balances and salaries across account statuses."""
    return portfolio.summarise_balance_and_salary_by_status(
        _events(spark, data_dir, filters)
    )


def churned_vs_active(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compare churned with active events on balance, salary, client tenure and balance-to-salary ratio."""
    return portfolio.compare_churned_with_active(_events(spark, data_dir, filters))


def file_completeness(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute client file completeness and the churn rates for complete and incomplete files."""
    return portfolio.compute_file_completeness(_events(spark, data_dir, filters))


def segment_scorecard(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute churn, retention, time to churn and value at risk by client segment."""
    return breakdowns.by_segment(_events(spark, data_dir, filters))


def product_scorecard(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute churn, time to churn and value at risk by product line and product group."""
    return breakdowns.by_product(_load_labelled_events(spark, data_dir, filters))


def churn_by_kyc(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the churn rate by KYC score, from lowest to highest risk."""
    return breakdowns.by_kyc(_events(spark, data_dir, filters))


def churn_by_lob(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the churn rate by client line of business."""
    return aggregate_churn(_events(spark, data_dir, filters), "lob")


def churn_by_age_band(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the churn rate by client age band."""
    return breakdowns.by_age_band(_events(spark, data_dir, filters))


def churn_by_marital_status(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the churn rate by client marital status."""
    return breakdowns.by_marital_status(_events(spark, data_dir, filters))


def churn_by_profile(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute churn and churned vs. active salaries by age band, marital status, KYC score and segment."""
    return breakdowns.by_profile(_events(spark, data_dir, filters))


def churn_by_depth(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute churn by number of accounts per client."""
    return breakdowns.by_account_count(_events(spark, data_dir, filters))


def churn_by_reason_and_branch(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the churn rate by closure reason, by branch and by region."""
    return breakdowns.by_reason_and_location(
        _load_labelled_events(spark, data_dir, filters)
    )


def top_churn_industries(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Return the 15 industries with the highest churn, excluding the catch-all code and small groups."""
    workspace = Workspace(spark, data_dir)
    labels = get_industry_labels(workspace.inputs.code_table("industry_codes"))
    return breakdowns.get_top_churn_industries(
        _events(spark, data_dir, filters), labels
    )


def closure_type_mix(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Split churn into voluntary, involuntary and unclassified closures."""
    workspace = Workspace(spark, data_dir)
    closure_reasons = workspace.inputs.code_table("closure_reasons")
    return breakdowns.by_closure_type(
        _load_labelled_events(spark, data_dir, filters),
        closure_reasons,
        workspace.settings.bank_name,
    )


def churn_trend(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Count churned events by account opening year, quarter and month, with year-over-year growth."""
    return trends.by_opening_period(_load_labelled_events(spark, data_dir, filters))


def closures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closures in the raw extract by closing year, with year-over-year growth."""
    return trends.by_closing_year(tables.get_raw_rows(Workspace(spark, data_dir)))


def value_at_risk(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Sum churned account balances overall and for the corporate, high KYC risk and deposit scopes."""
    return risk.exposure_by_scope(_events(spark, data_dir, filters))


def value_at_risk_tree(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Aggregate value at risk by segment, product line and KYC score, including all subtotals."""
    return risk.exposure_cube(_events(spark, data_dir, filters))


def event_risk_scores(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute the rule-based churn risk score and category for each event."""
    scored_events = risk.with_risk_score(_events(spark, data_dir, filters))
    return scored_events.select(
        "row_no", "customer_no", "account_no", "risk_score", "risk_category", "churn"
    )


def risk_category_exposure(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Compute event count, client count and total balance by risk category for retention planning."""
    with tables.use_task_options(Workspace(spark, data_dir)):
        return materialise(
            risk.summarise_risk_categories(
                risk.with_risk_score(_events(spark, data_dir, filters))
            )
        )


def risk_matrix(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Build a pivot table of mean risk score by client segment and KYC score."""
    return risk.mean_score_matrix(
        risk.with_risk_score(_events(spark, data_dir, filters))
    )


def risk_score_metrics(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Evaluate the rule-based risk score as a churn predictor at every threshold."""
    return risk.evaluate_risk_score(
        risk.with_risk_score(_events(spark, data_dir, filters))
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the headline churn rates between the cleaned events and the warehouse."""
    workspace = Workspace(spark, data_dir)
    return reconciliation.reconcile(
        tables.clean_events(workspace), tables.get_star_schema(workspace)
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    partyclass: Sequence[str] = DEFAULT_SEGMENTS,
    lob: Sequence[str] = (),
    score_kyc: Sequence[str] = DEFAULT_KYC_SCORES,
) -> DataFrame:
    """Build the dashboard panels from the exported client table, applying the three client filters.

    An empty list applies no filter.
    """
    clients = tables.get_exported_clients(Workspace(spark, data_dir))
    return dashboard.build_panels(
        clients, {"partyclass": partyclass, "lob": lob, "score_kyc": score_kyc}
    )


def dashboard_filtered_panels(
    spark: SparkSession,
    data_dir: str,
    partyclass: Sequence[str] = DEFAULT_SEGMENTS,
    lob: Sequence[str] = (),
    score_kyc: Sequence[str] = DEFAULT_KYC_SCORES,
) -> DataFrame:
    """Build the age, account status, product line and closure type panels, applying the dashboard filters."""
    workspace = Workspace(spark, data_dir)
    predicate = passes({"partyclass": partyclass, "lob": lob, "score_kyc": score_kyc})
    clients = tables.get_client_table(workspace).filter(predicate)
    events = tables.reporting_events(workspace).filter(predicate)
    closure_reasons = workspace.inputs.code_table("closure_reasons")
    with tables.use_task_options(workspace):
        return dashboard.build_detail_panels(
            clients, events, closure_reasons, workspace.settings.bank_name
        )


def dashboard_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the three dashboard filters."""
    return dashboard.get_filter_choices(
        tables.get_exported_clients(Workspace(spark, data_dir))
    )


def age_histogram(
    spark: SparkSession, data_dir: str, **filters: Unpack[ClientFilters]
) -> DataFrame:
    """Count churned and retained clients in 30 equal-width age bins."""
    return dashboard.build_age_histogram(
        tables.get_client_table(Workspace(spark, data_dir)).filter(passes(filters))
    )
