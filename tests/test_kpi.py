"""Test KPI behaviour not covered by the reference SQL comparisons."""

import pytest

from ebbline.crosscheck import prepend_dependency_ctes
from ebbline.kpi import breakdowns, dashboard, jobs, portfolio, risk, trends
from ebbline.operators.frames import create_small_df
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_query,
)


def test_risk_score_covers_all_categories(spark):
    expected = [
        ("LR", None, "YES", "ACCOUNTS", 0, "Risque Faible"),
        ("H1", "Retail", "YES", "SANS_LIGNE", 3, "Risque Faible"),
        (None, "Corporate Small", "yes", "LENDING", 4, "Risque Moyen"),
        ("H2", "Elite", "NO", "ACCOUNTS", 6, "Risque Moyen"),
        ("MR", "Corporate", "YES", "LENDING", 7, "Risque Élevé"),
        ("H3", "Corporate", None, "DEPOSITS", 12, "Risque Élevé"),
    ]
    schema = "score_kyc string, partyclass string, completed_file string, product_line string"
    assert_same_rows(
        collect_rows(
            risk.with_risk_score(
                create_small_df(spark, [row[:4] for row in expected], schema)
            )
        ),
        expected,
    )


def test_growth_is_null_when_previous_year_is_missing(spark):
    close_dates = [
        "20200101",
        "20220101",
        "20221231.0",
        "20230101",
        "20230102",
        "20230103",
        "0",
    ]
    raw_df = create_small_df(
        spark,
        [("Closed", close_date) for close_date in close_dates],
        "account_status string, acct_close_date string",
    )
    assert_same_rows(
        collect_rows(trends.by_closing_year(raw_df)),
        [(2020, 1, None), (2022, 2, None), (2023, 3, 50.0)],
    )


@pytest.mark.parametrize(("unknown_salary", "ratio"), [(None, 10.0), (0.0, 30.0)])
def test_balance_salary_ratio_can_treat_null_salary_as_zero(
    spark, unknown_salary, ratio
):
    events_df = create_small_df(
        spark,
        [(1, 100.0, 9.0, 0, 0), (1, 50.0, None, 0, 0), (1, 70.0, -1.0, 0, 0)],
        "churn int, acct_balance double, salary double, client_tenure_days int, client_calendar_years int",
    )
    comparison_df = portfolio.compare_churned_with_active(events_df, unknown_salary)
    assert ("balance_salary_ratio", ratio, None, None) in collect_rows(comparison_df)


@pytest.mark.parametrize(
    ("unknown_age", "bands"), [(None, {"18-30": 2, "Inconnu": 1}), (0, {"18-30": 3})]
)
def test_age_bands_can_treat_null_age_as_zero(spark, unknown_age, bands):
    events_df = create_small_df(
        spark, [(0, age) for age in (5, 30, 31, 60, 61, None)], "churn int, age int"
    )
    actual = dict(
        breakdowns.by_age_band(events_df, unknown_age)
        .select("age_band", "events")
        .collect()
    )
    assert actual == {**bands, "31-40": 1, "51-60": 1, "60+": 1}


def test_kpi_can_be_computed_on_filtered_events(spark, odd_data):
    events_df = tables.reporting_events(Workspace(spark, odd_data))
    filtered_df = events_df.filter(
        dashboard.passes({"product_line": ["LENDING", "DEPOSITS"], "lob": []})
    )
    reference_sql = """-- Uses: reporting_events
        SELECT count(*) AS events, count(DISTINCT account_no) AS accounts, count(DISTINCT customer_no) AS clients
        FROM reporting_events
        WHERE product_line IN ('LENDING', 'DEPOSITS')
    """
    counts_df = portfolio.build_overview(filtered_df).select(
        "events", "accounts", "clients"
    )
    assert_matches_sql(counts_df, prepend_dependency_ctes(reference_sql), odd_data)


def test_kpi_jobs_apply_dashboard_filters(spark, odd_data):
    filters = {"partyclass": ["Retail", "Elite"], "lob": ["4"], "score_kyc": []}
    events, clients = (
        run_reference_query(name, odd_data).query(
            "partyclass in ('Retail', 'Elite') and lob == '4'"
        )
        for name in ("reporting_events", "client_features")
    )
    assert (
        0
        < len(events)
        == jobs.portfolio_overview(spark, odd_data, **filters).first().events
    )
    assert sum(
        row.events for row in jobs.churn_by_kyc(spark, odd_data, **filters).collect()
    ) == len(events)
    assert (
        sum(
            row.clients
            for row in jobs.age_histogram(spark, odd_data, **filters).collect()
        )
        == clients.age.count()
    )


def test_profile_breakdown_distinguishes_nulls_from_subtotals(spark):
    rows = [
        (25, "M", "LR", "Elite", 1, 100.0),
        (30, "M", None, "Elite", 0, 300.0),
        (61, "X", None, "Elite", 1, None),
    ]
    schema = "age int, marital_status string, score_kyc string, partyclass string, churn int, salary double"
    metrics_by_group = {
        row[:5]: row[5:]
        for row in collect_rows(
            breakdowns.by_profile(create_small_df(spark, rows, schema))
        )
    }
    assert metrics_by_group[15, None, None, None, None] == (3, 2, 200 / 3, 100.0, 300.0)
    assert metrics_by_group[13, None, None, None, None] == (2, 1, 50.0, None, 300.0)
    assert metrics_by_group[3, "18-30", "Marié(e)", None, None] == (
        2,
        1,
        50.0,
        100.0,
        300.0,
    )
    assert metrics_by_group[0, "60+", "Inconnu", None, "Elite"] == (
        1,
        1,
        100.0,
        None,
        None,
    )


def test_dashboard_returns_only_totals_when_filters_match_no_rows(spark, odd_data):
    overall_total, filtered_total = sorted(
        collect_rows(jobs.dashboard_kpis(spark, odd_data, lob=["no such line"]))
    )
    assert overall_total[0] == "all" and overall_total[2] > 0
    assert filtered_total == ("filtered", None, 0, None, None)


def test_labelled_events_match_with_and_without_materialised_reporting_events(
    spark, odd_data, workspace_dir
):
    workspace = Workspace(spark, odd_data)
    computed_rows = collect_rows(tables.get_labelled_events(workspace))
    assert not workspace.is_current("reporting_events") and not workspace.is_current(
        "fill_rules"
    )
    tables.reporting_events(workspace)
    assert_same_rows(computed_rows, collect_rows(tables.get_labelled_events(workspace)))


def test_kpi_plan_has_one_pruned_scan_and_one_shuffle(spark, odd_data, capsys):
    jobs.value_at_risk(spark, odd_data).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert "EqualTo(churn,1)" in plan and "customer_no" not in plan
