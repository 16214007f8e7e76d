"""Tests for approximate profiling statistics and the rank test on the raw extract, compared with exact results."""

import numpy as np
import pytest

from ebbline.crosscheck import prepend_dependency_ctes
from ebbline.profiling import columns, jobs, sketches
from ebbline.profiling.numbers import PERCENTILES
from tests.comparing import connect_duckdb, compute_roc_auc, run_reference_query

MONETARY_VALUES_SQL = """-- Uses: parsed_rows
    SELECT (field, account_status), list(value)
    FROM parsed_rows UNPIVOT (value FOR field IN (salary, acct_balance, amount))
    GROUP BY field, account_status
"""

CLIENTS_BY_SLICE_SQL = """
    SELECT (grouping(b, p, s), b, p, s), count(DISTINCT customer_no)
    FROM (
        SELECT *, trim(branch, ' ') AS b, ifnull(product_line, 'SANS_LIGNE') AS p, ifnull(account_status, 'Active') AS s
        FROM account_events
        WHERE account_no IS NOT NULL AND customer_no IS NOT NULL
    )
    GROUP BY CUBE (b, p, s)
    HAVING count(*) > 0
"""


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    exact = run_reference_query("profile_columns", data_dir)
    estimates = jobs.approx_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(exact.index)
    for name, filled_count, estimate in estimates:
        assert filled_count == exact.filled[name] and is_count_within_tolerance(
            estimate, exact.distinct_values[name]
        )


def test_approx_clients_by_slice_is_within_tolerance(spark, data_dir):
    exact = dict(connect_duckdb(data_dir).sql(CLIENTS_BY_SLICE_SQL).fetchall())
    estimates = jobs.approx_clients_by_slice(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert all(
        is_count_within_tolerance(row.clients_estimate, exact[row[:4]])
        for row in estimates
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = dict(
        connect_duckdb(data_dir)
        .sql(prepend_dependency_ctes(MONETARY_VALUES_SQL))
        .fetchall()
    )
    estimates = jobs.approx_money_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for field, status, percent, n, estimate in estimates:
        values = np.array(values_by_group[field, status])
        assert n == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percent / 100 + 0.001) * n + 1
        assert np.sum(values <= estimate) >= (percent / 100 - 0.001) * n - 1


def test_salary_rank_test_computes_mann_whitney_u_for_active_rows(spark, odd_data):
    values_by_group = dict(
        connect_duckdb(odd_data)
        .sql(prepend_dependency_ctes(MONETARY_VALUES_SQL))
        .fetchall()
    )
    active = values_by_group["salary", "Active"]
    closed = values_by_group["salary", "Closed"]
    auc = compute_roc_auc([1] * len(active) + [0] * len(closed), active + closed)
    result = jobs.salary_rank_test(spark, odd_data).first()
    assert result[:3] == pytest.approx(
        (len(active), len(closed), auc * len(active) * len(closed))
    )
    assert result.significant == (result.p_value < 0.05)


def test_merging_many_sketch_groups_preserves_quantile_error_bound(spark, capsys):
    amount_exprs = [f"string(id * id) AS {name}" for name in sketches.MONEY_FIELDS]
    estimates_df = sketches.estimate_money_quantiles(
        spark.range(0, 300_000, 1, 12).selectExpr(
            "'Active' account_status", *amount_exprs
        )
    )
    estimates = estimates_df.collect()
    assert len(estimates) == 27 and all(
        abs(row.estimate**0.5 / row.n - row.percent / 100) <= 0.001 for row in estimates
    )
    estimates_df.explain()
    sketch_plan_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "percentile_approx" in line
    ]
    assert sketch_plan_lines and all("group#" in line for line in sketch_plan_lines)


def test_crosstab_supports_high_cardinality_columns(spark):
    raw_df = spark.range(12_000).selectExpr(
        "string(id % 2) AS score", "string(id) AS status"
    )
    cells = {
        (score, status): metrics
        for score, status, *metrics in columns.crosstab(
            raw_df, "score", "status"
        ).collect()
    }
    assert len(cells) == 3 * 12_001 and cells[None, None] == [12_000, 100]
    assert cells["0", "11999"] == [0, 0] and cells["1", "11999"] == [1, 100 / 6000]
