"""Declarative cleaning rules, each with a condition and a replacement value for one column.

Conditions are always evaluated against the source values, never imputed ones. For example, the company check
ignores a mode-imputed client nature, and the closure reason depends on the source status, not the default.
The rules are therefore independent: they can be applied together, and any of them can be omitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    percentile,
    unix_date,
)

from ebbline import vocabulary as words
from ebbline.operators.frames import melt
from ebbline.operators.grouping import most_frequent
from ebbline.operators.quantiles import column_quantile
from ebbline.session import run_concurrently

# Fill values for columns where null has a known meaning.
CONSTANT_FILLS = {
    "account_status": words.ACTIVE,
    "completed_file": words.FILE_INCOMPLETE,
    "industry": words.UNKNOWN,
    "product_group": words.NO_PRODUCT,
    "product_line": words.NO_PRODUCT_LINE,
    "product": words.NO_PRODUCT,
    "accountnature": words.NO_PRODUCT,
    "product_status": words.NOT_APPLICABLE,
    "fixedrate": 0.0,
}

# Columns with one dominant value. Nulls are imputed with the mode.
MODE_IMPUTED_COLUMNS = (
    "score_kyc",
    "currency",
    "nationality",
    "residence",
    "nature_client",
    "account_category",
    "account_type_desc",
)

# Dates that apply to every client. Nulls are imputed with the median.
MEDIAN_IMPUTED_COLUMNS = (
    "date_of_birth",
    "cust_opening_date",
    "last_review_date",
    "next__review_date",
)

# Product groups whose contracts always have an amount, so null means unknown rather than zero.
GROUPS_WITH_AMOUNT = ("LENDING", "DEPOSITS")

# Salaries above this quantile are treated as data entry errors.
SALARY_OUTLIER_QUANTILE = 0.999


class Rule(NamedTuple):
    """A rule that sets ``column`` to ``value`` where the SQL condition ``applies`` is true. Dates are ISO strings."""

    name: str
    column: str
    applies: str
    value: str | float | None


def _fill_null_rule(
    column: str, value: str | float | None, only_where: str = "true"
) -> Rule:
    return Rule(
        f"{column}_filled", column, f"{column} is null and ({only_where})", value
    )


def _closure_reason_rule(name: str, status: str, reason: str) -> Rule:
    return Rule(
        name,
        "closure_reason",
        f"closure_reason is null and account_status = '{status}'",
        reason,
    )


def _date_order_rule(name: str, start_col: str, end_col: str) -> Rule:
    """Build a rule that nulls a start date later than the end date: exports overwrite the start with their own date."""
    return Rule(name, start_col, f"{start_col} > {end_col}", None)


_IS_COMPANY_SQL = f"nature_client <=> '{words.COMPANY}'"

# Row-level rules that need no dataset statistics.
FIXED_RULES = (
    Rule(
        "company_marital_status",
        "marital_status",
        f"{_IS_COMPANY_SQL} and not marital_status <=> '{words.NOT_APPLICABLE}'",
        words.NOT_APPLICABLE,
    ),
    _fill_null_rule(
        "marital_status", words.UNKNOWN, only_where=f"not {_IS_COMPANY_SQL}"
    ),
    _closure_reason_rule("active_reason_filled", words.ACTIVE, words.NOT_CLOSED),
    _closure_reason_rule("closed_reason_filled", words.CLOSED, words.UNKNOWN_REASON),
    _fill_null_rule(
        "amount",
        0.0,
        only_where=f"product_group is null or product_group not in {GROUPS_WITH_AMOUNT}",
    ),
    *(_fill_null_rule(column, value) for column, value in CONSTANT_FILLS.items()),
    _date_order_rule("opening_after_close", "acct_opening_date", "acct_close_date"),
    _date_order_rule("start_after_maturity", "startdate", "maturitydate"),
)


def learn_fills(events: DataFrame) -> list[Rule]:
    """Build imputation rules from the events' exact modes and median dates. All-null columns stay null."""

    def aggregate_per_column(
        weighted_df: DataFrame, columns: Sequence[str], statistic: Column
    ) -> dict[str, str | None]:
        grouped = melt(weighted_df, columns, keep=["count"]).groupBy(
            "column_name", "value"
        )
        return dict(
            grouped.agg(F.sum("count").alias("count"))
            .groupBy("column_name")
            .agg(statistic)
            .collect()
        )

    # Columns with a dominant value have few distinct combinations, so pre-aggregate them before unpivoting.
    combination_counts_df = events.groupBy(*MODE_IMPUTED_COLUMNS).count()
    unit_weight_df = events.withColumn("count", lit(1))
    # Dates have bounded cardinality, so Spark's exact percentile is safe to run on their value counts.
    median_date = date_from_unix_date(
        floor(percentile(unix_date("value"), 0.5, col("count"))).cast("int")
    )
    fill_values = run_concurrently(
        events.sparkSession,
        {
            MODE_IMPUTED_COLUMNS: lambda: aggregate_per_column(
                combination_counts_df,
                MODE_IMPUTED_COLUMNS,
                most_frequent("value", "count"),
            ),
            MEDIAN_IMPUTED_COLUMNS: lambda: aggregate_per_column(
                unit_weight_df, MEDIAN_IMPUTED_COLUMNS, median_date.cast("string")
            ),
        },
    )
    return [
        _fill_null_rule(column, values.get(column))
        for columns, values in fill_values.items()
        for column in columns
    ]


def learn_outliers(events: DataFrame) -> list[Rule]:
    """Build the rule that nulls salaries above the events' ``SALARY_OUTLIER_QUANTILE``."""
    threshold = column_quantile(events, "salary", SALARY_OUTLIER_QUANTILE)
    return [
        Rule(
            "salary_outliers",
            "salary",
            "false" if threshold is None else f"salary > double('{threshold}')",
            None,
        )
    ]
