"""The 32 consistency checks.

The 29 event-level checks share one scan. The three account-level checks share one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ebbline import vocabulary as words
from ebbline.functions.arithmetic import has_multiple_values

# Severity levels, from blocking (data unfit for modelling) to informational, and the status of a passing check.
BLOCKING = "BLOQUANT"
WARNING = "ATTENTION"
INFO = "INFO"
PASSED = "OK"

CATEGORIES = ("completeness", "domain", "cross_column", "temporal", "cardinality")


class Check(NamedTuple):
    """A data quality rule. Each row matching the ``anomaly`` SQL predicate counts as ``weight`` anomalies."""

    name: str
    severity: str
    anomaly: str
    weight: str = "1"


def _to_sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def _not_null_check(column: str, severity: str = WARNING) -> Check:
    return Check(f"{column}_null", severity, f"{column} is null")


def _domain_check(
    column: str, allowed_values: Iterable[str], severity: str = WARNING
) -> Check:
    return Check(
        f"{column}_domain",
        severity,
        f"{column} is null or {column} not in {_to_sql_list(allowed_values)}",
    )


def build_event_checks(as_of: date) -> dict[str, list[Check]]:
    """Build the event-level checks, keyed by category. Comparisons with null do not count as anomalies."""
    is_closed = f"account_status = '{words.CLOSED}'"
    is_active = f"account_status = '{words.ACTIVE}'"
    is_company = f"nature_client = '{words.COMPANY}'"
    as_of_sql = f"date '{as_of}'"
    return {
        "completeness": [
            _not_null_check("customer_no", BLOCKING),
            _not_null_check("account_no", BLOCKING),
            _not_null_check("account_status", BLOCKING),
            _not_null_check("product_line"),
            _not_null_check("score_kyc"),
        ],
        "domain": [
            _domain_check("account_status", [words.ACTIVE, words.CLOSED], BLOCKING),
            _domain_check("score_kyc", words.KYC_SCORES),
            _domain_check(
                "product_line", [*words.PRODUCT_LINES, words.NO_PRODUCT_LINE]
            ),
            _domain_check(
                "marital_status",
                [*words.MARITAL_LABELS, words.UNKNOWN, words.NOT_APPLICABLE],
            ),
            _domain_check(
                "completed_file", [words.FILE_COMPLETE, words.FILE_INCOMPLETE]
            ),
            Check("currency_blank", WARNING, "currency is null or trim(currency) = ''"),
        ],
        "cross_column": [
            Check(
                "closed_without_date",
                BLOCKING,
                f"{is_closed} and acct_close_date is null",
            ),
            Check(
                "active_with_date",
                BLOCKING,
                f"{is_active} and acct_close_date is not null",
            ),
            Check(
                "active_with_reason",
                BLOCKING,
                f"{is_active} and closure_reason != '{words.NOT_CLOSED}'",
            ),
            Check(
                "closed_not_closed_reason",
                BLOCKING,
                f"{is_closed} and closure_reason = '{words.NOT_CLOSED}'",
            ),
            Check(
                "company_with_marital",
                BLOCKING,
                f"{is_company} and marital_status in {_to_sql_list(words.MARITAL_LABELS)}",
            ),
            Check(
                "closed_product_current",
                WARNING,
                f"{is_closed} and product_status = 'CURRENT'",
            ),
            Check(
                "active_product_closed",
                WARNING,
                f"{is_active} and product_status = 'CLOSE'",
            ),
            Check("negative_salary", WARNING, "salary < 0"),
            Check("rate_above_100", WARNING, "fixedrate > 100"),
            Check(
                "deposit_without_maturity",
                INFO,
                "product_line = 'DEPOSITS' and maturitydate is null",
            ),
            Check(
                "amount_equals_balance",
                INFO,
                "product_line = 'ACCOUNTS' and amount = acct_balance",
            ),
        ],
        "temporal": [
            Check(
                "close_before_opening", BLOCKING, "acct_close_date < acct_opening_date"
            ),
            Check("maturity_before_start", BLOCKING, "maturitydate < startdate"),
            Check("birth_in_future", BLOCKING, f"date_of_birth > {as_of_sql}"),
            Check(
                "birth_after_relationship", WARNING, "date_of_birth > cust_opening_date"
            ),
            Check("reviews_inverted", WARNING, "last_review_date > next__review_date"),
            Check(
                "account_opening_in_future", WARNING, f"acct_opening_date > {as_of_sql}"
            ),
            Check(
                "relationship_in_future", WARNING, f"cust_opening_date > {as_of_sql}"
            ),
        ],
    }


ACCOUNT_CHECKS = {
    "cardinality": [
        Check("account_repeated", INFO, "events > 1", weight="events"),
        Check("account_many_customers", BLOCKING, "several_customers"),
        Check("account_many_products", INFO, "several_products"),
    ]
}


def run_checks(
    events_df: DataFrame, as_of: date, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return one row per check in ``categories`` with its ``anomalies`` count and ``status`` (OK or its severity)."""
    accounts_df = events_df.groupBy("account_no").agg(
        count("*").alias("events"),
        has_multiple_values(col("customer_no")).alias("several_customers"),
        has_multiple_values(col("product")).alias("several_products"),
    )
    result_dfs = []
    for df, checks_by_category in (
        (events_df, build_event_checks(as_of)),
        (accounts_df, ACCOUNT_CHECKS),
    ):
        if selected_checks := [
            (category, check)
            for category in categories
            for check in checks_by_category.get(category, [])
        ]:
            result_dfs.append(_count_anomalies(df, selected_checks))
    status = when(col("anomalies") == 0, PASSED).otherwise(col("severity"))
    return reduce(DataFrame.unionByName, result_dfs).withColumn("status", status)


def _count_anomalies(df: DataFrame, checks: Sequence[tuple[str, Check]]) -> DataFrame:
    result_structs = [
        struct(
            lit(category).alias("category"),
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            expr(f"coalesce(sum(if({check.anomaly}, {check.weight}, 0)), 0)").alias(
                "anomalies"
            ),
        )
        for category, check in checks
    ]
    return df.agg(array(*result_structs).alias("findings")).select(inline("findings"))


def get_failed_checks(results_df: DataFrame) -> DataFrame:
    """Return the failed checks in descending order of anomaly count."""
    return results_df.filter(col("status") != PASSED).orderBy(
        desc("anomalies"), "check_name"
    )


def summarise_checks(results_df: DataFrame) -> DataFrame:
    """Count passed, failed and blocking checks per category and for 'all', and find the one with the most anomalies."""
    is_failed = col("status") != PASSED
    sort_key = struct((-col("anomalies")).alias("rank"), "check_name")
    return (
        results_df.withColumn("category", explode(array("category", lit("all"))))
        .groupBy("category")
        .agg(
            count("*").cast("int").alias("checks"),
            count_if(~is_failed).cast("int").alias("passed"),
            count_if(is_failed).cast("int").alias("failed"),
            count_if(col("status") == BLOCKING).cast("int").alias("blocking"),
            F.sum("anomalies").alias("anomalies"),
            F.min(when(is_failed, sort_key))["check_name"].alias("worst_check"),
        )
    )
