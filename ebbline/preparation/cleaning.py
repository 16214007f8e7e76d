"""Clean the raw extract into typed events.

Only the first step, :func:`distinct_typed_rows`, shuffles the extract. A single list of rules then produces both
the cleaned events (a projection) and the report of what changed (an aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, make_date, trim, when

from ebbline.functions import parsing
from ebbline.operators.frames import melt
from ebbline.operators.grouping import aggregate_distinct_rows
from ebbline.operators.quantiles import column_quantile
from ebbline.preparation.rules import FIXED_RULES, Rule, learn_fills, learn_outliers
from ebbline.session import materialise
from ebbline.settings import Settings
from ebbline.sources.schemas import (
    CODE_FIELDS,
    DATE_FIELDS,
    FIELDS,
    LEGACY_DATE_FIELDS,
    NUMBER_FIELDS,
)
from ebbline.vocabulary import MAX_AGE

_IS_EVENT_SQL = "account_no is not null"

# Low-cardinality fields, with long strings first. Sorting rows by them gives the best compression.
_SHARED_FIELDS = (
    "product_line",
    "product_group",
    "product",
    "accountnature",
    "account_type_desc",
    "account_status",
    "currency",
    "nationality",
    "residence",
    "nature_client",
    "partyclass",
    "product_status",
    "account_category",
    "lob",
    "completed_file",
    "score_kyc",
    "marital_status",
    "closure_reason",
    "industry",
)


def clean_extract(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Clean a raw extract in one call, for use without a workspace."""
    typed_df = materialise(distinct_typed_rows(raw_df, settings))
    events_df = typed_df.filter(is_event())
    return apply_rules(
        typed_df, [*FIXED_RULES, *learn_fills(events_df), *learn_outliers(events_df)]
    )


def is_event() -> Column:
    """Return the predicate for event rows. Rows without an account belong to no fact and are excluded."""
    return expr(_IS_EVENT_SQL)


def distinct_typed_rows(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Remove exact duplicates, keeping the lowest ``row_no``, and parse every field.

    Three extra columns preserve information that the cleaning log needs and that would otherwise be lost:
    the number of ``copies``, ``close_date_written`` and ``birth_too_early``.
    """
    birth_year = parsing.year(col("date_of_birth"))
    exceeds_max_age = birth_year < settings.as_of.year - MAX_AGE
    fields = [*_SHARED_FIELDS, *(name for name in FIELDS if name not in _SHARED_FIELDS)]
    deduplicated_df = aggregate_distinct_rows(
        raw_df, fields, row_no=F.min("row_no"), copies=count("*")
    )
    return deduplicated_df.select("row_no", "copies", *FIELDS).withColumns(
        {
            "branch": trim("branch"),
            "date_of_birth": when(
                ~exceeds_max_age, make_date(birth_year, lit(1), lit(1))
            ),
            **{name: parsing.code(col(name)) for name in CODE_FIELDS},
            **{name: parsing.number(col(name)) for name in NUMBER_FIELDS},
            **{name: parsing.day(col(name)) for name in DATE_FIELDS},
            **{name: parsing.legacy_day(col(name)) for name in LEGACY_DATE_FIELDS},
            "close_date_written": col("acct_close_date").isNotNull(),
            "birth_too_early": exceeds_max_age,
        }
    )


def apply_rules(typed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the cleaning rules to the event rows, returning ``row_no`` and the 34 fields."""
    dtypes = dict(typed_df.dtypes)

    def build_column_sql(column: str) -> str:
        column_rules = [rule for rule in rules if rule.column == column]
        cases = " ".join(
            f"when {rule.applies} then cast(:{rule.name} as {dtypes[column]})"
            for rule in column_rules
        )
        return f"case {cases} else {column} end as {column}" if column_rules else column

    # Learned values come from the extract, so bind them as parameters instead of interpolating them into the SQL.
    return typed_df.sparkSession.sql(
        f"select row_no, {', '.join(map(build_column_sql, FIELDS))} from {{rows}} where {_IS_EVENT_SQL}",
        args={rule.name: rule.value for rule in rules},
        rows=typed_df,
    )


def build_rule_report(typed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows each step removed or changed, returning one row per ``rule`` with its ``affected`` count."""
    event_conditions = {
        "events": "true",
        "null_status_with_close_date": "account_status is null and close_date_written",
        "birth_too_early": "birth_too_early",
        **{rule.name: rule.applies for rule in rules},
    }
    counts_df = typed_df.selectExpr(
        "coalesce(sum(copies), 0) as rows_read",
        "coalesce(sum(copies - 1), 0) as repeats_removed",
        f"count_if(not {_IS_EVENT_SQL}) as no_account_removed",
        *(
            f"count_if({_IS_EVENT_SQL} and ({condition})) as {name}"
            for name, condition in event_conditions.items()
        ),
    )
    return melt(counts_df, counts_df.columns, "rule", "affected")


def winsorise(rows: DataFrame, column: str, quantile: float) -> DataFrame:
    """Cap a column at the given quantile, adding ``cap``, ``capped_<column>`` and a ``was_capped`` flag."""
    cap = lit(column_quantile(rows, column, quantile)).cast("double")
    exceeds_cap = coalesce(col(column) > cap, lit(False))
    return rows.withColumns(
        {
            "cap": cap,
            f"capped_{column}": when(exceeds_cap, cap).otherwise(col(column)),
            "was_capped": exceeds_cap,
        }
    )
