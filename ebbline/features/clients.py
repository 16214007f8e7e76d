"""Build the client-grain table used by the models, segmentation and the dashboard.

A client has churned once all their accounts have. Missing salaries are flagged and imputed with the median.
Missing balances are never imputed: closed accounts have no balance, so any fill value would leak the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, median, try_divide

from ebbline.errors import InvalidDataError
from ebbline.functions.arithmetic import split_for_stable_sum, flag
from ebbline.operators.frames import alias_columns
from ebbline.operators.grouping import most_frequent
from ebbline.operators.quantiles import column_quantile
from ebbline.session import materialise
from ebbline.sources.folder import Folder
from ebbline.warehouse.entities import CLIENT_ATTRIBUTES, with_account_churn
from ebbline.warehouse.star import StarSchema

CLIENT_COLUMNS = (
    "customer_no",
    "acct_balance",
    "salary",
    "amount_total",
    "fixedrate_mean",
    "nb_produits",
    "nb_comptes",
    "churn",
    "age",
    *CLIENT_ATTRIBUTES,
    "branch",
    "salary_missing",
)

_MEASURES = ("acct_balance", "salary", "amount", "fixedrate")


def build_from_star_schema(star: StarSchema) -> DataFrame:
    """Aggregate the fact table per client and join attributes from the client dimension."""
    totals = _aggregate_client_totals(
        star.fact, "client_key", nb_accounts=F.max("nb_accounts")
    )
    branches = _get_most_frequent_branches(
        star.fact_with(dim_branch=["branch"]), "client_key"
    )
    attributes = star.tables["dim_client"].select(
        "client_key", "customer_no", "age", *CLIENT_ATTRIBUTES
    )
    return _join_client_features(totals, branches, attributes, "client_key")


def build_from_events(
    events: DataFrame, unstable_accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Build the client table from cleaned events and resolved clients, bypassing the warehouse."""
    totals = _aggregate_client_totals(
        with_account_churn(events, unstable_accounts), "customer_no"
    )
    attributes = clients.select("customer_no", "nb_accounts", "age", *CLIENT_ATTRIBUTES)
    return _join_client_features(
        totals,
        _get_most_frequent_branches(events, "customer_no"),
        attributes,
        "customer_no",
    )


def _aggregate_client_totals(
    events: DataFrame, key_col: str, **aggregates: Column
) -> DataFrame:
    parts = {name: split_for_stable_sum(col(name)) for name in _MEASURES}
    sums = {
        name: F.sum(coarse) + F.sum(residual)
        for name, (coarse, residual) in parts.items()
    }
    means = {name: try_divide(sums[name], count(name)) for name in _MEASURES}
    per_client = events.dropna(subset=[key_col]).groupBy(key_col)
    return per_client.agg(
        means["acct_balance"].alias("acct_balance"),
        means["salary"].alias("salary"),
        coalesce(sums["amount"], lit(0.0)).alias("amount_total"),
        means["fixedrate"].alias("fixedrate_mean"),
        count("*").alias("nb_produits"),
        F.min("churn").alias("churn"),
        *alias_columns(aggregates),
    )


def _get_most_frequent_branches(events: DataFrame, key_col: str) -> DataFrame:
    """Return each client's most frequent branch.

    This takes two shuffles, so it is computed separately from the totals, which are much wider and need only one.
    """
    counts = events.dropna(subset=[key_col]).groupBy(key_col, "branch").count()
    return counts.groupBy(key_col).agg(most_frequent("branch", "count").alias("branch"))


def _join_client_features(
    totals: DataFrame, branches: DataFrame, attributes: DataFrame, key_col: str
) -> DataFrame:
    """Join the client features and impute missing salaries.

    Totals and branches are joined in the same stage as their final aggregation, avoiding an extra shuffle.
    """
    clients = materialise(
        totals.join(branches.hint("merge"), key_col).join(
            attributes.hint("merge"), key_col
        )
    )
    median_salary = column_quantile(clients, "salary", 0.5)
    derived_cols = {
        "salary": coalesce("salary", lit(median_salary)),
        "salary_missing": flag(col("salary").isNull()),
        "nb_comptes": col("nb_accounts"),
    }
    return clients.withColumns(derived_cols).select(*CLIENT_COLUMNS)


def median_age(clients: DataFrame) -> float:
    """Return the median client age, or 0 if no age is known.

    Age has at most 101 distinct values, so Spark's built-in median is cheap enough.
    """
    return clients.agg(median("age")).first()[0] or 0.0


def impute_missing(feature: str, usual_age: float) -> Column:
    """Fill nulls in a numeric feature with ``usual_age`` for age and 0 otherwise.

    Salary is the only other nullable feature, and is null only when every salary is missing.
    """
    return coalesce(feature, lit(usual_age if feature == "age" else 0.0))


def export_csv(clients: DataFrame, folder: Folder, name: str) -> None:
    """Export the client table as CSV for external tools, then read it back to validate its columns."""
    folder.write_csv(name, clients)
    actual_cols = folder.read_csv(name).columns
    if actual_cols != list(CLIENT_COLUMNS):
        raise InvalidDataError(
            f"The export at {folder.path_of(name)} reads back with the columns {actual_cols}."
        )
