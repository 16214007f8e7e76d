"""Test model features against a reference encoding of the client table."""

import json

import numpy as np
import pandas as pd
import pytest

from ebbline.features import clients, jobs
from ebbline.features.diagnostics import CORRELATION_COLUMNS, compute_correlations
from ebbline.features.encoding import (
    FREQUENCY_ENCODED,
    NUMERIC_FEATURES,
    ONE_HOT_ENCODED,
    OneHotEncoding,
)
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from tests.comparing import (
    to_indexed_pandas,
    pairwise_distances,
    collect_rows,
    run_reference_query,
)


@pytest.fixture(scope="module")
def table(spark, odd_data):
    """Return the DuckDB reference client table with each client's train/test assignment."""
    reference = run_reference_query("client_features", odd_data)
    return reference.assign(
        split=to_indexed_pandas(jobs.stratified_split(spark, odd_data)).split
    )


@pytest.fixture(scope="module")
def matrix(spark, odd_data):
    return to_indexed_pandas(jobs.model_matrix(spark, odd_data))


def compute_train_proportions(client_table, pdf):
    train = client_table[client_table.split == "train"]
    proportions = {
        f"{name}_freq": pdf[name].map(train[name].value_counts(normalize=True))
        for name in FREQUENCY_ENCODED
    }
    return pd.DataFrame(proportions).fillna(0.0)


def indicators(pdf, drop_first=True):
    return pd.get_dummies(pdf[list(ONE_HOT_ENCODED)], drop_first=drop_first)


def test_clients_built_from_events_exactly_match_exported_clients(spark, odd_data):
    workspace = Workspace(spark, odd_data)
    clients_df = clients.build_from_events(
        tables.clean_events(workspace),
        tables.unstable_accounts(workspace),
        tables.clients(workspace),
    )
    assert sorted(collect_rows(clients_df)) == sorted(
        collect_rows(tables.get_exported_clients(workspace))
    )


def test_stratified_split_and_sample_preserve_churn_rate(spark, odd_data, table):
    for _, group in table.groupby("churn"):
        assert (group.split == "test").sum() == round(len(group) / 5)
    sample = to_indexed_pandas(jobs.stratified_sample(spark, odd_data, size=50))
    assert sample.churn.equals(table.churn) and sample.sampled.sum() == 50
    assert sample.churn[sample.sampled].sum() == round(50 * table.churn.mean())


def test_frequency_encoding_is_fitted_on_train_split_only(spark, odd_data, table):
    expected = compute_train_proportions(table, table)
    np.testing.assert_allclose(
        to_indexed_pandas(jobs.frequency_encode(spark, odd_data))[expected.columns],
        expected,
    )


def test_model_matrix_matches_reference_encoding(table, matrix):
    numeric = table[list(NUMERIC_FEATURES)].astype(float)
    assert numeric.age.isna().any()
    unscaled = pd.concat(
        [
            numeric.fillna(numeric.median()),
            compute_train_proportions(table, table),
            indicators(table),
        ],
        axis=1,
    )
    unscaled = unscaled.astype(float)
    train = unscaled[table.split == "train"]
    assert matrix.split.equals(table.split) and matrix.churn.equals(table.churn)
    np.testing.assert_allclose(np.stack(matrix.features), unscaled, atol=1e-9)
    scaled = (unscaled - train.mean()) / train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(np.stack(matrix.scaled), scaled, atol=1e-9)


def test_model_matrix_layout_is_published(spark, odd_data, table, published):
    jobs.model_matrix(spark, odd_data)
    layout = json.loads(published("model_matrix_layout.json").read_text())
    assert layout["columns"] == [
        *NUMERIC_FEATURES,
        "industry_freq",
        "branch_freq",
        *indicators(table).columns,
    ]
    assert len(layout["means"]) == len(layout["deviations"]) == len(layout["columns"])


def test_requests_use_encodings_fitted_on_clients(spark, odd_data, table):
    valid = run_reference_query("validated_requests", odd_data).query("valid")
    salary_unknown = valid.salary_unknown.fillna(False).astype(bool)
    numeric = valid.assign(
        salary=valid.salary.mask(salary_unknown, 0), salary_missing=salary_unknown
    )[list(NUMERIC_FEATURES)]
    expected = pd.concat(
        [numeric.astype(float), compute_train_proportions(table, valid)], axis=1
    )
    one_hot = indicators(valid, drop_first=False).reindex(
        columns=indicators(table).columns, fill_value=False
    )

    encoded = to_indexed_pandas(jobs.encode_requests(spark, odd_data))
    assert encoded.index.equals(valid.index)
    np.testing.assert_allclose(encoded[expected.columns], expected)
    assert list(map(list, encoded.hot_names)) == [
        list(one_hot.columns[mask]) for mask in one_hot.to_numpy()
    ]


def test_smote_interpolates_between_minority_class_neighbours(spark, odd_data, matrix):
    balanced = jobs.smote_oversample(spark, odd_data).toPandas()
    original = balanced[~balanced.synthetic]
    synthetic = balanced[balanced.synthetic]
    train = matrix[matrix.split == "train"]
    assert (
        sorted(original.customer_no) == list(train.index)
        and (original.copy_no == 0).all()
        and original.gap.isna().all()
    )
    assert balanced.churn.mean() == 0.5
    for _, copy_numbers in synthetic.groupby("customer_no").copy_no:
        assert sorted(copy_numbers) == list(range(1, len(copy_numbers) + 1))

    minority = train.scaled[train.churn == train.churn.value_counts().idxmin()]
    for row in synthetic.itertuples():
        base = minority[row.customer_no]
        neighbour = minority[row.neighbour_no]
        fifth_nearest_distance = np.sort(
            pairwise_distances([base], np.stack(minority))[0]
        )[5]
        assert (
            row.neighbour_no != row.customer_no
            and np.linalg.norm(neighbour - base) <= fifth_nearest_distance + 1e-9
        )
        assert 0 <= row.gap < 1
        np.testing.assert_allclose(row.scaled, base + row.gap * (neighbour - base))


def test_one_hot_encoding_supports_high_cardinality_columns(spark):
    binary_exprs = [f"string(id % 2) AS {name}" for name in ONE_HOT_ENCODED[:-1]]
    df = spark.range(12_000).selectExpr(*binary_exprs, "lpad(id, 5, '0') AS lob")
    encoding = OneHotEncoding.fit(df)
    single_row_df = df.where("lob = '11998'")
    names, indices, vector = single_row_df.select(
        encoding.hot_names(), encoding.hot_positions(), encoding.vector()
    ).first()
    assert (names, indices) == (["lob_11998"], [12_002])
    assert len(vector) == 12_004 and list(np.flatnonzero(vector)) == indices


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.normal(size=(400, len(CORRELATION_COLUMNS))).cumsum(axis=1)
    pdf = pd.DataFrame(values, columns=CORRELATION_COLUMNS).mask(
        rng.random(values.shape) < 0.3
    )
    pdf.loc[pdf.salary.notna(), "age"] = 0.1
    actual = compute_correlations(spark.createDataFrame(pdf).repartition(3)).toPandas()
    pivoted = actual.pivot(index="feature_a", columns="feature_b").loc[
        list(CORRELATION_COLUMNS)
    ]
    non_null = pdf.notna().astype(int)
    assert np.array_equal(pivoted.n[list(CORRELATION_COLUMNS)], non_null.T @ non_null)
    assert np.allclose(
        pivoted.correlation[list(CORRELATION_COLUMNS)],
        pdf.corr(),
        atol=1e-8,
        equal_nan=True,
    )
    assert np.isnan(pivoted.correlation.age.salary)
