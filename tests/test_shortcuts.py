"""Tests for optimisations that skip unnecessary work without changing results."""

import pytest

from ebbline.features.encoding import ONE_HOT_ENCODED, OneHotEncoding
from ebbline.operators import grouping
from ebbline.operators.frames import create_small_df
from ebbline.warehouse import entities


@pytest.mark.parametrize(("words", "most_sorted"), [(2**20, 8), (1, 100)])
def test_unstable_accounts_prefilters_candidates_before_sorting(
    spark, monkeypatch, words, most_sorted
):
    histories = [
        ("Closed", "Active"),
        ("closed", "CLOSED"),
        ("Dormant", "Dormant"),
        (None, "Active"),
    ]
    histories += [("Active", "Active"), ("Closed", "Closed")] * 200
    rows = [
        (2 * n + offset, f"A{n}", status)
        for n, history in enumerate(histories)
        for offset, status in enumerate(history)
    ]
    input_counts = []

    def spy_first_per(events_df, *args, **kwargs):
        input_counts.append(events_df.count())
        return grouping.first_per(events_df, *args, **kwargs)

    monkeypatch.setattr(grouping, "_BITMAP_WORDS", words)
    monkeypatch.setattr(entities, "first_per", spy_first_per)
    events_df = create_small_df(
        spark, rows, "row_no long, account_no string, account_status string"
    )
    assert dict(entities.unstable_accounts(events_df).collect()) == {
        "A0": "Closed",
        "A1": "closed",
    }
    assert sum(input_counts) <= most_sorted


def test_one_hot_encoding_lists_active_indicators_without_higher_order_functions(
    spark, capsys
):
    df = spark.range(3).selectExpr(
        *(f"nullif(string(id), '2') AS {name}" for name in ONE_HOT_ENCODED)
    )
    encoding = OneHotEncoding.fit(df)
    result_df = df.select(
        encoding.hot_names().alias("names"), encoding.hot_positions().alias("positions")
    )
    result_df.explain()
    assert "lambda" not in capsys.readouterr().out
    assert result_df.collect() == [([], []), (encoding.names, list(range(6))), ([], [])]
