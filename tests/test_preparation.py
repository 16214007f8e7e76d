"""Test ingestion, pseudonymisation and cleaning of the extract."""

import logging
import re
from datetime import date

import pytest

from ebbline.operators.frames import create_small_df
from ebbline.plans import tables
from ebbline.preparation import cleaning
from ebbline.settings import Settings
from ebbline.sources.schemas import ACCOUNT_EVENTS_SCHEMA
from tests.extracts import make_event, make_edge_case_tables

# Case name -> (raw field values, expected values after cleaning).
CLEANING_CASES = {
    "a company has no marital status": (
        {"nature_client": "PM"},
        {"marital_status": "NON_APPLICABLE"},
    ),
    "a filled client nature makes no company": (
        {"nature_client": None, "marital_status": None},
        {"nature_client": "PM", "marital_status": "INCONNU"},
    ),
    "an active account is not closed": ({}, {"closure_reason": "NON_FERME"}),
    "a closed account has an unknown reason": (
        {"account_status": "Closed"},
        {"closure_reason": "INCONNUE"},
    ),
    "a filled status implies no reason": (
        {"account_status": None},
        {"account_status": "Active", "closure_reason": None},
    ),
    "an opening after the closing is dropped": (
        {"acct_opening_date": "20260112", "acct_close_date": "20240501"},
        {"acct_opening_date": None, "acct_close_date": date(2024, 5, 1)},
    ),
    "a start on the day of maturity stays": (
        {"startdate": "1160930.0", "maturitydate": "20160930"},
        {"startdate": date(2016, 9, 30)},
    ),
    "an impossible birth takes the median": (
        {"date_of_birth": "1190"},
        {"date_of_birth": date(1980, 1, 1)},
    ),
    "a centenarian is believed": (
        {"date_of_birth": "1926"},
        {"date_of_birth": date(1926, 1, 1)},
    ),
    "a loan's amount stays unknown": (
        {"product_group": "LENDING", "amount": None},
        {"amount": None},
    ),
    "the group decides on the amount, not the line": (
        {"product_line": "LENDING", "amount": "n/a"},
        {"amount": 0.0},
    ),
    "a missing industry is not the catch-all": (
        {"industry": None},
        {"industry": "INCONNU"},
    ),
    "an outlying salary is dropped": ({"salary": "99000000"}, {"salary": None}),
    "only spaces are trimmed, and only off the branch": (
        {"branch": " BR01\t ", "partyclass": " Retail"},
        {"branch": "BR01\t", "partyclass": " Retail"},
    ),
}


def clean_rows(spark, rows, settings=Settings()):
    raw_df = create_small_df(
        spark,
        [[row[name] for name in ACCOUNT_EVENTS_SCHEMA.names] for row in rows],
        ACCOUNT_EVENTS_SCHEMA.toDDL(),
    )
    return {
        row.row_no: row for row in cleaning.clean_extract(raw_df, settings).collect()
    }


@pytest.fixture(scope="module")
def repaired(spark):
    companies = [{"nature_client": "PM"}] * len(CLEANING_CASES)
    raw_inputs = [fields for fields, _ in CLEANING_CASES.values()] + companies
    rows = clean_rows(
        spark,
        [
            make_event(i, account_no=f"A{i}", **fields)
            for i, fields in enumerate(raw_inputs)
        ],
    )
    return {name: rows[i] for i, name in enumerate(CLEANING_CASES)}


@pytest.mark.parametrize("case", CLEANING_CASES)
def test_cleaning_rule(repaired, case):
    _, expected = CLEANING_CASES[case]
    assert {name: repaired[case][name] for name in expected} == expected


def test_imputation_statistics_exclude_dropped_rows(spark):
    rows = clean_rows(
        spark,
        [
            make_event(9, score_kyc="MR", last_review_date="19600101", currency=None),
            make_event(3, score_kyc="MR", last_review_date="19600101", currency=None),
            make_event(4, score_kyc="MR", last_review_date="20300101", account_no=None),
            make_event(5, score_kyc="H1", last_review_date="19600104", currency=None),
            make_event(6, score_kyc=None, last_review_date="0", currency=None),
        ],
    )
    assert sorted(rows) == [3, 5, 6]
    assert (rows[6].score_kyc, rows[6].last_review_date, rows[6].currency) == (
        "H1",
        date(1960, 1, 2),
        None,
    )


def compute_expected_masked_rows(rows):
    """Return the expected rows after all pseudonymisation steps except branch renumbering."""

    def mask(value):
        if not isinstance(value, str):
            return value
        return (
            None
            if value in ("", "NULL", "nan")
            else re.sub(r"(?i)\bKZQ\b", "BANK", value)
        )

    rows = [{name: mask(value) for name, value in row.items()} for row in rows]
    for key, id_format in (("customer_no", "C{:06d}"), ("account_no", "A{:07d}")):
        sorted_ids = sorted({row[key] for row in rows} - {None})
        for row in rows:
            row[key] = (
                None
                if row[key] is None
                else id_format.format(sorted_ids.index(row[key]) + 1)
            )
    for row in rows:
        raw_birth_date = (row["date_of_birth"] or "").removesuffix(".0")
        row["date_of_birth"] = raw_birth_date[:4] if len(raw_birth_date) >= 4 else None
    return rows
