"""Input tables for tests. All customers, accounts, amounts and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.sources.schemas import FIELDS, INPUT_TABLE_SCHEMAS

VALID_ROW = {
    "customer_no": "C1",
    "account_no": "A1",
    "branch": "BR01",
    "nationality": "XA",
    "residence": "XA",
    "marital_status": "M",
    "date_of_birth": "1980",
    "cust_opening_date": "20100301",
    "nature_client": "PPH",
    "partyclass": "Retail",
    "lob": "4",
    "score_kyc": "LR",
    "completed_file": "YES",
    "last_review_date": "20240115",
    "next__review_date": "20290115",
    "industry": "1010",
    "salary": "1500",
    "account_status": "Active",
    "acct_opening_date": "20150610",
    "acct_close_date": None,
    "account_category": "1001",
    "account_type_desc": "Compte",
    "currency": "QDN",
    "closure_reason": None,
    "acct_balance": "250.5",
    "product_group": "CURRENT",
    "product_line": "ACCOUNTS",
    "product": "P1",
    "accountnature": "Compte courant",
    "startdate": None,
    "maturitydate": None,
    "amount": "100",
    "fixedrate": "2.5",
    "product_status": "CURRENT",
}

_DATE_STRINGS = [
    "20200229",
    "20210229",
    "20220630.0",
    "20230630",
    "20240501",
    "20260625",
    "19991231",
    "0",
    "99991231",
    "",
]
_LEGACY_DATE_STRINGS = [*_DATE_STRINGS, "1160930.0", "1250101", "1131332", "-19000000"]
_NUMBER_STRINGS = [
    "0",
    "-0.0",
    "-1",
    "100",
    "250.5",
    "-3200.125",
    "0.1",
    "0.2",
    "9000000",
    "1e3",
    "n/a",
    " 7",
    "1 250,500",
]

EDGE_CASE_VALUES = {
    "branch": ["BR02", " BR01 ", "br01", "", "BR03\t"],
    "nationality": ["XB", "xa"],
    "residence": ["XB", ""],
    "marital_status": ["C", "D", "V", "m", "X"],
    "date_of_birth": [
        "1207",
        "1925",
        "1926",
        "1996.0",
        "1995",
        "2008",
        "2026",
        "2030",
        "9999",
        "80",
    ],
    "cust_opening_date": _DATE_STRINGS,
    "nature_client": ["PM", "pm"],
    "partyclass": ["Corporate", "Corporate Small", "Elite", " Retail", "Élite"],
    "lob": ["4.0", "11", "30.0.0", " 2"],
    "score_kyc": ["MR", "H1", "H2", "H3", "h3"],
    "completed_file": ["NO", "yes"],
    "last_review_date": _DATE_STRINGS,
    "next__review_date": _DATE_STRINGS,
    "industry": ["9000", "9000.0", "1020.0", "1030", "9990", "INCONNU"],
    "salary": _NUMBER_STRINGS,
    "account_status": ["Closed"] * 8 + ["closed", "Closed "],
    "acct_opening_date": _DATE_STRINGS,
    "acct_close_date": _DATE_STRINGS,
    "account_category": ["1001.0", "2002", "7777"],
    "account_type_desc": ['Note, with "quotes"', "x" * 3000, "two\nlines"],
    "currency": ["QZZ", " ", "QEU"],
    "closure_reason": [
        "BANK.REASON.1",
        "BANK.REASON.2",
        "BANK.REASON.02",
        "BANK.REASON.3",
        "Gelé",
        "NON_FERME",
    ],
    "acct_balance": _NUMBER_STRINGS,
    "product_group": ["LENDING", "DEPOSITS", "lending"],
    "product_line": ["LENDING", "DEPOSITS", "SAFE.DEPOSIT.BOX", "OTHER"],
    "product": ["P2", "SANS_PRODUIT"],
    "accountnature": ["Prêt", "back\\slash"],
    "startdate": _LEGACY_DATE_STRINGS,
    "maturitydate": _LEGACY_DATE_STRINGS,
    "amount": _NUMBER_STRINGS,
    "fixedrate": _NUMBER_STRINGS,
    "product_status": ["CLOSE", "EXPIRED"],
}

CODE_TABLES = {
    "industry_codes": [
        ("1010", "Farming"),
        ("1010.0", "Baking"),
        ("1020", None),
        ("1030", "Baking"),
        (None, "Lost"),
    ],
    "category_codes": [
        ("1001.0", "Current"),
        ("1001", None),
        ("2002", "Savings"),
        (None, None),
    ],
    "currency_codes": [
        ("QDN", "Crown"),
        ("QDN", "Coin"),
        ("QEU", None),
        (None, "Lost"),
    ],
    "closure_reasons": [
        ("CLOSURE*KZQ.REASON.1", "Offre kzq trop CHÈRE, voir KZQNET et éKZQ"),
        ("CLOSURE*KZQ.REASON.2", "Réclamation après un refus de crédit"),
        ("CLOSURE*KZQ.REASON.3", None),
        ("CLOSURE*KZQ.REASON.3.OLD", "KZQ KZQ"),
        ("CLOSURE*WISH", "Customer request"),
    ],
}


def make_event(row_no: int, **overrides: str | None) -> dict:
    """Return a valid account event row with the given fields overridden."""
    return {"row_no": row_no, **VALID_ROW, **overrides}


def write_table(path: Path, name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write rows to a single Parquet file with the schema of the input table ``name``."""
    schema = to_arrow_schema(INPUT_TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    """Build all eight input tables with nulls, invalid values, near matches, duplicates and ties."""
    events = make_edge_case_events()
    return {
        "account_events": events,
        "core_extract": _make_core_rows(events),
        "extract_lines": _make_raw_csv_lines(events),
        "scoring_requests": make_edge_case_requests(),
        **CODE_TABLES,
    }


def make_edge_case_events(size: int = 900) -> list[dict]:
    """Generate unordered events with gaps in ``row_no``. About a third belong to one customer and 10% are duplicates."""
    rng = random.Random(7)
    rows = []
    for _ in range(size):
        if rows and rng.random() < 0.1:
            rows.append(rng.choice(rows))
            continue
        customer_id = 0 if rng.random() < 1 / 3 else rng.randrange(size // 3)
        holder_id = customer_id if rng.random() < 0.95 else rng.randrange(size // 3)
        row = {name: _sample_field_value(rng, name) for name in EDGE_CASE_VALUES}
        row["customer_no"] = None if rng.random() < 0.03 else f"C{customer_id}"
        row["account_no"] = (
            None
            if rng.random() < 0.05
            else f"A{holder_id}-{rng.randrange(2 if holder_id else 6)}"
        )
        rows.append(row)
    return [
        {"row_no": row_no, **row}
        for row_no, row in zip(rng.sample(range(-size, 9 * size), size), rows)
    ]


def make_edge_case_requests(size: int = 200) -> list[dict]:
    """Generate unordered requests at and beyond the form's limits. About a third of the rows duplicate one request."""
    rng = random.Random(11)
    numeric_values = {
        "age": [18, 35, 60, 100, 17, 101, None],
        "nb_produits": [0, 1, 3, 50, -1, 51, None],
        "fixedrate_mean": [0.0, 2.5, 7.0, -1.0, math.nan, math.inf, None],
        "amount_total": [0.0, 100.0, 9e6, -50.0, math.nan, -math.inf, None],
        "salary": [0.0, 1500.0, 250.5, 9e6, -1.0, math.nan, None],
        "salary_unknown": [False, False, True, None, True, True, True],
    }
    categorical_columns = INPUT_TABLE_SCHEMAS["scoring_requests"].names[8:]
    rows = [
        {
            "request_id": 3 * i,
            "requested_at": datetime(2026, 6, 25, tzinfo=UTC)
            + timedelta(minutes=20 * rng.randrange(200)),
            **{
                name: rng.choices(values, [8, 8, 8, 8, 1, 1, 1])[0]
                for name, values in numeric_values.items()
            },
            **{name: _sample_field_value(rng, name) for name in categorical_columns},
        }
        for i in range(size)
    ]
    rows += [rows[0]] * (size // 2) + rng.sample(rows, size // 10)
    return rng.sample(rows, len(rows))


def _sample_field_value(rng: random.Random, name: str) -> str | None:
    return rng.choices(
        [VALID_ROW[name], rng.choice(EDGE_CASE_VALUES[name]), None], [3, 6, 1]
    )[0]


def _make_core_rows(events: list[dict]) -> list[dict]:
    rng = random.Random(13)
    choices = {
        "customer_no": [None, -5, 9, 10, 77, 77, 77, 77, 123456789012],
        "account_no": [None, *range(95, 140)],
        "branch": [
            None,
            "nan",
            "KZQ-1",
            "kzq-1",
            "N2",
            "N2 ",
            *(f"S{i}" for i in range(120)),
        ],
        "date_of_birth": [
            None,
            "NULL",
            "19800215",
            "19800215.0",
            "1980",
            "198.0",
            "80",
        ],
        "product": [
            "",
            "KZQ.P1",
            "KZQ_P1",
            "Kzq kZQ",
            "KZQNET",
            "éKZQ",
            "2KZQ",
            "(kzq)",
            "Null",
        ],
    }
    return [
        row | {name: rng.choice(values) for name, values in choices.items()}
        for row in events
    ]


def _make_raw_csv_lines(events: list[dict]) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        return '"' + text.replace('"', '""') + '"' if "," in text else text

    valid_lines = [
        ",".join(format_csv_field(row[name]) for name in FIELDS) for row in events[:60]
    ]
    commas = "," * (len(FIELDS) - 1)
    header = ",".join(FIELDS).upper()
    edge_cases = [
        "",
        "\r",
        header + "\r",
        commas,
        commas + "\r\r",
        commas + ",",
        commas[1:],
        " ",
        '"open' + commas,
        commas + '"open""',
    ]
    edge_cases += [
        first_field + commas
        for first_field in (
            '""',
            '"NULL"',
            "nan",
            '""""',
            '"a\\"',
            '" a, ""b"" "',
            " padded ",
            "#1",
            "\\",
        )
    ]
    return [
        (10 * i, f"part{i % 2}.csv", text)
        for i, text in enumerate([header, *valid_lines, *edge_cases])
    ]
