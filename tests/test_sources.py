"""Tests for reading each supported input format and writing tables and JSON documents."""

import csv
import logging

import pytest

from ebbline.errors import InvalidDataError
from ebbline.operators.frames import create_small_df
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.sources.delivery import read_extract, read_lines
from ebbline.sources.folder import Folder
from ebbline.sources.inputs import InputTables
from ebbline.sources.schemas import ACCOUNT_EVENTS_SCHEMA, FIELDS
from tests.comparing import assert_same_rows, collect_rows
from tests.extracts import make_event


def test_csv_round_trip_preserves_special_characters_empty_strings_and_nulls(
    spark, tmp_path
):
    values = [
        None,
        "",
        " padded ",
        'a "quote"',
        "a,comma",
        "back\\slash\\",
        "two\nlines",
        "é",
        "NULL",
        "#1",
    ]
    values += ["\r", "a\r\nb", "ends in\r", "\n", '"', '""', " ", "\t", "\0", "😀"]
    df = create_small_df(spark, enumerate(values), "id int, text string")
    folder = Folder(spark, str(tmp_path))
    folder.write_csv("texts", df)
    assert_same_rows(
        collect_rows(folder.read_csv("texts", df.schema)), enumerate(values)
    )


def test_read_json_returns_none_for_missing_or_truncated_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("whole.json", {"é": [1.5, None]})
    (tmp_path / "cut.json").write_text('{"version": "a')
    assert [
        folder.read_json(f"{name}.json") for name in ("whole", "cut", "absent")
    ] == [{"é": [1.5, None]}, None, None]


def test_code_tables_load_from_csv_and_default_to_empty_when_missing(
    spark, tmp_path, caplog
):
    (tmp_path / "industry_codes.csv").write_text(
        "Notes,INDUSTRY DESCRIPTION,INDUSTRY_CODE\nnone,Farming,007\n"
    )
    with caplog.at_level(logging.WARNING):
        code_tables = InputTables(Folder(spark, str(tmp_path))).code_tables()
    assert collect_rows(code_tables["industry_codes"]) == [("007", "Farming")]
    assert (
        code_tables["currency_codes"].isEmpty()
        and "currency_codes is missing" in caplog.text
    )


def test_csv_extract_accepts_any_column_order(spark, tmp_path):
    rows = [
        make_event(n, account_no=f"A{99 - n}", industry="007", product=' a, "b" ')
        for n in range(1, 60)
    ]
    with open(tmp_path / "account_events.csv", "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(name.upper() for name in sorted(FIELDS))
        writer.writerows(
            [row[name] or "NULL" for name in sorted(FIELDS)] for row in rows
        )
    raw_df = tables.get_raw_rows(Workspace(spark, str(tmp_path)))
    assert raw_df.schema == ACCOUNT_EVENTS_SCHEMA
    assert [row.asDict() for row in sorted(raw_df.collect())] == rows


def test_csv_extract_with_missing_column_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text(",".join(FIELDS[:-1]) + "\n")
    with pytest.raises(InvalidDataError, match="lacks the columns product_status"):
        read_extract(spark, str(tmp_path / "short.csv"))


def test_line_numbers_are_consecutive_across_files_and_partitions(spark, tmp_path):
    line_counts = {"a.csv": 40, "b.csv": 300}
    lines = [
        (name, f"line {line_no} of {name}")
        for name, count in line_counts.items()
        for line_no in range(count)
    ]
    for name, text in lines:
        with open(tmp_path / name, "a") as file:
            file.write(text + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_lines = sorted(collect_rows(read_lines(session, str(tmp_path))))
    assert numbered_lines == [
        (line_no, *line) for line_no, line in enumerate(lines, start=1)
    ]
