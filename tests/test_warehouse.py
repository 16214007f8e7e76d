"""Tests for star schema loading, recovery from failed loads and integrity audits."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from ebbline.crosscheck import load_query
from ebbline.errors import InvalidDataError, LoadFailedError, MissingInputError
from ebbline.operators.frames import create_small_df
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.sources.folder import Folder
from ebbline.warehouse import integrity, jobs, load
from ebbline.warehouse.fact import validate_fact
from ebbline.warehouse.star import DIMENSION_KEYS, FACT_TABLE, TABLES, StarSchema
from tests.comparing import assert_matches_sql, collect_rows
from tests.extracts import CODE_TABLES, make_event, write_data_dir


@pytest.fixture(scope="module")
def builder(spark, odd_data):
    return tables.get_star_builder(Workspace(spark, odd_data, scratch=True))


@pytest.fixture(scope="module")
def star(spark, odd_data):
    return tables.get_star_schema(Workspace(spark, odd_data, scratch=True))


class DiskFullFolder(Folder):
    """A warehouse folder that simulates a full disk when writing the branch dimension."""

    def write_table(self, name, df):
        if name == "dim_branch":
            raise OSError("No space left on device")
        return super().write_table(name, df)


def test_reload_recovers_from_partial_load(
    spark, small_data, odd_data, builder, tmp_path
):
    warehouse = Folder(spark, str(tmp_path))
    jobs.reload_warehouse(spark, small_data, warehouse.path)

    class InterruptingFolder(Folder):
        def write_table(self, name, df):
            if name in ("dim_account", "dim_product"):
                raise KeyboardInterrupt
            return super().write_table(name, df)

    with pytest.raises(KeyboardInterrupt):
        load.load_star(builder, InterruptingFolder(spark, warehouse.path))
    assert_matches_sql(
        load.read_star(warehouse).events(), load_query("stored_events"), small_data
    )

    assert_matches_sql(
        jobs.reload_warehouse(spark, odd_data, warehouse.path),
        load_query("stored_events"),
        odd_data,
    )
    for name, table_df in load.read_star(warehouse).tables.items():
        assert_matches_sql(table_df, load_query(name), odd_data)


def test_invalid_code_table_fails_load_and_preserves_previous_version(
    spark, tmp_path, workspace_dir
):
    rows = [
        make_event(1),
        make_event(
            2, account_no="A2", account_status="Closed", closure_reason="BANK.REASON.1"
        ),
    ]
    valid_dir = write_data_dir(tmp_path / "sound", account_events=rows, **CODE_TABLES)
    reasons_with_duplicate = [
        *CODE_TABLES["closure_reasons"],
        ("AGAIN*KZQ.REASON.1", "Listed twice"),
    ]
    invalid_dir = write_data_dir(
        tmp_path / "faulty",
        account_events=rows[1:],
        closure_reasons=reasons_with_duplicate,
    )
    jobs.build_warehouse(spark, valid_dir)
    with pytest.raises(LoadFailedError, match=r"dim_closure .*BANK\.REASON\.1"):
        jobs.build_warehouse(spark, invalid_dir)
    for name, table_df in load.read_star(
        Folder(spark, str(workspace_dir)) / tables.WAREHOUSE_DIR
    ).tables.items():
        assert_matches_sql(table_df, load_query(name), valid_dir)


def test_product_dimension_and_fact_do_not_recompute_event_ranking(
    star, builder, capsys
):
    builder.dimension("dim_product").explain()
    builder.fact(star.tables).explain()
    assert "Window" not in capsys.readouterr().out


def test_failed_table_write_does_not_block_other_tables(spark, builder, tmp_path):
    warehouse = DiskFullFolder(spark, str(tmp_path))
    statuses = load.load_star(builder, warehouse)
    assert [status.table_name for status in statuses if not status.loaded] == [
        "dim_branch",
        FACT_TABLE,
    ]
    assert {path.name for path in tmp_path.glob("*/*") if path.is_dir()} == set(
        TABLES
    ) - {"dim_branch"}
    assert load.get_loaded_version(warehouse) is None
    with pytest.raises(MissingInputError, match="no complete load"):
        load.read_star(warehouse)
    with pytest.raises(LoadFailedError, match="dim_branch"):
        load.require_loaded(statuses)


def test_dry_run_needs_no_code_tables_and_writes_nothing(
    spark, tmp_path, workspace_dir, caplog
):
    rows = [
        make_event(1),
        make_event(2, account_status="Closed", closure_reason="Tarification"),
    ]
    data_dir = write_data_dir(tmp_path / "data", account_events=rows)
    with caplog.at_level(logging.WARNING):
        statuses = jobs.build_warehouse(spark, data_dir, dry_run=True).collect()
    assert [status.table_name for status in statuses if status.loaded] == list(TABLES)
    assert not workspace_dir.exists()
    for warning in (
        "closure_reasons is missing",
        "1 clients have an industry code",
        "1 accounts have events",
    ):
        assert warning in caplog.text
    closures_df = tables.get_star_builder(
        Workspace(spark, data_dir, scratch=True)
    ).dimension("dim_closure")
    assert ("Tarification", True) in collect_rows(
        closures_df.select("closure_label", "is_voluntary")
    )


def test_load_requires_main_extract(spark, tmp_path):
    with pytest.raises(MissingInputError, match="account_events"):
        jobs.build_warehouse(spark, str(tmp_path))


def test_duplicate_closure_code_raises_only_when_referenced(spark, builder):
    def build_closures_with_duplicate(code):
        reasons_df = create_small_df(
            spark,
            [(f"A.{code}", "One"), (f"B.{code}", "Two")],
            "recid string, description string",
        )
        return replace(builder, code_tables={"closure_reasons": reasons_df}).dimension(
            "dim_closure"
        )

    assert (
        build_closures_with_duplicate("REASON.99").count()
        == builder.dimension("dim_closure").count()
    )
    with pytest.raises(InvalidDataError, match=r"BANK\.REASON\.1"):
        build_closures_with_duplicate("REASON.1")


def test_audit_reports_duplicate_orphaned_and_null_keys(star, builder):
    is_first_branch = col("branch_key") == "BRA_1"
    invalid_tables = {
        "dim_client": star.tables["dim_client"].union(
            star.tables["dim_client"].limit(2)
        ),
        "dim_branch": star.tables["dim_branch"].filter(~is_first_branch),
        FACT_TABLE: star.fact.withColumn("date_key", lit(None).cast("string")),
    }
    audit = {
        row.key_name: row
        for row in integrity.audit_key_integrity(
            StarSchema({**star.tables, **invalid_tables}), builder.events
        ).collect()
    }
    assert {key for key, row in audit.items() if not row.ok} == {
        "client_key",
        "branch_key",
        "date_key",
    }
    assert audit["client_key"].duplicate_keys == 2
    assert audit["branch_key"].orphans == star.fact.filter(is_first_branch).count()
    with pytest.raises(InvalidDataError, match="Null date keys"):
        validate_fact(invalid_tables[FACT_TABLE], builder.events, builder.accounts)


def test_warehouse_supports_sql_queries(spark, odd_data):
    sql = """
        SELECT lob, count(*) AS events, sum(churn) AS churned, 100 * avg(churn) AS churn_pct
        FROM fact_account_event LEFT JOIN dim_client USING (client_key)
        GROUP BY lob
    """
    assert_matches_sql(
        jobs.query_warehouse(spark, odd_data, sql), load_query("churn_by_lob"), odd_data
    )


def test_jdbc_copy_truncates_fact_first_and_loads_it_last(spark, odd_data, monkeypatch):
    jdbc_writes = []

    def record_jdbc_write(writer, url, table, mode, options):
        jdbc_writes.append((table, writer._df.count()))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_jdbc_write)
    copied_tables = collect_rows(jobs.copy_warehouse(spark, odd_data, "jdbc:made-up"))
    assert jdbc_writes == [(FACT_TABLE, 0), *copied_tables]
    assert [name for name, _ in copied_tables] == [*DIMENSION_KEYS, FACT_TABLE]
