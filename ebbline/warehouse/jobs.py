"""Jobs that build, load and audit the star schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.frames import create_small_df
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.session import default_options, materialise, run_concurrently
from ebbline.sources.folder import Folder
from ebbline.warehouse import codes, dimensions, entities, integrity, load
from ebbline.warehouse.database import copy_to_database
from ebbline.warehouse.fact import LOOKUP_DIMENSIONS
from ebbline.warehouse.star import FACT_TABLE

logger = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession, data_dir: str, dry_run: bool = False
) -> DataFrame:
    """Run a full load: clean the extract, then write and validate the six dimensions and the fact table.

    Returns each table's status. If any table fails, raises after attempting all of them and leaves the previous
    load active. A dry run builds and validates everything but writes nothing to the workspace or the warehouse.
    """
    workspace = Workspace(spark, data_dir, scratch=dry_run)
    statuses = (
        load.dry_run_load(tables.get_star_builder(workspace))
        if dry_run
        else tables.load_warehouse(workspace)
    )
    for status in statuses:
        logger.info("%s: %d rows, %d keys, loaded: %s", *status[:4])
    load.require_loaded(statuses)
    return create_small_df(spark, statuses, load.STATUS_SCHEMA).drop("problem")


def reload_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the warehouse from the extract and return the events reconstructed from the stored tables.

    Use this to recover from an interrupted load. ``warehouse_dir`` defaults to the workspace's warehouse.
    """
    workspace = Workspace(spark, data_dir)
    warehouse = (
        Folder(spark, warehouse_dir)
        if warehouse_dir
        else workspace.root / tables.WAREHOUSE_DIR
    )
    version = workspace.version(tables.STAR_INPUTS)
    with default_options(spark, tables.get_task_options(workspace)):
        load.require_loaded(
            load.load_star(tables.get_star_builder(workspace), warehouse, version)
        )
    return load.read_star(warehouse).events()


def query_warehouse(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the seven warehouse tables."""
    tables.get_star_schema(Workspace(spark, data_dir)).create_views()
    return spark.sql(sql)


def copy_warehouse(spark: SparkSession, data_dir: str, jdbc_url: str) -> DataFrame:
    """Copy the seven warehouse tables to a SQL database for reporting tools and return their row counts."""
    star = tables.get_star_schema(Workspace(spark, data_dir))
    copy_to_database(star, jdbc_url)
    row_counts = [(name, table.count()) for name, table in star.tables.items()]
    return create_small_df(spark, row_counts, "table_name string, row_count bigint")


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension from each customer's most recently reviewed event."""
    workspace = Workspace(spark, data_dir)
    dimension = dimensions.build_client_dimension(
        tables.clients(workspace), workspace.inputs.code_table("industry_codes")
    )
    checks = {
        "unique": partial(
            dimensions.require_unique, dimension, "customer_no", "dim_client"
        ),
        "labels": partial(dimensions.warn_about_unlabelled_industries, dimension),
    }
    run_concurrently(spark, checks)
    return dimension


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from each account's first event."""
    dimension = tables.get_star_builder(Workspace(spark, data_dir)).dimension(
        "dim_account"
    )
    dimensions.require_unique(dimension, "account_no", "dim_account")
    return dimension


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension from each branch's first event."""
    return dimensions.build_branch_dimension(
        tables.repaired_events(Workspace(spark, data_dir))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with one row per contract."""
    events = tables.repaired_events(Workspace(spark, data_dir))
    return dimensions.build_product_dimension(dimensions.with_product_key(events))


def dim_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure dimension with a label and a voluntary-closure flag for each reason in the events."""
    workspace = Workspace(spark, data_dir)
    closure_sheet = workspace.inputs.code_table("closure_reasons")
    return dimensions.build_closure_dimension(
        tables.repaired_events(workspace), closure_sheet, workspace.settings.bank_name
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the full date range of the events."""
    workspace = Workspace(spark, data_dir)
    return dimensions.build_date_dimension(
        tables.filled_events(workspace), workspace.settings.as_of
    )


def fact_account_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the event-grain fact table without loading the warehouse."""
    workspace = Workspace(spark, data_dir)
    builder = tables.get_star_builder(workspace)

    def materialise_dimension(name: str) -> DataFrame:
        return materialise(builder.dimension(name))

    with default_options(spark, tables.get_task_options(workspace)):
        lookup_dimensions = run_concurrently(
            spark,
            {name: partial(materialise_dimension, name) for name in LOOKUP_DIMENSIONS},
        )
        fact = materialise(builder.fact(lookup_dimensions))
    builder.check(FACT_TABLE, fact)
    return fact


def closure_reason_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each closure sheet record into its closure code, masked description and classification."""
    workspace = Workspace(spark, data_dir)
    return codes.decode_closure_sheet(
        workspace.inputs.code_table("closure_reasons"), workspace.settings.bank_name
    )


def account_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one churn label per account and flag accounts with conflicting statuses."""
    workspace = Workspace(spark, data_dir)
    with tables.use_task_options(workspace):
        return materialise(
            entities.build_account_churn_labels(tables.repaired_events(workspace))
        )


def client_profile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's age group, tenure in years, KYC risk level and file completeness flag."""
    workspace = Workspace(spark, data_dir)
    return dimensions.build_client_bands(
        tables.filled_events(workspace), workspace.settings.as_of
    )


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct products with the number of distinct contract amounts for each."""
    return dimensions.build_product_catalogue(
        tables.repaired_events(Workspace(spark, data_dir))
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys of the stored warehouse. Violations are reported but not repaired."""
    workspace = Workspace(spark, data_dir)
    return integrity.audit_key_integrity(
        tables.get_star_schema(workspace), tables.repaired_events(workspace)
    )
