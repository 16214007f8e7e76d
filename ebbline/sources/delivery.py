"""Parse delivered CSV files into raw rows, separating well-formed lines from malformed ones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    left,
    length,
    monotonically_increasing_id,
    when,
)

from ebbline.errors import InvalidDataError, MissingInputError
from ebbline.functions.parsing import missing_as_null
from ebbline.operators.frames import alias_columns
from ebbline.operators.ranking import with_row_number
from ebbline.session import materialise
from ebbline.sources.folder import CSV_DIALECT
from ebbline.sources.schemas import DELIVERY_SCHEMA, FIELDS

HEADER_PREFIX = f"{FIELDS[0].upper()},"

# Spark's CSV parser silently pads short lines and closes unterminated quotes, so lines are validated first.
# Possessive quantifiers prevent backtracking, which keeps matching linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files as the raw table. The header must contain all 34 fields, in any order or case."""
    df = spark.read.options(
        header=True, mode="FAILFAST", enforceSchema=False, **CSV_DIALECT
    ).csv(path)
    if missing_columns := sorted(
        set(FIELDS) - {column.lower() for column in df.columns}
    ):
        raise InvalidDataError(
            f"The extract at {path} lacks the columns {', '.join(missing_columns)}"
        )
    return _number_rows_across_files(
        df, "row_no", *(missing_as_null(col(name)).alias(name) for name in FIELDS)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read possibly malformed files as text, with columns ``line_id``, ``file_name`` and ``line_text``."""
    try:
        text_df = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as error:
        raise MissingInputError(f"No delivered files found at {path}") from error
    return _number_rows_across_files(
        text_df, "line_id", col("_metadata.file_name"), col("value").alias("line_text")
    )


def _number_rows_across_files(
    df: DataFrame, output_col: str, *columns: Column
) -> DataFrame:
    """Select ``columns`` preceded by a global 1-based row number, ordered by file path and position in the file."""
    sort_keys = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    keyed_df = materialise(df.select(*alias_columns(sort_keys), *columns))
    return with_row_number(keyed_df, list(sort_keys), output_col).select(
        output_col, *keyed_df.drop(*sort_keys).columns
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, and flag lines with 34 fields and no unterminated quote as ``accepted``."""
    text = col("line_text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return (
        lines.withColumn("line_text", text_without_cr)
        .filter((text != "") & ~text.startswith(HEADER_PREFIX))
        .withColumn("accepted", text.rlike(_VALID_LINE_PATTERN))
    )


def parse_accepted_rows(lines: DataFrame) -> DataFrame:
    """Parse well-formed data lines into raw rows, using ``line_id`` as ``row_no`` and keeping ``file_name``."""
    fields = from_csv("line_text", DELIVERY_SCHEMA.toDDL(), CSV_DIALECT)
    parsed_df = classify_lines(lines).filter("accepted").withColumn("fields", fields)
    columns = (missing_as_null(col(f"fields.{name}")).alias(name) for name in FIELDS)
    return parsed_df.select(col("line_id").alias("row_no"), *columns, "file_name")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines with their file name and line ID."""
    return (
        classify_lines(lines)
        .filter("not accepted")
        .select("file_name", "line_id", "line_text")
    )
