"""Readers for the raw exports.

The exports live as one Parquet file or folder per table
(``<dir>/<table>.parquet``), or as spreadsheet CSV files. Either way they are
read with the fixed all-text schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sources.schemas import RAW_COLUMNS, raw_schema


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one raw export stored as Parquet, projected onto its all-text schema."""
    df = spark.read.parquet(table_path(base, table))
    return df.select([F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def read_raw_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read spreadsheet CSV exports of one raw table by column position.

    The header line is skipped and its names ignored; columns take the
    table's schema in file order. Values are read verbatim (no trimming), an
    empty quoted field stays empty text and an empty unquoted field is NULL.
    Quoted values may hold line breaks, so each file is read by one task; pass
    ``multi_line=False`` to split large files that are known to have none.
    """
    return (
        spark.read.schema(raw_schema(table))
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a raw table as spreadsheet CSV.

    Header line, comma separator, values verbatim (surrounding blanks kept),
    quotes doubled inside quoted values, NULL as an empty unquoted field and
    empty text as a quoted empty field.
    """
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("sep", ",")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
