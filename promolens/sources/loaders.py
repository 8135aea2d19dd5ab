"""Loading the spreadsheet CSV exports into all-text raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sources.raw import read_raw_csv
from promolens.sources.schemas import RAW_COLUMNS
from promolens.sources.storage import read_table, warehouse, write_table


def load_raw_exports(spark: SparkSession, csv_paths: dict[str, str],
                     base: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read each table's CSV export by position, store it as a raw table, return all rows.

    Empty quoted text stays empty text and an empty unquoted field is NULL.
    The result stacks the five tables as ``table_name`` and ``row_json`` (a
    JSON object from column name to text or null).
    """
    wh = warehouse(spark, base)
    parts = []
    for table, path in csv_paths.items():
        write_table(read_raw_csv(spark, path, table, multi_line), spark, wh, f"raw/{table}")
        stored = read_table(spark, wh, f"raw/{table}")
        parts.append(stored.select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS[table]]),
                      {"ignoreNullFields": "false"}).alias("row_json")))
    return reduce(DataFrame.unionByName, parts)
