"""Copying stored tables from a database (or another folder) into Parquet files.

Each table is read in parallel: over JDBC in ranges of its key or date (one
connection and task per range), from files by Spark's own splits.  Rows are
cast to the declared schema (decimals keep scale 8, times keep microseconds)
and written one folder per table.  The copied count is checked against the
source count; tables are copied concurrently from a small thread pool,
Spark scheduling their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxledger import schemas
from fxledger.sources.tables import conform, read_jdbc_table, read_table

# Column of each stored table that splits JDBC reads into ranges: a number or a time.
TABLE_KEYS = {
    "investor": "id",
    "investor_position": "id",
    "fx_spot_position": "position_id",
    "portfolio_valuation": "id",
    "position_valuation": "id",
    "fx_spot_valuation_detail": "position_valuation_id",
    "spot_rates": "date",
}


@dataclass
class JdbcSource:
    url: str
    properties: dict[str, str]
    partitions: int = 16
    schema: str | None = None

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name


def _source_table(spark: SparkSession, source: str | JdbcSource, name: str) -> DataFrame:
    if isinstance(source, str):
        return read_table(spark, source, name)
    key, table = TABLE_KEYS[name], source.table(name)
    bounds = spark.read.jdbc(
        source.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=source.properties
    ).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(source.url, table, properties=source.properties)
    # The bounds only set the width of the ranges; rows beyond them, or with a
    # null key, fall in the last or first range.
    lo, hi = (str(b) if isinstance(b, datetime) else int(b) for b in bounds)
    return read_jdbc_table(spark, source.url, table, key, lo, hi, source.partitions, source.properties)


def export_table(spark: SparkSession, source: str | JdbcSource, name: str, target: str) -> tuple[str, int]:
    """Copy one table to ``target/name``; return ``(name, copied rows)``."""
    src = conform(_source_table(spark, source, name), name)
    path = f"{target.rstrip('/')}/{name}"
    src.write.mode("errorifexists").parquet(path)
    copied = spark.read.parquet(path).count()
    expected = _source_table(spark, source, name).count()
    if copied != expected:
        raise RuntimeError(f"{name}: copied {copied} rows, source has {expected}")
    return name, copied


def export_stored_tables(
    spark: SparkSession,
    source: str | JdbcSource,
    target: str,
    tables: list[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Copy the stored tables to ``target``; one ``(table_name, row_count)`` row per table."""
    names = tables or schemas.STORED_TABLES
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(lambda n: export_table(spark, source, n, target), names))
    return spark.createDataFrame(done, "table_name string, row_count bigint")
