"""Stored tables: Parquet folders (or files) and JDBC tables.

A *location* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` or ``<table>``.  Any Hadoop URI works (local, HDFS, S3A,
ABFS/WASB), so the same code reads a laptop copy and a cluster warehouse.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fxledger import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``location`` as Parquet.

    Known tables are read with their declared schema (no inference, and a
    file of another type fails the read instead of a later step); column
    pruning and filters reach the Parquet scan, so callers select only what
    they use.  A table that is not there is an error.
    """
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    try:
        return reader.parquet(table_path(location, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.parquet(f"{location.rstrip('/')}/{name}")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int | str,
    upper: int | str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a number, or of a time given as text.

    Each range becomes one task with its own ``WHERE`` clause, so a large
    table is never read through a single connection.
    """
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``, in its column order."""
    schema = schemas.TABLES[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
