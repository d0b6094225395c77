"""A folder of Parquet tables that jobs append to.

A store has a writable ``root`` and, optionally, a read-only ``base``
location holding an earlier snapshot of the same tables (for example a
database export).  Reading a table returns the base rows plus every row
appended under the root; writing never touches the base.

Appends are idempotent per *load*: rows of one load go to their own
``load_id`` partition, and rewriting a load replaces that partition only
(dynamic partition overwrite).  A retried task, stage or micro-batch
therefore never stores a row twice.  Tables in ``schemas.MONTHLY_TABLES`` are split
by month first, so that a reader of some months opens no others.

Rewrites (deletes, upserts) write new folders and then name them in the table
``versions``, in one file for all the tables they change.  From then on, such a
table is read from its newest folder alone, and later loads are added there.
One job at a time may rewrite a store.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxledger import schemas
from fxledger.functions.timeutil import wall_time
from fxledger.sources.tables import conform, read_table

LOAD_ID = "load_id"
MONTH = "month"
VERSION = "number long, table string, folder string"


def partition_columns(name: str) -> list[str]:
    """The columns that split a stored table into folders."""
    return [MONTH, LOAD_ID] if name in schemas.MONTHLY_TABLES else [LOAD_ID]


def month_of(time: Column) -> Column:
    """The month of a wall time as ``yyyy-MM``."""
    return F.date_format(time, "yyyy-MM")


def in_months(time: Column, months: list[str]) -> Column:
    """Whether a wall time lies in one of ``months`` (``yyyy-MM``), as ranges that reach a Parquet scan."""
    ranges = []
    for month in months:
        year, number = map(int, month.split("-"))
        inside = time >= wall_time(f"{month}-01")
        # The last month that can be written has no month after it.
        if (year, number) != (date.max.year, 12):
            inside &= time < wall_time(f"{year + number // 12:04d}-{number % 12 + 1:02d}-01")
        ranges.append(inside)
    return reduce(Column.__or__, ranges, F.lit(False))


class TableStore:
    """Parquet tables under ``root``, layered over an optional read-only ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _read_or_empty(self, path: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _versions(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/versions", VERSION)

    def rewritten(self, name: str) -> str | None:
        """The folder of the newest rewrite of a table, if there is one."""
        newest = self._versions().where(F.col("table") == name).agg(F.max_by("folder", "number")).first()
        return newest[0]

    def path(self, name: str) -> str:
        return f"{self.root}/{self.rewritten(name) or name}"

    def _schema(self, name: str) -> StructType:
        return schemas.TABLES[name]

    def appended(self, name: str, months: list[str] | None = None) -> DataFrame:
        """Rows appended under the root, with their ``load_id``; none before the first load."""
        schema = StructType([*self._schema(name), *[StructField(c, StringType()) for c in partition_columns(name)]])
        rows = self._read_or_empty(self.path(name), schema)
        return (rows if months is None else rows.where(F.col(MONTH).isin(months))).drop(MONTH)

    def read(self, name: str, without_load: str | None = None, months: list[str] | None = None) -> DataFrame:
        """The whole table: base rows plus appended rows, in the declared schema.

        ``without_load`` leaves out the rows of one load, giving the table as
        it was before that load (used to make a retried load idempotent).
        ``months`` (``yyyy-MM``) limits a table stored by month to these months.
        The base must hold the table, unless only jobs of this library write it.
        """
        own = self.appended(name, months)
        if without_load is not None:
            own = own.where(F.col(LOAD_ID) != without_load)
        own = own.drop(LOAD_ID)
        if self.base is None or name in schemas.WRITTEN_TABLES or self.rewritten(name):
            return own
        base = read_table(self.spark, self.base, name)
        if months is not None:
            base = base.where(in_months(F.col(schemas.MONTHLY_TABLES[name]), months))
        return conform(base, name).unionByName(own)

    def write_load(self, df: DataFrame, name: str, load_id: str) -> None:
        """Store ``df`` as load ``load_id`` of table ``name``, replacing any earlier try."""
        self._write(df, name, load_id, self.path(name))

    def _write(self, df: DataFrame, name: str, load_id: str, path: str) -> None:
        rows = conform(df, name).withColumn(LOAD_ID, F.lit(load_id))
        if name in schemas.MONTHLY_TABLES:
            # A file or more for each month, by size, not one from every task.
            rows = rows.withColumn(MONTH, month_of(F.col(schemas.MONTHLY_TABLES[name]))).hint("rebalance", MONTH)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns(name)).parquet(path)

    def load(self, name: str, load_id: str) -> DataFrame:
        """The rows stored by one load."""
        return self.appended(name).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def rewrite(self, tables: dict[str, DataFrame]) -> None:
        """Make each frame the whole content of its table, for all of them at once.

        The frames may read the tables they replace: those folders stay as they are.
        """
        run = f"rewrite-{uuid.uuid4().hex[:10]}"
        number = (self._versions().agg(F.max("number")).first()[0] or 0) + 1
        changed = []
        for name, df in tables.items():
            folder = f"{name}__{run}"
            self._write(df, name, run, f"{self.root}/{folder}")
            changed.append((number, name, folder))
        listed = self.spark.createDataFrame(changed, VERSION).coalesce(1)
        listed.write.mode("append").parquet(f"{self.root}/versions")
