"""Landed quote files: JSON records ``{symbol, date, rate}``.

The reader declares an all-text schema instead of inferring one, so a rate
written as a number and one written as a string both arrive as the text the
feed wrote, and nothing is cast before validation.  Paths are any Hadoop URI
(local folder, HDFS, ``wasbs://``/``abfss://`` blob containers, S3A).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxledger import schemas
from fxledger.functions.parsing import QUOTE_TIME_TEXT
from fxledger.session import bounded_broadcast, materialize

JSON_FILES = "*.json"
# Merged files: the field with a record's own file name, and the folders that hold
# consecutive days of one feed key, named by the last, or all names of other forms.
LANDED_FILE = "landed_file"
MERGED = "merged"
KEY_AND_DAY = r"^([A-Za-z0-9]+_[A-Za-z0-9]+_\d{8})\d{12}\.json\z"
OTHER_NAMES = "other"
# A folder of merged files takes no further day once it has so many records.
ROWS_PER_FOLDER = 250_000


def _reader(spark: SparkSession):
    # primitivesAsString keeps numbers as the text the feed wrote.
    return (
        spark.read.schema(StructType([*schemas.RAW_QUOTE, StructField(LANDED_FILE, StringType())]))
        .option("primitivesAsString", "true")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", JSON_FILES)
        .option("recursiveFileLookup", "true")
    )


def read_raw_quotes(
    spark: SparkSession, uri: str | list[str], wanted: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Every record of every ``*.json`` file under ``uri``, as text, with its file name.

    An empty folder gives no rows; a path that does not exist is an error.
    ``wanted`` makes a condition of a file name. Files that fail it are not opened,
    nor are merged files if the last name that they can hold fails it; so a name
    that is wanted must not come before one of the same key that is not.
    """
    paths = [uri] if isinstance(uri, str) else list(uri)
    if not paths:
        return spark.createDataFrame([], _raw_schema())
    df = _reader(spark).json(paths)
    source = F.col("_metadata.file_name")
    group = F.regexp_extract("_metadata.file_path", f"/{MERGED}=([^/]*)/[^/]*$", 1)
    if wanted is not None:
        last = F.concat(group, F.lit("9" * 12 + ".json"))
        df = df.where(wanted(F.when(group.isin("", OTHER_NAMES), source).otherwise(last)))
    name = F.when(group == "", source).otherwise(F.col(LANDED_FILE))
    rows = df.select(name.alias("file_name"), "symbol", "date", "rate")
    return rows if wanted is None else rows.where(wanted(F.col("file_name")))


def merge_quote_files(raw: DataFrame, uri: str, rows_per_folder: int = ROWS_PER_FOLDER) -> None:
    """Append landed records ``(file_name, symbol, date, rate)`` to ``uri`` in few files.

    A folder holds whole days of one feed key, as many as make ``rows_per_folder``
    records, so an incremental load opens no folder that ends before the day it needs,
    and the number of folders grows with the records, not with keys times days. Reading
    gives the same rows back; names that do not end in ``.json`` are no quote files and
    are left out, as in any landing folder.
    """
    rows = raw.where(F.col("file_name").endswith(JSON_FILES[1:])).select(
        F.col("file_name").alias(LANDED_FILE), "symbol", "date", "rate",
        F.regexp_extract("file_name", KEY_AND_DAY, 1).alias("day"),
    )
    (
        rows.join(bounded_broadcast(materialize(_merged_folders(rows, rows_per_folder))), "day")
        .drop("day")
        .hint("rebalance", MERGED)
        .write.mode("append")
        .partitionBy(MERGED)
        .json(uri)
    )


def _merged_folders(rows: DataFrame, rows_per_folder: int) -> DataFrame:
    """The folder of each feed key and day (``KEY_yyyyMMdd``, empty for other names) in ``rows``."""
    key = F.regexp_extract("day", r"^(.*)_\d{8}$", 1)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).withColumn("key", key)
        .withColumn("number", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / rows_per_folder))
        .withColumn("last", F.max("day").over(Window.partitionBy("key", "number")))
        .select("day", F.when(F.col("day") == "", OTHER_NAMES).otherwise(F.col("last")).alias(MERGED))
    )


def _raw_schema():
    return StructType(schemas.RAW_QUOTES.fields[0:4])


def quote_records(quotes: DataFrame) -> DataFrame:
    """Typed quotes ``(symbol, date, rate)`` as the text fields of landed records."""
    return quotes.select(
        "symbol",
        F.date_format("date", QUOTE_TIME_TEXT).alias("date"),
        "rate",
    )


def write_raw_quotes(quotes: DataFrame, uri: str) -> None:
    """Append typed quotes as JSON records, microseconds kept, many per file.

    Appending adds new files and never replaces landed ones.  A null rate is
    written as an explicit ``null``.
    """
    (
        quote_records(quotes)
        .write.mode("append")
        .option("ignoreNullFields", "false")
        .json(uri)
    )


def read_landed_quotes(spark: SparkSession, uri: str) -> DataFrame:
    """Read back typed quotes written by :func:`write_raw_quotes`."""
    raw = read_raw_quotes(spark, uri)
    return raw.select(
        "symbol",
        F.to_timestamp_ntz("date", F.lit(QUOTE_TIME_TEXT)).alias("date"),
        F.col("rate").cast("double").alias("rate"),
    )
