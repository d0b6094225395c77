"""Idempotent loading of landed quotes into the stored rate table.

``raw -> normalize -> reject / dedupe -> new_quotes -> append``.  A rerun,
a retried stage or an empty input inserts nothing: each load writes its own
partition of the rate table (replacing only its own earlier attempt), and the
novelty check looks at every other load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import quotes as Q
from fxledger.sources.raw_files import read_raw_quotes
from fxledger.sources.store import TableStore, month_of

RATES = "spot_rates"
REJECTS = "quote_rejects"


@dataclass
class LoadReport:
    inserted: DataFrame
    rejected: DataFrame
    count: int


def rejected_rows(typed: DataFrame) -> DataFrame:
    """The raw rows that a load refuses, as text, with the first rule they break."""
    return Q.rejected_quotes(typed).select(
        "file_name",
        "symbol",
        F.col("raw_date").alias("date"),
        F.col("raw_rate").alias("rate"),
        "reject_reason",
    )


def new_quote_batch(typed: DataFrame, store: TableStore, load_id: str) -> DataFrame:
    """The quotes of a load that the history, as it was before the load, does not hold.

    The load is compared only with stored quotes of its own days, and only their months
    are read, so neither one quote from years ago nor a long history makes it slow.
    """
    valid = Q.valid_quotes(typed)
    # Days as numbers, since Python has no date for the year 0.
    days = valid.select(F.to_date("date").alias("day")).distinct().select(F.unix_date("day"), month_of(F.col("day"))).collect()
    stored = store.read(RATES, without_load=load_id, months=sorted({month for _, month in days}))
    same_days = stored.where(F.unix_date(F.to_date("date")).isin([day for day, _ in days]))
    return Q.new_quotes(Q.dedupe_quotes(valid), same_days)


def without_valid_text(typed: DataFrame) -> DataFrame:
    """Typed quotes that keep their file name and original text only where they are refused."""
    refused = F.col("reject_reason").isNotNull()
    text = [F.when(refused, F.col(c)).alias(c) for c in ("file_name", "raw_date", "raw_rate")]
    return typed.select("symbol", "date", "rate", "reject_reason", *text)


def load_quotes(raw: DataFrame, store: TableStore, load_id: str) -> LoadReport:
    """Load raw quote text into ``store`` as load ``load_id``; return what was inserted.

    The raw rows are parsed once and kept (memory, spilling to disk) for the
    three uses of the load: its days, the quarantine and the new quotes.  Only the
    quarantine needs their text.  Rejected rows are quarantined with their reason.  The
    novelty check reads every load but this one, so the write may replace
    this load's partition while reading the others.  The inserted rows are
    read back from the store, so the count is of the rows actually written.
    """
    typed = without_valid_text(Q.typed_quotes(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_load(rejected_rows(typed), REJECTS, load_id)
        count = append_rates(new_quote_batch(typed, store, load_id), store, load_id)
    finally:
        typed.unpersist()
    return LoadReport(store.load(RATES, load_id), store.load(REJECTS, load_id), count)


def append_rates(new: DataFrame, store: TableStore, load_id: str) -> int:
    """Append a batch of new quotes ``(symbol, date, rate)`` as load ``load_id``.

    Returns the number of rows appended, counted from the rows written; an
    empty batch appends nothing.  Rewriting the same load replaces it.
    """
    store.write_load(new, RATES, load_id)
    return store.load(RATES, load_id).count()


def merge_loads(store: TableStore) -> None:
    """Merge the small files that many loads leave in the rate history.

    Afterwards each month has as few files as its size allows. All rows stay as
    they are, and readers find either the old files or the new ones. The old files
    are left for readers that have begun with them.
    """
    store.rewrite({RATES: store.read(RATES)})


def _stored_without(store: TableStore, load_id: str) -> DataFrame:
    """The stored rate table as it was before load ``load_id``."""
    return store.read(RATES, without_load=load_id)


def ingest_quotes(spark: SparkSession, uri: str, store: TableStore, load_id: str) -> LoadReport:
    """Scan every landed ``*.json`` file under ``uri`` and load it into ``store``."""
    return load_quotes(read_raw_quotes(spark, uri), store, load_id)


def ingest_new_files(spark: SparkSession, uri: str, store: TableStore, load_id: str) -> LoadReport:
    """Incremental load: read only files at or past each symbol's high-water mark.

    The marks, one for each symbol, become a condition on the file name, so
    Spark never opens the files that are skipped.
    """
    marks = Q.high_water_marks(_stored_without(store, load_id)).where("last_processed is not null")
    oldest = marks.groupBy("symbol_key").agg(F.min("last_processed")).where("symbol_key is not null")
    known = dict(map(tuple, oldest.collect()))
    return load_quotes(read_raw_quotes(spark, uri, lambda name: Q.is_unprocessed(name, known)), store, load_id)
