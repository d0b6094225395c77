"""Streaming quote loads: rates table, latest quote per symbol, live valuations.

Landed quote files are read with the declared all-text schema.  No watermark
is used: the feed's late quotes of any age are still loaded, exactly like a
batch load.  Instead of streaming state for de-duplication (which would grow
for ever), the stored rate table is the record of what has been seen: every
micro-batch is an idempotent load (:func:`fxledger.plans.ingest.load_quotes`)
keyed by the micro-batch id, so a replayed batch after a failure rewrites its
own partition and nothing else.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fxledger import schemas
from fxledger.operators import quotes as Q
from fxledger.plans.ingest import load_quotes
from fxledger.operators import rates as R
from fxledger.plans.valuation import market_from_latest, revalue_touched, value_books
from fxledger.sources.store import TableStore
from fxledger.streaming.publish import publish, published_before


def quote_stream(spark: SparkSession, landing_uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed quote records as a stream of text rows with their file name."""
    reader = spark.readStream.schema(schemas.RAW_QUOTE).option("primitivesAsString", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.json(f"{landing_uri.rstrip('/')}/*.json")
    return raw.select(F.col("_metadata.file_name").alias("file_name"), "symbol", "date", "rate")


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """``availableNow`` runs until the landed files are consumed, then stops;
    ``interval`` runs micro-batches every interval; neither means as fast as
    data lands."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def stream_quotes(
    spark: SparkSession,
    landing_uri: str,
    store: TableStore,
    checkpoint: str,
    name: str = "stream",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load newly landed quotes into the stored rate table continuously.

    Each micro-batch validates, quarantines, de-duplicates and appends its
    new quotes as load ``<name>-<batch id>``.  Restarting from ``checkpoint``
    resumes with the next unread files; a batch replayed after a failure
    replaces its own load.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_quotes(batch, store, f"{name}-{batch_id:010d}")

    return _start(quote_stream(spark, landing_uri, max_files_per_trigger), load, checkpoint, available_now, interval)


def stream_loaded_rows(store: TableStore, name: str = "stream") -> DataFrame:
    """Every quote appended by the stream ``name`` so far."""
    from fxledger.sources.store import LOAD_ID

    appended = store.appended("spot_rates")
    return appended.where(F.col(LOAD_ID).startswith(f"{name}-")).drop(LOAD_ID)


def stream_latest_rates(
    spark: SparkSession,
    landing_uri: str,
    out_uri: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest valid quote per symbol as quotes land, publishing after each batch.

    A streaming aggregation keeps one row of state per symbol in the
    checkpoint: the greatest date and, on equal dates, the greatest rate.
    """
    valid = Q.valid_quotes(Q.normalize_quotes(quote_stream(spark, landing_uri, max_files_per_trigger)))
    newest = valid.groupBy("symbol").agg(F.max(F.struct("date", "rate")).alias("q")).select(
        "symbol", F.col("q.date").alias("date"), F.col("q.rate").alias("rate")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_uri, batch_id)

    writer = newest.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def stream_portfolio_values(
    spark: SparkSession,
    landing_uri: str,
    store: TableStore,
    investor: DataFrame,
    lots: DataFrame,
    as_of: datetime | str,
    out_uri: str,
    checkpoint: str,
    name: str = "valuation-stream",
    max_age_hours: float = 24,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load each micro-batch of quotes, then revalue the books it touches and publish all summaries.

    The latest quote per symbol is kept as a small published table beside the
    output: each micro-batch folds only its newly stored quotes into the
    previous version (the newest quote per symbol is an associative maximum),
    so the rate history is read whole only when the stream starts without a
    previous version.  Books that hold no symbol or currency with a new latest
    quote keep their published summary.
    """
    latest_uri = out_uri.rstrip("/") + "_latest"
    investors = investor.select(F.col("id").alias("investor_id")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        report = load_quotes(batch, store, f"{name}-{batch_id:010d}")
        previous = published_before(spark, latest_uri, batch_id)
        summary = published_before(spark, out_uri, batch_id)
        if previous is None or summary is None:
            market = market_from_latest(R.latest_rates(store.read("spot_rates"), as_of))
            result = value_books(investors, lots, market, as_of, max_age_hours).summary
        else:
            market = market_from_latest(R.latest_rates(previous.unionByName(report.inserted), as_of))
            result = revalue_touched(investors, lots, market, previous, summary, as_of, max_age_hours)
        publish(market.latest, latest_uri, batch_id)
        publish(result, out_uri, batch_id)

    return _start(quote_stream(spark, landing_uri, max_files_per_trigger), handle, checkpoint, available_now, interval)
