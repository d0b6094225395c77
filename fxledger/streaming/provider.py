"""Streaming jobs over landed provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxledger import schemas
from fxledger.functions.parsing import QUOTE_TIME_TEXT, quote_file_name
from fxledger.operators import provider as P
from fxledger.streaming.publish import publish
from fxledger.streaming.quotes import with_trigger


def response_stream(
    spark: SparkSession, uri: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed provider responses ``(pair, fetched_at, http_status, body)`` as a stream."""
    reader = spark.readStream.schema(schemas.PROVIDER_RESPONSES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(uri)


def stream_provider_quotes(
    spark: SparkSession,
    responses_uri: str,
    landing_uri: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse responses as they land and land usable ones as raw quote records.

    A rate-limit reply is just another outcome; it never stops the stream.
    The JSON file sink commits each micro-batch through its own log, so a
    restart neither loses nor repeats records.
    """
    quotes = P.provider_quotes(response_stream(spark, responses_uri, fmt, max_files_per_trigger))
    records = quotes.select("symbol", F.date_format("date", QUOTE_TIME_TEXT).alias("date"), "rate")
    writer = (
        records.writeStream.format("json")
        .option("checkpointLocation", checkpoint)
        .option("ignoreNullFields", "false")
    )
    return with_trigger(writer, available_now, interval).start(landing_uri)


def landed_provider_quotes(spark: SparkSession, landing_uri: str) -> DataFrame:
    """Quotes landed by :func:`stream_provider_quotes`, typed, with their feed file name."""
    raw = spark.read.schema(schemas.RAW_QUOTE).option("primitivesAsString", "true").json(landing_uri)
    typed = raw.select(
        "symbol",
        F.to_timestamp_ntz("date", F.lit(QUOTE_TIME_TEXT)).alias("date"),
        F.col("rate").cast("double").alias("rate"),
    )
    return typed.select(quote_file_name(F.col("symbol"), F.col("date")).alias("file_name"), "symbol", "date", "rate")


def stream_response_outcomes(
    spark: SparkSession,
    responses_uri: str,
    out_uri: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running response counts per ``(symbol, outcome)``, published after each batch.

    The counts are streaming state kept in the checkpoint, so a restart
    continues them without counting any response twice.
    """
    parsed = P.parse_provider_payloads(response_stream(spark, responses_uri, fmt, max_files_per_trigger))
    counts = P.response_outcome_counts(parsed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_uri, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()
