"""Streams survive a stop and a restart and end where a batch load ends (made-up quotes)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from fxledger.operators import quotes as Q
from fxledger.plans import ingest
from fxledger.sources.store import TableStore
from fxledger.streaming import quotes as SQ
from fxledger.streaming.provider import landed_provider_quotes, stream_provider_quotes, stream_response_outcomes
from fxledger.streaming.publish import read_published

WAVES = [
    [
        {"symbol": "EUR/USD", "date": "2024-01-10 09:00:00", "rate": "1.10"},
        {"symbol": "EUR/USD", "date": "2024-01-10 09:00:00", "rate": "1.10"},
        {"symbol": "USD/JPY", "date": "2024-01-10 09:00:00", "rate": "not a rate"},
    ],
    [
        {"symbol": "EUR/USD", "date": "2024-01-10 09:00:00", "rate": "1.25"},
        {"symbol": "EUR/USD", "date": "2024-01-09 09:00:00", "rate": "1.05"},
        {"symbol": "USD/JPY", "date": "2024-01-10 09:00:00", "rate": "145.2"},
    ],
    [
        {"symbol": "EUR/USD", "date": "2024-01-11 09:00:00", "rate": "1.11"},
        {"symbol": "EUR/USD", "date": "2024-01-11 09:00:00", "rate": "1.12"},
    ],
]


def land(folder: str, i: int) -> None:
    with open(os.path.join(folder, f"wave-{i}.json"), "w") as fh:
        for rec in WAVES[i]:
            fh.write(json.dumps(rec) + "\n")


def test_stream_equals_batch(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root + "/store")
    latest_out = root + "/latest"
    for i in range(len(WAVES)):
        land(landing, i)
        SQ.stream_quotes(spark, landing, store, root + "/ck", available_now=True, max_files_per_trigger=1).awaitTermination()
        SQ.stream_latest_rates(spark, landing, latest_out, root + "/ck2", available_now=True).awaitTermination()
    streamed = {(r.symbol, str(r.date), r.rate) for r in SQ.stream_loaded_rows(store).collect()}
    # First stored rate wins across micro-batches: 1.10 is kept, the later 1.25 is not.
    assert streamed == {
        ("EUR/USD", "2024-01-10 09:00:00", 1.10),
        ("EUR/USD", "2024-01-09 09:00:00", 1.05),
        ("USD/JPY", "2024-01-10 09:00:00", 145.2),
        ("EUR/USD", "2024-01-11 09:00:00", 1.12),
    }
    batch_store = TableStore(spark, root + "/batch")
    batch = ingest.ingest_quotes(spark, landing, batch_store, "all")
    assert {(r.symbol, str(r.date)) for r in batch.inserted.collect()} == {(s, d) for s, d, _ in streamed}
    latest = {r.symbol: (str(r.date), r.rate) for r in read_published(spark, latest_out).collect()}
    assert latest == {"EUR/USD": ("2024-01-11 09:00:00", 1.12), "USD/JPY": ("2024-01-10 09:00:00", 145.2)}


def test_provider_streams(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = '{"Realtime Currency Exchange Rate": {"5. Exchange Rate": "1.1"}}'
    limit = '{"Note": "limit"}'
    waves = [
        [("EUR/USD", "2024-01-10 09:00:00.000001", 200, good), ("EUR/USD", "2024-01-10 09:01:00", 200, limit)],
        [("EUR/USD", "2024-01-10 09:02:00", 200, good), ("GBP/USD", "2024-01-10 09:03:00", 503, None)],
    ]
    for i, rows in enumerate(waves):
        df = spark.createDataFrame(rows, "pair string, fetched_at string, http_status int, body string").select(
            "pair", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "http_status", "body"
        )
        df.coalesce(1).write.parquet(f"{root}/responses/wave-{i}")
        stream_provider_quotes(spark, f"{root}/responses/*", f"{root}/quotes", f"{root}/ck1", available_now=True).awaitTermination()
        stream_response_outcomes(spark, f"{root}/responses/*", f"{root}/counts", f"{root}/ck2", available_now=True).awaitTermination()
    quotes = sorted(r.file_name for r in landed_provider_quotes(spark, f"{root}/quotes").collect())
    assert quotes == ["EUR_USD_20240110090000000001.json", "EUR_USD_20240110090200000000.json"]
    counts = {(r.symbol, r.outcome): r.responses for r in read_published(spark, f"{root}/counts").collect()}
    assert counts == {("EUR/USD", "ok"): 2, ("EUR/USD", "api_error"): 1, ("GBP/USD", "http_error"): 1}


def test_valid_quotes_only_feed_latest(spark):
    raw = spark.createDataFrame([("f", "EUR/USD", "2024-01-10 09:00:00", "-1")], "file_name string, symbol string, date string, rate string")
    assert Q.valid_quotes(Q.normalize_quotes(raw)).count() == 0


def test_stream_recovers_from_a_failed_micro_batch(spark, monkeypatch):
    import fxledger.streaming.quotes as stream_module

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root + "/store")
    for i in range(len(WAVES)):
        land(landing, i)
    real_load = stream_module.load_quotes
    calls = {"n": 0}

    def failing_load(batch, store_, load_id):
        calls["n"] += 1
        report = real_load(batch, store_, load_id)
        if calls["n"] == 2:
            # The rows of this micro-batch are stored, but the batch never commits.
            raise RuntimeError("executor lost after writing")
        return report

    monkeypatch.setattr(stream_module, "load_quotes", failing_load)
    query = SQ.stream_quotes(spark, landing, store, root + "/ck", available_now=True, max_files_per_trigger=1)
    failed = False
    try:
        query.awaitTermination()
    except Exception:
        failed = True
    assert failed and calls["n"] == 2
    monkeypatch.setattr(stream_module, "load_quotes", real_load)
    SQ.stream_quotes(spark, landing, store, root + "/ck", available_now=True, max_files_per_trigger=1).awaitTermination()
    rows = [(r.symbol, str(r.date)) for r in SQ.stream_loaded_rows(store).collect()]
    assert len(rows) == len(set(rows)) == 4
