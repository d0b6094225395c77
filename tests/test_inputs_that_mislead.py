"""Inputs that must raise an error or be read in full, never pass for an empty table."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fxledger.functions.parsing import parse_plain_decimal, parse_quote_time
from fxledger.operators.ordering import number_rows
from fxledger.operators.provider import parse_provider_payloads
from fxledger.plans.export import export_stored_tables
from fxledger.plans.ingest import ingest_new_files
from fxledger.plans.storage import save_valuation
from fxledger.sources.raw_files import read_raw_quotes
from fxledger.sources.store import TableStore
from fxledger.sources.tables import read_table
from tests.conftest import DATA_DIR

SMALL = str(DATA_DIR / "sf0.001")


def land(folder, name: str, minute: int) -> None:
    record = {"symbol": "EUR/USD", "date": f"2024-03-01 09:{minute:02d}:00.000000", "rate": "1.1"}
    (folder / name).write_text(json.dumps(record) + "\n")


def test_a_missing_path_is_an_error_and_an_empty_folder_is_not(spark, tmp_path):
    assert read_raw_quotes(spark, str(tmp_path)).count() == 0
    land(tmp_path, "q.json", 1)
    with pytest.raises(AnalysisException):
        read_raw_quotes(spark, [str(tmp_path), str(tmp_path / "gone")]).count()
    with pytest.raises(AnalysisException):
        TableStore(spark, str(tmp_path / "store"), base=str(tmp_path)).read("spot_rates")


def test_files_with_brackets_are_loaded_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land(landing, "q[1].json", 1)
    land(landing, "EUR_USD_20240301090200000000.json", 2)
    store = TableStore(spark, str(tmp_path / "store"))
    assert ingest_new_files(spark, str(landing), store, "a").count == 2
    assert ingest_new_files(spark, str(landing), store, "b").count == 0


def test_a_store_reads_exported_tables(spark, tmp_path):
    export_stored_tables(spark, SMALL, str(tmp_path / "export"), ["spot_rates"])
    store = TableStore(spark, str(tmp_path / "store"), base=str(tmp_path / "export"))
    assert store.read("spot_rates").count() == read_table(spark, SMALL, "spot_rates").count() > 0


def test_text_after_the_value_is_refused(spark):
    rows = spark.createDataFrame([("100\n", "2024-03-01 09:00:00\n"), ("100", "2024-03-01 09:00:00")], "n string, t string")
    found = rows.select(parse_plain_decimal(F.col("n")).isNull(), parse_quote_time(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_only_strict_json_objects_are_quotes(spark):
    good = '{"Realtime Currency Exchange Rate": {"5. Exchange Rate": "1.5"}}'
    as_text = json.dumps({"Realtime Currency Exchange Rate": '{"5. Exchange Rate": "1.5"}'})
    bodies = [good, good + " x", good + good, good.replace('"', "'"), as_text]
    rows = [("EUR/USD", 200, i, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "pair string, http_status int, i int, body string").withColumn(
        "fetched_at", F.timestamp_seconds("i"))
    found = parse_provider_payloads(responses).orderBy("fetched_at").collect()
    assert [r.outcome for r in found] == ["ok"] + ["parse_error"] * 4


def test_numbers_are_consecutive_beside_other_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("payload"))
    found = number_rows(rows, "k", "n").agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(found) == (1, 200_000, 200_000)


def test_two_investors_valued_at_one_time_are_both_kept(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def save(ids: list[int]) -> None:
        header = spark.createDataFrame([(i, i) for i in ids], "id long, investor_id long").selectExpr(
            "id", "investor_id", "timestamp'2024-03-29 12:00:00' valuation_date",
            "cast(1 as decimal(20,8)) total_value_usd", "current_timestamp() created_at")
        lines = header.selectExpr("id * 10 id", "id portfolio_valuation_id", "id position_id",
                                  "total_value_usd market_value_usd", "total_value_usd unrealized_pnl_usd", "created_at")
        details = lines.selectExpr("id position_valuation_id", "market_value_usd current_rate")
        save_valuation(header, lines, details, store)

    save([1])
    save([2])
    save([1, 3])
    save([1, 3])
    assert sorted(r.investor_id for r in store.read("portfolio_valuation").collect()) == [1, 2, 3]
    assert store.read("position_valuation").count() == store.read("fx_spot_valuation_detail").count() == 3
