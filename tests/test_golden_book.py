"""A hand-made book covering every status, the 24-hour boundary, inverse and
cross rates, shorts, a zero lot and rounding ties (all rows made up)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxledger.plans.valuation import value_portfolios

AS_OF = datetime(2024, 1, 10, 12, 0, 0)

RATES = [
    ("EUR/USD", "2024-01-09 09:00:00", 1.098),
    ("EUR/USD", "2024-01-10 09:00:00", 1.1025),
    ("EUR/USD", "2024-01-11 09:00:00", 1.2),
    ("USD/JPY", "2024-01-10 09:00:00", 110.25),
    ("EUR/GBP", "2024-01-10 09:00:00", 0.848),
    ("GBP/USD", "2024-01-09 12:00:00", 1.3),
    ("AUD/USD", "2024-01-09 11:59:59", 0.67),
    ("EUR/SEK", "2024-01-10 09:00:00", 11.25),
    ("EUR/CAD", "2024-01-10 09:00:00", 1.46),
    ("USD/CAD", "2024-01-08 09:00:00", 1.33),
    ("EUR/CHF", "2024-01-10 09:00:00", 0.93),
    ("CHF/USD", "2024-01-10 08:00:00", 1.176),
    ("USD/CHF", "2024-01-10 09:00:00", 0.85),
    ("NZD/USD", "2024-01-10 09:00:00", None),
    ("XAU/USD", "2024-01-10 09:00:00", 1e40),
]

LOTS = [
    (1, 1, "EUR/USD", "100000", "1.098"),
    (2, 1, "USD/JPY", "250000", "110"),
    (3, 1, "EUR/GBP", "-50000", "0.85"),
    (4, 2, "AUD/USD", "10000", "0.66"),
    (5, 2, "EUR/USD", "10000", "1.1"),
    (6, 3, "NZD/USD", "10000", "0.62"),
    (7, 4, "EUR/SEK", "10000", "11.2"),
    (8, 5, "EUR/CAD", "10000", "1.45"),
    (9, 6, "EUR/CHF", "10000", "0.92"),
    (10, 7, "EUR/USD", "0", "1.1"),
    (11, 8, "EUR/USD", "0.000002", "1.105"),
    (12, 10, "XAU/USD", "1", "2000"),
    (13, 10, "EUR/USD", "999999999999", "1.1"),
    (14, 11, "EUR/USD", "2", "200000000"),
]


@pytest.fixture(scope="module")
def run(spark):
    rates = spark.createDataFrame(RATES, "symbol string, date string, rate double").select(
        "symbol", F.col("date").cast("timestamp_ntz").alias("date"), "rate"
    )
    lots = spark.createDataFrame(LOTS, "id long, investor_id long, symbol string, amount string, entry string")
    lots = lots.select(
        "id",
        "investor_id",
        "symbol",
        F.lit(None).cast("timestamp").alias("position_date"),
        F.split("symbol", "/")[0].alias("base_currency"),
        F.split("symbol", "/")[1].alias("quote_currency"),
        F.col("amount").cast("decimal(20,8)").alias("position_amount"),
        F.col("entry").cast("decimal(20,8)").alias("entry_rate"),
    )
    investors = spark.range(1, 12).withColumnRenamed("id", "id")
    return value_portfolios(investors, lots, rates, AS_OF)


def test_statuses(run):
    got = {r.investor_id: (r.status, list(r.offenders)) for r in run.status.collect()}
    assert got == {
        1: ("ok", []),
        2: ("stale_rate", ["AUD/USD"]),
        3: ("missing_rate", ["NZD/USD"]),
        4: ("missing_conversion", ["SEK"]),
        5: ("stale_conversion", ["CAD"]),
        6: ("ok", []),
        7: ("ok", []),
        8: ("ok", []),
        9: ("no_positions", []),
        10: ("out_of_range", ["EUR/USD", "XAU/USD"]),
        11: ("ok", []),
    }


def test_lot_values(run):
    got = {r.id: (r.market_value_usd, r.unrealized_pnl_usd) for r in run.valued.collect()}
    D = Decimal
    assert got[1] == (D("110250.00000000"), D("450.00000000"))
    assert got[2] == (D("250000.00000000"), D("566.89342404"))
    assert got[3] == (D("-55120.00000000"), D("130.00000000"))
    assert got[9] == (D("10941.17647059"), D("117.64705882"))
    assert got[10] == (D("0E-8"), D("0E-8"))
    assert got[11] == (D("0.00000221"), D("-0.00000001"))
    assert got[14] == (D("2.20500000"), D("-399999997.79500000"))
    assert not got.keys() & {4, 5, 12, 13}


def test_totals(run):
    totals = {r.investor_id: r for r in run.totals.collect()}
    assert totals[1].total_value_usd == Decimal("305130.00000000")
    assert totals[1].total_pnl_usd == Decimal("1146.89342404")
    assert totals[7].pnl_pct is None
    summary = {r.investor_id: r for r in run.summary.collect()}
    assert summary[2].total_value_usd is None and summary[2].position_count == 2
    assert summary[9].position_count == 0
