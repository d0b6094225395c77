"""Revaluing only the books that new quotes touch equals revaluing all of them."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fxledger.jobs.common import Tables
from fxledger.operators.rates import latest_rates
from fxledger.plans.valuation import books_touched, market_from_latest, revalue_touched, value_books
from fxledger.session import materialize
from tests.conftest import table_dirs

AS_OF = datetime(2024, 3, 29, 12, 0, 0)


@pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])
def test_touched_books(spark, tables_dir):
    t = Tables(spark, tables_dir)
    lots = materialize(t.lots())
    investors = t.investor.select(F.col("id").alias("investor_id"))
    before = materialize(latest_rates(t.spot_rates, AS_OF))
    summary = materialize(value_books(investors, lots, market_from_latest(before), AS_OF).summary)
    held = [r.symbol for r in lots.groupBy("symbol").count().orderBy("count", "symbol").collect()]
    quoted = [r.symbol for r in before.collect()]
    rare = next(s for s in held if s in quoted and "USD" not in s.split("/"))
    # Made-up new quotes: of a rarely held pair, of a dollar pair, of a pair quoted for the first time, and of none.
    for symbols in ([rare], ["USD/JPY"], [s for s in held if s not in quoted][:1], []):
        new = spark.createDataFrame([(s, 1.25) for s in symbols], "symbol string, rate double").select(
            "symbol", F.lit("2024-03-29 11:59:00").cast("timestamp_ntz").alias("date"), "rate")
        market = market_from_latest(latest_rates(before.unionByName(new), AS_OF))
        got = revalue_touched(investors, lots, market, before, summary, AS_OF)
        whole = value_books(investors, lots, market, AS_OF).summary
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
        touched = {r.investor_id for r in books_touched(lots, market.latest, before).collect()}
        if symbols == [rare]:
            assert touched == {r.investor_id for r in lots.where(F.col("symbol") == rare).collect()}
        assert bool(touched) == bool(symbols)
