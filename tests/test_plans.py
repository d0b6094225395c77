"""Plan shape: market data is broadcast, no Python evaluation or cartesian product
in valuation, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import re

from fxledger.jobs import market, valuation
from tests.conftest import table_dirs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valuation_plan(spark):
    d = table_dirs()[0]
    df = valuation.value_portfolios(spark, d)
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_latest_rates_pushes_filters(spark):
    d = table_dirs()[0]
    df = market.latest_rates(spark, d)
    text = df._jdf.queryExecution().executedPlan().toString()
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(rate,0.0)" in pushed and "LessThanOrEqual(date,2024-03-29T12:00)" in pushed
    assert "ReadSchema: struct<symbol:string,date:timestamp_ntz,rate:double>" in text


def test_recent_rates_limits_before_shuffle(spark):
    text = market.recent_rates(spark, table_dirs()[0])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_lots_stored_together_join_without_a_shuffle(spark, tmp_path):
    from fxledger.jobs.common import Tables
    from fxledger.operators.valuation import fx_positions
    from fxledger.sources.lots import store_lots_together

    t = Tables(spark, table_dirs()[1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.sql("CREATE DATABASE books LOCATION '" + str(tmp_path / "books") + "'")
    # Tables this small would be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = store_lots_together(t.investor_position, t.fx_spot_position, str(tmp_path / "lots"), "books", buckets=8)
        together, apart = fx_positions(*stored), fx_positions(t.investor_position, t.fx_spot_position)
        assert "Exchange" in plan_text(apart) and "SortMergeJoin" in plan_text(together)
        assert "Exchange" not in plan_text(together)
        assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP DATABASE books CASCADE")


def test_many_valuations_get_more_tasks(spark):
    from fxledger.plans.valuation import LOTS_PER_TASK, spread

    lots = spark.range(100)
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(lots, "id", lots=100).rdd.getNumPartitions() == default
    assert spread(lots, "id", lots=LOTS_PER_TASK * 50).rdd.getNumPartitions() == 50


def test_incremental_load_is_compiled(spark, tmp_path, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times longer."""
    from fxledger.operators import quotes as Q
    from fxledger.sources import raw_files

    landed = spark.createDataFrame(
        [("EUR_USD_20240105000000000000.json", "EUR/USD", "2024-01-05 00:00:00", "1.1")],
        "file_name string, symbol string, date string, rate string")
    raw_files.merge_quote_files(landed, str(tmp_path / "landing"))
    marks = {"EUR_USD": "20240104000000000", "USD_JPY": "20240104000000000"}
    rows = raw_files.read_raw_quotes(spark, str(tmp_path / "landing"), lambda name: Q.is_unprocessed(name, marks))
    Q.typed_quotes(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
