"""Valuation plans against a plain-Python model of the same rules."""

from __future__ import annotations

from datetime import datetime

import pytest

from fxledger.jobs import valuation as jobs
from tests import valuation_model as M
from tests.compare import assert_same_rows
from tests.conftest import table_dirs

AS_OF = datetime(2024, 3, 29, 12, 0, 0)
DIRS = pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])


@DIRS
def test_value_portfolios(spark, tables_dir):
    _, _, summary = M.valuation(tables_dir, AS_OF)
    got = [tuple(r) for r in jobs.value_portfolios(spark, tables_dir).collect()]
    expected = [(inv, s, n, v, p) for inv, (s, n, v, p) in summary.items()]
    assert_same_rows(got, expected, "value_portfolios")


@DIRS
def test_valuation_status(spark, tables_dir):
    status, _, _ = M.valuation(tables_dir, AS_OF)
    got = [tuple(r) for r in jobs.valuation_status(spark, tables_dir).collect()]
    expected = [(inv, s, o) for inv, (s, o) in status.items()]
    assert_same_rows(got, expected, "valuation_status")


@DIRS
def test_value_positions(spark, tables_dir):
    _, priced, _ = M.valuation(tables_dir, AS_OF)
    expected = []
    for pid, (lot, rate, usd) in priced.items():
        cur, v, p = M.value_lot(lot, rate, usd)
        expected.append((pid, lot["investor_id"], cur, v, p))
    got = [tuple(r) for r in jobs.value_positions(spark, tables_dir).collect()]
    assert_same_rows(got, expected, "value_positions")


@DIRS
def test_price_positions(spark, tables_dir):
    _, priced, _ = M.valuation(tables_dir, AS_OF)
    expected = [
        (pid, lot["investor_id"], lot["symbol"], lot["quote_currency"], lot["position_amount"], lot["entry_rate"], rate, usd)
        for pid, (lot, rate, usd) in priced.items()
    ]
    got = [tuple(r) for r in jobs.price_positions(spark, tables_dir).collect()]
    assert_same_rows(got, expected, "price_positions")


@DIRS
def test_portfolio_totals_and_report(spark, tables_dir):
    status, priced, summary = M.valuation(tables_dir, AS_OF)
    expected_totals, expected_lines = [], []
    for inv, (s, n, v, p) in summary.items():
        if s != "ok":
            continue
        pct = float(p) / float(v) * 100 if v != 0 else None
        expected_totals.append((inv, n, v, p, pct))
    ok = {inv for inv, (s, *_rest) in summary.items() if s == "ok"}
    for pid, (lot, rate, usd) in priced.items():
        if lot["investor_id"] not in ok:
            continue
        cur, v, p = M.value_lot(lot, rate, usd)
        pct = float(p) / float(v) * 100 if v != 0 else None
        expected_lines.append((pid, lot["investor_id"], lot["symbol"], lot["position_amount"], lot["entry_rate"], cur, v, p, pct))
    totals = [tuple(r) for r in jobs.portfolio_totals(spark, tables_dir).collect()]
    assert_same_rows(totals, expected_totals, "portfolio_totals")
    lines = [tuple(r) for r in jobs.pnl_report(spark, tables_dir).collect()]
    assert_same_rows(lines, expected_lines, "pnl_report")


@DIRS
def test_top_investors_and_blockers(spark, tables_dir):
    status, _, summary = M.valuation(tables_dir, AS_OF)
    names = {r["id"]: r["full_name"] for r in M.load(tables_dir, "investor")}
    ok = sorted(((-v, inv) for inv, (s, n, v, p) in summary.items() if s == "ok"))
    expected = [
        (i + 1, inv, names[inv], summary[inv][2], summary[inv][3]) for i, (_, inv) in enumerate(ok[:10])
    ]
    got = [tuple(r) for r in jobs.top_investors_by_value(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)
    counts: dict = {}
    for inv, (s, offenders) in status.items():
        if s in ("ok", "no_positions"):
            continue
        for o in set(offenders):
            counts[(s, o)] = counts.get((s, o), 0) + 1
    got_b = [tuple(r) for r in jobs.blocking_market_data(spark, tables_dir).collect()]
    assert_same_rows(got_b, [(s, o, n) for (s, o), n in counts.items()], "blocking_market_data")


@DIRS
def test_end_of_day_valuations(spark, tables_dir):
    from fxledger.plans.valuation import closing_times

    expected = []
    for t in closing_times("2024-03-18", "2024-03-29"):
        _, _, summary = M.valuation(tables_dir, t)
        expected += [(inv, t.date(), s, v, p) for inv, (s, n, v, p) in summary.items()]
    got = [tuple(r) for r in jobs.end_of_day_valuations(spark, tables_dir).collect()]
    assert_same_rows(got, expected, "end_of_day_valuations")


@DIRS
def test_symbol_exposure(spark, tables_dir):
    _, priced, _ = M.valuation(tables_dir, AS_OF)
    found: dict = {}
    for lot in M.lots(tables_dir):
        holders, amounts, values = found.setdefault(lot["symbol"], (set(), [], []))
        holders.add(lot["investor_id"])
        amounts.append(lot["position_amount"])
        if lot["id"] in priced:
            values.append(M.value_lot(*priced[lot["id"]])[1])
    expected = [
        (s, len(h), len(a), sum(a), sum(map(abs, a)), sum(v) if v else None) for s, (h, a, v) in found.items()
    ]
    got = [tuple(r) for r in jobs.symbol_exposure(spark, tables_dir).collect()]
    assert_same_rows(got, expected, "symbol_exposure")


@DIRS
def test_quote_freshness(spark, tables_dir):
    status, _, _ = M.valuation(tables_dir, AS_OF)
    rates = M.load(tables_dir, "spot_rates")
    best = M.latest(rates, AS_OF)
    holders: dict = {r["symbol"]: set() for r in rates}
    for lot in M.lots(tables_dir):
        blocked = status.get(lot["investor_id"], ("ok",))[0] != "ok"
        holders.setdefault(lot["symbol"], set()).update([lot["investor_id"]] * blocked)
    expected = []
    for symbol, books in holders.items():
        date = best[symbol][0] if symbol in best else None
        hours = (AS_OF - date).total_seconds() / 3600 if date else None
        expected.append((symbol, date, hours, bool(books), len(books)))
    got = [tuple(r) for r in jobs.quote_freshness(spark, tables_dir).collect()]
    assert_same_rows(got, expected, "quote_freshness")


@DIRS
def test_currency_exposure(spark, tables_dir):
    _, priced, _ = M.valuation(tables_dir, AS_OF)
    legs: dict = {}
    for lot, rate, usd in priced.values():
        _, v, _ = M.value_lot(lot, rate, usd)
        for cur, x in ((lot["base_currency"], v), (lot["quote_currency"], -v)):
            n, net, gross = legs.get(cur, (0, 0, 0))
            legs[cur] = (n + 1, net + x, gross + abs(x))
    got = [tuple(r) for r in jobs.currency_exposure(spark, tables_dir).collect()]
    assert_same_rows(got, [(c, n, net, gross) for c, (n, net, gross) in legs.items()], "currency_exposure")


def test_results_do_not_depend_on_session_time_zone(spark):
    from fxledger.jobs import market

    d = table_dirs()[0]

    def snapshot():
        return (
            sorted(tuple(r) for r in jobs.value_portfolios(spark, d).collect()),
            sorted(tuple(r) for r in jobs.end_of_day_valuations(spark, d).collect()),
            sorted(tuple(r) for r in market.stale_rates(spark, d).collect()),
        )

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@DIRS
def test_pnl_by_symbol_adds_up(spark, tables_dir):
    _, priced, summary = M.valuation(tables_dir, AS_OF)
    ok = {inv for inv, (s, *_rest) in summary.items() if s == "ok"}
    parts: dict = {}
    for lot, rate, usd in priced.values():
        if lot["investor_id"] not in ok:
            continue
        _, v, p = M.value_lot(lot, rate, usd)
        key = (lot["investor_id"], lot["symbol"])
        n, tv, tp = parts.get(key, (0, 0, 0))
        parts[key] = (n + 1, tv + v, tp + p)
    got = [tuple(r) for r in jobs.pnl_by_symbol(spark, tables_dir).collect()]
    assert_same_rows(got, [(*k, *v) for k, v in parts.items()], "pnl_by_symbol")


def test_results_do_not_depend_on_partitioning(spark):
    d = table_dirs()[1]
    old = spark.conf.get("spark.sql.shuffle.partitions")

    def snapshot():
        return (
            sorted(tuple(r) for r in jobs.value_portfolios(spark, d).collect()),
            sorted(tuple(r) for r in jobs.pnl_report(spark, d).collect()),
        )

    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(snapshot())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


@DIRS
def test_approx_reports_within_bounds(spark, tables_dir):
    from fxledger.jobs import books

    _, priced, _ = M.valuation(tables_dir, AS_OF)
    pnls = sorted(M.value_lot(lot, rate, usd)[2] for lot, rate, usd in priced.values())
    n = len(pnls)
    for row in jobs.approx_pnl_quantiles(spark, tables_dir).collect():
        assert row.lots == n
        ranks = [i + 1 for i, v in enumerate(pnls) if float(v) == row.pnl_usd]
        assert ranks and min(abs(k - row.p * n) for k in ranks) <= 0.001 * n + 1
    holders: dict = {}
    for lot in M.lots(tables_dir):
        holders.setdefault(lot["symbol"], [set(), 0])
        holders[lot["symbol"]][0].add(lot["investor_id"])
        holders[lot["symbol"]][1] += 1
    for row in books.approx_distinct_holders(spark, tables_dir).collect():
        exact, lots = holders[row.symbol]
        assert row.lot_count == lots
        assert abs(row.holders_estimate - len(exact)) <= 0.05 * len(exact)


def test_chosen_investors_get_the_values_they_have_among_all(spark):
    everyone = {r.investor_id: tuple(r) for r in jobs.value_portfolios(spark, table_dirs()[0]).collect()}
    chosen = sorted(everyone)[:3]
    some = jobs.value_portfolios(spark, table_dirs()[0], investor_ids=chosen)
    assert {r.investor_id: tuple(r) for r in some.collect()} == {i: everyone[i] for i in chosen}
