"""Explained changes, replayed losses and checked snapshots against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fxledger.jobs import history, valuation
from fxledger.operators.asof import as_of_join
from fxledger.operators.medians import lower_medians
from fxledger.plans.valuation import closing_times
from tests import valuation_model as M
from tests.compare import assert_same_rows
from tests.conftest import table_dirs

AS_OF = datetime(2024, 3, 29, 12, 0, 0)
DIRS = pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])


def test_as_of_join_equals_a_search(spark):
    """Made-up times, many of them equal; one symbol has most rows, and its days are split."""
    rng = random.Random(4)

    def moment() -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=6 * rng.randrange(60))

    quotes = list({(s, moment()): s for s in ["A/B"] * 40 + ["C/D"] * 9})
    quotes = [(s, t, float(i)) for i, (s, t) in enumerate(quotes)]
    rows = [(i, rng.choice(["A/B", "A/B", "A/B", "C/D", "E/F"]), moment(), "clash") for i in range(300)]
    rows += [(300, "A/B", datetime(2023, 1, 1), "early"), (301, "A/B", None, "none"), rows[0]]
    q = spark.createDataFrame(quotes, "symbol string, date timestamp_ntz, rate double")
    r = spark.createDataFrame(rows, "id long, symbol string, at timestamp_ntz, day string")
    expected = []
    for row in rows:
        found = max(((t, x) for s, t, x in quotes if row[2] and s == row[1] and t <= row[2]), default=(None, None))
        expected.append((*row, *found))
    got = as_of_join(r, q, "at", rows_per_task=3).select("*", "quote.*").drop("quote")
    assert_same_rows([tuple(x) for x in got.collect()], expected)


def test_medians_of_groups_that_are_narrowed_down(spark):
    """Made-up values: all equal, two kinds, spread over many powers of ten, and a single one."""
    rng = random.Random(6)
    groups = {"same": [1.5] * 500, "two": [2.0] * 251 + [3.0] * 250, "one": [7.0],
              "wide": [10.0 ** rng.uniform(-300, 40) for _ in range(801)], "few": [4.0, 1e40, 5.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    expected = {g: sorted(values)[(len(values) + 1) // 2 - 1] for g, values in groups.items()}
    for sorted_values in (5, 1000):
        assert dict(map(tuple, lower_medians(df, ["g"], "v", sorted_values).collect())) == expected


@DIRS
def test_explained_changes(spark, tables_dir):
    start = AS_OF - timedelta(days=1)
    (s0, priced0, _), (s1, priced1, summary) = (M.valuation(tables_dir, t) for t in (start, AS_OF))
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for pid, (lot, r1, u1) in priced1.items():
        inv = lot["investor_id"]
        if s0.get(inv, [""])[0] != "ok" or s1[inv][0] != "ok":
            continue
        (_, r0, u0), parts = priced0[pid], sums[inv]
        v00, v10, v11 = (M.value_lot(lot, r, u)[1] for r, u in ((r0, u0), (r1, u0), (r1, u1)))
        if M.naive(lot["position_date"]) > start:
            sums[inv] = [*parts[:3], parts[3] + v11]
        else:
            sums[inv] = [parts[0] + v00, parts[1] + v10 - v00, parts[2] + v11 - v10, parts[3]]
    expected = [(inv, *p, summary[inv][2]) for inv, p in sums.items()]
    got = [tuple(r) for r in valuation.explain_value_changes(spark, tables_dir).collect()]
    assert all(sum(r[1:5]) == r[5] for r in got)
    assert_same_rows(got, expected)


@DIRS
def test_value_at_risk(spark, tables_dir):
    closes = closing_times(date(2024, 1, 4), date(2024, 3, 28))
    rates = M.load(tables_dir, "spot_rates")
    quotes = [M.latest(rates, t) for t in closes]
    dollars = [M.usd_rates(q) for q in quotes]
    _, priced, summary = M.valuation(tables_dir, AS_OF)
    gains, scale = defaultdict(lambda: [0.0] * 60), defaultdict(float)
    for lot, rate, usd in priced.values():
        inv, value = lot["investor_id"], float(M.value_lot(lot, rate, usd)[1])
        scale[inv] += abs(value)
        price = [q[lot["symbol"]][1] * d[lot["quote_currency"]][0]
                 if lot["symbol"] in q and lot["quote_currency"] in d else None
                 for q, d in zip(quotes, dollars, strict=True)]
        for i in range(60):
            if price[i] and price[i + 1]:
                gains[inv][i] += value * (price[i + 1] / price[i] - 1)
    found = {r.investor_id: r for r in valuation.value_at_risk(spark, tables_dir).collect()}
    assert found.keys() == {i for i, s in summary.items() if s[0] == "ok"}
    for inv, row in found.items():
        ordered = sorted(gains[inv])
        assert row.total_value_usd == summary[inv][2]
        assert row.worst_loss_usd == pytest.approx(-ordered[0], rel=0, abs=1e-9 * scale[inv])
        assert row.loss_95_usd == pytest.approx(-ordered[2], rel=0, abs=1e-9 * scale[inv])


@DIRS
def test_drift_of_newest_snapshots(spark, tables_dir):
    newest = {}
    for h in M.load(tables_dir, "portfolio_valuation"):
        best = newest.get(h["investor_id"])
        if best is None or (h["valuation_date"], h["id"]) > (best["valuation_date"], best["id"]):
            newest[h["investor_id"]] = h
    lines = defaultdict(list)
    for line in M.load(tables_dir, "position_valuation"):
        lines[line["portfolio_valuation_id"]].append(line)
    lots = {lot["id"]: lot for lot in M.lots(tables_dir)}
    rates = M.load(tables_dir, "spot_rates")
    markets = {}
    expected = []
    for inv, h in newest.items():
        t, held = M.naive(h["valuation_date"]), lines[h["id"]]
        if t not in markets:
            best = M.latest(rates, t)
            markets[t] = best, M.usd_rates(best)
        best, usd = markets[t]
        problems = set()
        for line in held:
            lot = lots.get(line["position_id"])
            if lot is None:
                problems.add(-1)
                continue
            rate, dollar = best.get(lot["symbol"]), usd.get(lot["quote_currency"])
            problems |= {0} if rate is None else {1} if t - rate[0] > timedelta(hours=24) else set()
            if lot["quote_currency"] != "USD":
                problems |= {2} if dollar is None else {3} if t - dollar[1] > timedelta(hours=24) else set()
        status = "no_positions" if not held else ["lost_lots", *M.ORDER][min(problems) + 1] if problems else "ok"
        fresh = drift = changed = None
        if status == "ok":
            values = [M.value_lot(lots[x["position_id"]], best[lots[x["position_id"]]["symbol"]][1],
                                  usd[lots[x["position_id"]]["quote_currency"]][0])[1] for x in held]
            fresh, drift = sum(values), sum(values) - h["total_value_usd"]
            changed = sum(v != x["market_value_usd"] for v, x in zip(values, held, strict=True))
        expected.append((inv, h["valuation_date"], status, h["total_value_usd"], fresh, drift, changed))
    got = history.valuation_drift(spark, tables_dir)
    assert {e[2] for e in expected} >= {"ok"}
    assert_same_rows([(r[0], r[1].astimezone(), *r[2:]) for r in got.collect()], expected)
