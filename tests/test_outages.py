"""Outages of books against a valuation of every moment at which one can begin or end."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from fxledger.jobs import valuation
from tests import valuation_model as M
from tests.compare import assert_same_rows
from tests.conftest import table_dirs

SINCE, UNTIL = datetime(2024, 3, 1), datetime(2024, 3, 29, 12)
TICK = timedelta(microseconds=1)


def expected_outages(tables_dir: str) -> list[tuple]:
    rates = sorted((r for r in M.load(tables_dir, "spot_rates") if r["rate"] and r["rate"] > 0), key=lambda r: r["date"])
    needs = defaultdict(set)
    for lot in M.lots(tables_dir):
        needs[lot["investor_id"]] |= {(lot["symbol"], lot["quote_currency"])}
    changes = {SINCE} | {t for r in rates for t in (r["date"], r["date"] + timedelta(days=1) + TICK) if SINCE < t <= UNTIL}
    newest, k, open_runs, found, before = {}, 0, {}, [], None
    known = {r["id"] for r in M.load(tables_dir, "investor")} & needs.keys()
    for now in sorted(changes):
        while k < len(rates) and rates[k]["date"] <= now:
            newest[rates[k]["symbol"]] = (rates[k]["date"], rates[k]["rate"])
            k += 1
        usd = M.usd_rates(newest)
        bad = {}
        for need in set().union(*needs.values()):
            for kind, key, quote in ((0, need[0], newest.get(need[0], (None,))[0]), (2, need[1], usd.get(need[1], (0, None))[1])):
                if not (kind and key == "USD") and (quote is None or now - quote > timedelta(days=1)):
                    bad[kind > 0, key] = M.ORDER[kind + (quote is not None)]
        if bad == before:
            continue
        before = bad
        for who in known:
            issues = defaultdict(set)
            for need in needs[who]:
                for kind, key in enumerate(need):
                    if (kind > 0, key) in bad:
                        issues[bad[kind > 0, key]].add(key)
            if issues and who not in open_runs:
                first = min(issues, key=M.ORDER.index)
                open_runs[who] = (now, first, sorted(issues[first]))
            elif not issues and who in open_runs:
                begin, *cause = open_runs.pop(who)
                found.append((who, begin, now - TICK, *cause))
    return found + [(who, begin, UNTIL, *cause) for who, (begin, *cause) in open_runs.items()]


@pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])
def test_outages(spark, tables_dir):
    got = valuation.valuation_outages(spark, tables_dir).collect()
    expected = expected_outages(tables_dir)
    assert len(expected) > 10
    utc = [(r[0], *(t.astimezone(timezone.utc).replace(tzinfo=None) for t in r[1:3]), *r[3:]) for r in got]
    assert_same_rows(utc, expected)
