"""Gaps in the stored valuation history are filled once, also after an interruption."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from fxledger.plans.snapshots import backfill_snapshots
from fxledger.plans.valuation import closing_times
from fxledger.sources.store import TableStore
from tests import valuation_model as M
from tests.conftest import table_dirs
from tests.test_store import VALUATION_TABLES, stored_rows

SINCE, UNTIL = date(2024, 3, 26), date(2024, 3, 28)


def expected_rows(tables_dir: str) -> Counter:
    """Every header of these days after a run, worked out book by book."""
    headers = M.load(tables_dir, "portfolio_valuation")
    lines = Counter(r["portfolio_valuation_id"] for r in M.load(tables_dir, "position_valuation"))
    closes = [t.replace(hour=18) for t in closing_times(SINCE, UNTIL)]
    days = {t.date() for t in closes}
    out = Counter()
    for h in headers:
        if M.naive(h["valuation_date"]).date() in days:
            out[h["investor_id"], M.naive(h["valuation_date"]), h["total_value_usd"], lines[h["id"]], False] += 1
    covered = {(h["investor_id"], M.naive(h["valuation_date"]).date()) for h in headers}
    rates, lots = M.load(tables_dir, "spot_rates"), M.lots(tables_dir)
    for t in closes:
        best = M.latest(rates, t)
        usd = M.usd_rates(best)
        books: dict = {i["id"]: [] for i in M.load(tables_dir, "investor") if (i["id"], t.date()) not in covered}
        for lot in lots:
            if lot["investor_id"] in books and M.naive(lot["position_date"]) <= t:
                rate, dollar = best.get(lot["symbol"]), usd.get(lot["quote_currency"])
                fresh = rate and dollar and t - rate[0] <= timedelta(hours=24) and (
                    dollar[1] is None or t - dollar[1] <= timedelta(hours=24))
                books[lot["investor_id"]].append(M.value_lot(lot, rate[1], dollar[0])[1] if fresh else None)
        for inv, values in books.items():
            if values and None not in values:
                out[inv, t, sum(values, Decimal(0)), len(values), True] += 1
    return out


@pytest.mark.parametrize("tables_dir", table_dirs(), ids=["sf0.001", "odd"])
def test_gaps_are_filled_once(spark, tables_dir, tmp_path, monkeypatch):
    clean = TableStore(spark, str(tmp_path / "clean"), base=tables_dir)
    first = backfill_snapshots(clean, SINCE, UNTIL).collect()
    expected = expected_rows(tables_dir)
    assert Counter((r[0], M.naive(r[1].astimezone()), *r[2:]) for r in first) == expected
    assert any(key[4] for key in expected)

    broken = TableStore(spark, str(tmp_path / "broken"), base=tables_dir)
    write = TableStore.write_load
    for last in VALUATION_TABLES[::-1]:
        def stop_after(self, df, name, load_id, last=last):
            write(self, df, name, load_id)
            if name == last:
                raise KeyboardInterrupt
        monkeypatch.setattr(TableStore, "write_load", stop_after)
        with pytest.raises(KeyboardInterrupt):
            backfill_snapshots(broken, SINCE, UNTIL)
    monkeypatch.setattr(TableStore, "write_load", write)
    again = backfill_snapshots(broken, SINCE, UNTIL).collect()
    assert stored_rows(broken) == stored_rows(clean)
    assert len(again) == len(first) and not any(r.is_new for r in again)
