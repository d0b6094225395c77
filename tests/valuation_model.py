"""A plain-Python model of portfolio valuation, written straight from the rules.

It loops over rows with Python ``Decimal`` at 60 digits, so it is slow but
obviously right; the Spark plans are checked against it on small tables.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq

CENT8 = Decimal("0.00000001")
ORDER = ["missing_rate", "stale_rate", "missing_conversion", "stale_conversion"]


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        from datetime import timezone

        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def lots(tables_dir: str) -> list[dict]:
    fx = {r["position_id"]: r for r in load(tables_dir, "fx_spot_position")}
    out = []
    for p in load(tables_dir, "investor_position"):
        if p["asset_type"] == "FX_SPOT" and p["id"] in fx:
            f = fx[p["id"]]
            out.append({**p, **{k: f[k] for k in ("base_currency", "quote_currency", "position_amount", "entry_rate")}})
    return out


def latest(rates: list[dict], as_of: datetime) -> dict[str, tuple]:
    best: dict[str, tuple] = {}
    for r in rates:
        rate, d = r["rate"], r["date"]
        if rate is None or math.isnan(rate) or not rate > 0 or d > as_of:
            continue
        if r["symbol"] not in best or d > best[r["symbol"]][0]:
            best[r["symbol"]] = (d, rate)
    return best


def usd_rates(best: dict[str, tuple]) -> dict[str, tuple]:
    cand: dict[str, tuple] = {}
    for sym, (d, rate) in best.items():
        parts = sym.split("/")
        if len(parts) != 2:
            continue
        base, quote = parts
        if quote == "USD" and base != "USD":
            key = (d, 1)
            value = (base, rate)
        elif base == "USD" and quote != "USD":
            key = (d, 0)
            value = (quote, 1.0 / rate)
        else:
            continue
        cur = value[0]
        if cur not in cand or key > cand[cur][0]:
            cand[cur] = (key, value[1], d)
    out = {c: (v[1], v[2]) for c, v in cand.items()}
    out["USD"] = (1.0, None)
    return out


def money(x: Decimal) -> Decimal:
    return x.quantize(CENT8, rounding=ROUND_HALF_UP)


def value_lot(lot: dict, rate: float, usd: float) -> tuple[Decimal, Decimal, Decimal]:
    with localcontext() as ctx:
        ctx.prec = 60
        r, u = Decimal(repr(rate)), Decimal(repr(usd))
        amount, entry = Decimal(lot["position_amount"]), Decimal(lot["entry_rate"])
        return money(r), money(amount * r * u), money(amount * (r - entry) * u)


def valuation(tables_dir: str, as_of: datetime, max_age_hours: float = 24):
    """``(status, priced, summary)``: per-investor status and offenders, valued lots, totals."""
    rates = load(tables_dir, "spot_rates")
    best = latest(rates, as_of)
    usd = usd_rates(best)
    limit = timedelta(hours=max_age_hours)
    all_lots = lots(tables_dir)
    by_inv = defaultdict(list)
    for lot in all_lots:
        by_inv[lot["investor_id"]].append(lot)
    priced = {}
    for lot in all_lots:
        if lot["symbol"] in best and lot["quote_currency"] in usd:
            priced[lot["id"]] = (lot, best[lot["symbol"]][1], usd[lot["quote_currency"]][0])
    status, summary = {}, {}
    for inv in {r["id"] for r in load(tables_dir, "investor")}:
        held = by_inv.get(inv, [])
        if not held:
            status[inv] = ("no_positions", [])
        else:
            problems = {k: set() for k in ORDER}
            for lot in held:
                s, q = lot["symbol"], lot["quote_currency"]
                if s not in best:
                    problems["missing_rate"].add(s)
                elif as_of - best[s][0] > limit:
                    problems["stale_rate"].add(s)
                if q != "USD":
                    if q not in usd:
                        problems["missing_conversion"].add(q)
                    elif as_of - usd[q][1] > limit:
                        problems["stale_conversion"].add(q)
            first = next((k for k in ORDER if problems[k]), None)
            status[inv] = (first or "ok", sorted(problems[first]) if first else [])
        total_v = total_p = None
        if status[inv][0] == "ok":
            total_v, total_p = Decimal(0), Decimal(0)
            for lot in held:
                _, v, p = value_lot(lot, *priced[lot["id"]][1:])
                total_v += v
                total_p += p
        summary[inv] = (status[inv][0], len(held), total_v, total_p)
    return status, priced, summary
