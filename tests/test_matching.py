"""Lots matched first in, first out, against matching unit by unit."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from fxledger.operators.matching import match_lots
from tests.compare import assert_same_rows

LOT = ("id long, investor_id long, symbol string, position_date timestamp, position_amount decimal(20,8),"
       " entry_rate decimal(20,8)")


def by_unit(lots: list[tuple]) -> list[tuple]:
    """Matches of lots with whole amounts, one unit after the other."""
    units = defaultdict(lambda: ([], []))
    for lot in sorted(lots, key=lambda x: (x[3], x[0])):
        units[lot[1:3]][lot[4] < 0].extend([lot] * int(abs(lot[4])))
    found = defaultdict(int)
    for book, (bought, sold) in units.items():
        for k in range(max(len(bought), len(sold))):
            found[book, *(side[k] if k < len(side) else None for side in (bought, sold))] += 1
    return [(*book, b and b[0], s and s[0], Decimal(n), max(b[3], s[3]) if b and s else None,
             n * (s[5] - b[5]) if b and s else None) for (book, b, s), n in found.items()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_unit_by_unit(spark, partitions):
    """Made-up lots, many of the same time; one book has most of them and lies in several ranges."""
    rng = random.Random(3)
    lots = [(i, rng.choice([1, 1, 1, 1, 2, 3]), rng.choice(["A/B", "A/B", "A/B", "a/b"]),
             datetime(2024, 1, 1) + timedelta(days=rng.randrange(9)), Decimal(rng.randint(-9, 9)),
             Decimal(rng.randint(1, 999)) / 100) for i in range(300)]
    lots += [(900, 4, "A/B", datetime(2024, 1, 1), Decimal(5), Decimal(1)),
             (901, 4, "A/B", datetime(2023, 1, 1), Decimal(-5), Decimal(1))]
    got = match_lots(spark.createDataFrame(lots, LOT), partitions).collect()
    assert_same_rows([tuple(r) for r in got], by_unit(lots))


def test_gains_are_exact(spark):
    """The largest amounts and rates that fit, and gains that end in half a unit of the last place."""
    most, day = Decimal("999999999999.99999999"), datetime(2024, 1, 1)
    pairs = [(most, Decimal("0.00000001"), most), (Decimal("0.5"), Decimal("1.00000001"), Decimal(1)),
             (Decimal("1.5"), Decimal(1), Decimal("1.00000001"))]
    lots = [(2 * i + sold, i, "A/B", day, -amount if sold else amount, (bought_at, sold_at)[sold])
            for i, (amount, bought_at, sold_at) in enumerate(pairs) for sold in (0, 1)]
    got = {r.investor_id: r.realized_pnl for r in match_lots(spark.createDataFrame(lots, LOT)).collect()}
    assert got == {0: Decimal("999999999999999999970000"), 1: Decimal("-0.00000001"), 2: Decimal("0.00000002")}


def test_no_lots(spark):
    assert match_lots(spark.createDataFrame([], LOT)).collect() == []
