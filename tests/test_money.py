"""Exact lot arithmetic against Python ``Decimal`` on random lots."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxledger.functions.money import with_lot_values

Q8 = Decimal("0.00000001")

LIMIT = Decimal(10) ** 12


def upto(exponent: int):
    """Decimals with 8 places and up to ``exponent`` digits before them."""
    return st.integers(-(10 ** (exponent + 8)) + 1, 10 ** (exponent + 8) - 1).map(lambda n: n * Q8)


amounts = st.integers(-7, 12).flatmap(upto)
rates = st.one_of(
    st.floats(min_value=1e-6, max_value=1000),
    st.floats(min_value=1e-6, max_value=1e13),
    st.sampled_from([1e8, 2e8, 999999999999.9999, 1e12, 1e40, 1.7e308]),
)
# Dollar rates as quoted directly, the identity, or the inverse of a quote.
lot = st.tuples(amounts, rates, amounts.map(abs), st.one_of(rates, st.just(1.0), st.floats(0.001, 1e6).map(lambda r: 1 / r)))


def fitting(x: Decimal, *rates: Decimal) -> Decimal | None:
    """``x`` rounded to 8 places, or nothing if it or a rate has more than 12 digits before them."""
    rounded = x.quantize(Q8, ROUND_HALF_UP)
    return rounded if max(abs(rounded), *rates) < LIMIT else None


@settings(max_examples=12, deadline=None)
@given(st.lists(lot, min_size=1, max_size=60))
def test_matches_decimal(spark, lots):
    df = spark.createDataFrame(
        [(i, a, r, e, u) for i, (a, r, e, u) in enumerate(lots)],
        "i long, amount decimal(20,8), rate double, entry decimal(20,8), usd double",
    )
    got = (
        with_lot_values(df, "amount", "rate", "entry", "usd", keep=["i"])
        .select("i", F.col("market_value_usd").alias("v"), F.col("unrealized_pnl_usd").alias("p"))
        .orderBy("i")
        .collect()
    )
    with localcontext() as ctx:
        ctx.prec = 800
        for (a, r, e, u), row in zip(lots, got):
            dr, du = Decimal(repr(r)), Decimal(repr(u))
            assert row.v == fitting(a * dr * du, dr, du)
            assert row.p == fitting(a * (dr - e) * du, dr, du)
