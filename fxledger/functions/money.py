"""Exact money arithmetic on Spark decimals.

A lot is valued as ``amount x rate x usd_rate`` where the amount is a
``decimal(20,8)`` and both rates are doubles.  Each double is first replaced
by its shortest decimal form (Spark's double-to-decimal cast goes through
that form), then the product is formed exactly and rounded once, half away
from zero, to 8 places.

Spark decimals hold at most 38 digits and the exact product needs up to 56
decimals, so :func:`with_lot_values` works on integers: the factors scaled to
integers are split into base-1e16 limbs, limb products (each within 38
digits) are summed with exact carries, and the rounding reads the first
discarded limb.  Everything stays in built-in decimal expressions inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,8)"
TOTAL = "decimal(30,8)"
# A double rate held as the decimal of its shortest form: 12 integer digits, as
# many as money has, and 24 decimals, enough for any rate from 1e-7.
RATE = "decimal(36,24)"
# Limb base of the exact products.
BASE = 10**16


def exact_rate(rate: Column) -> Column:
    """A double rate as the decimal of its shortest decimal form; null from 1e12 up."""
    return rate.try_cast(RATE)


def round_money(x: Column) -> Column:
    """Round half away from zero to 8 places as ``decimal(20,8)``; null if it does not fit."""
    return F.round(x, 8).try_cast(MONEY)


def with_lot_values(
    df: DataFrame,
    amount: str,
    rate: str,
    entry_rate: str,
    usd_rate: str,
    keep: list[str],
) -> DataFrame:
    """``df`` reduced to ``keep`` plus ``current_rate``, ``market_value_usd`` and
    ``unrealized_pnl_usd``, each exact and rounded once, half away from zero.

    Each factor is an integer at a fixed scale (amount x 1e8, rates x 1e24)
    split into base-1e16 limbs; the limb products fit in 38 digits, carries
    are propagated with exact decimal remainders, and the rounding looks at
    the first discarded limb.  ``amount x rate x usd_rate`` is therefore
    exact for every ``decimal(20,8)`` amount and every rate of at most 24
    decimals below 1e12 (any double of at least 1e-7).  A rate or result that
    is too large for its type is null.  The work is spread over small
    projections; each intermediate is used twice, so Spark keeps the
    projections apart and evaluates every intermediate once.
    """
    one_e8 = F.lit(10**8).cast("decimal(9,0)")
    base = F.lit(BASE).cast("decimal(17,0)")
    half = F.lit(BASE // 2).cast("decimal(17,0)")
    out = ["current_rate", "market_value_usd", "unrealized_pnl_usd"]

    # For x >= 0. The operators / and % strip zeros digit by digit, which takes far longer.
    def whole(x: Column) -> Column:
        return F.floor(x, F.lit(-16))

    def rest(x: Column) -> Column:
        return x - whole(x)

    def div(x: Column) -> Column:
        return (whole(x) * F.lit(1 / Decimal(BASE))).cast("decimal(38,0)")

    def limbs(x: Column, name: str) -> list[Column]:
        # x >= 0 with at most 24 decimals and below 1e12: x * 1e24 = hi * 1e16 + lo.
        y = (x * one_e8).cast("decimal(36,16)")
        hi = F.floor(y).cast("decimal(20,0)")
        lo = ((y - hi) * base).cast("decimal(17,0)")
        return [hi.alias(f"{name}1"), lo.alias(f"{name}0")]

    rate_dec = exact_rate(F.col(rate))
    move = (rate_dec - F.col(entry_rate).cast(RATE)).try_cast(RATE)
    amt = F.col(amount).cast(MONEY)
    a_abs = F.abs(amt)
    a1 = F.floor(a_abs / one_e8).cast("decimal(5,0)")
    s0 = df.select(
        *keep,
        round_money(rate_dec).alias("current_rate"),
        (amt < 0).alias("_neg_a"),
        (move < 0).alias("_neg_m"),
        a1.alias("_a1"),
        ((a_abs - a1 * one_e8) * one_e8).cast("decimal(17,0)").alias("_a0"),
        *limbs(rate_dec, "_r"),
        *limbs(F.abs(move), "_m"),
        *limbs(exact_rate(F.col(usd_rate)), "_u"),
    )
    # p = a * r for the rate (v_) and the rate move (p_), as three limbs.
    firsts = []
    for k, r in (("v", "_r"), ("p", "_m")):
        firsts += [
            (F.col("_a0") * F.col(f"{r}0")).alias(f"_{k}t0"),
            (F.col("_a1") * F.col(f"{r}0") + F.col("_a0") * F.col(f"{r}1")).alias(f"_{k}t1"),
            (F.col("_a1") * F.col(f"{r}1")).alias(f"_{k}t2"),
        ]
    s1 = s0.select(*keep, "current_rate", "_neg_a", "_neg_m", "_u1", "_u0", *firsts)
    s2 = s1.select(
        *keep, "current_rate", "_neg_a", "_neg_m", "_u1", "_u0",
        *[c for k in ("v", "p") for c in (
            rest(F.col(f"_{k}t0")).alias(f"_{k}p0"),
            (F.col(f"_{k}t1") + div(F.col(f"_{k}t0"))).alias(f"_{k}s1"),
            F.col(f"_{k}t2").alias(f"_{k}t2"),
        )],
    )
    s3 = s2.select(
        *keep, "current_rate", "_neg_a", "_neg_m", "_u1", "_u0",
        *[c for k in ("v", "p") for c in (
            F.col(f"_{k}p0").cast("decimal(17,0)").alias(f"_{k}p0"),
            rest(F.col(f"_{k}s1")).cast("decimal(17,0)").alias(f"_{k}p1"),
            (F.col(f"_{k}t2") + div(F.col(f"_{k}s1"))).cast("decimal(25,0)").alias(f"_{k}p2"),
        )],
    )
    # v = p * u: only the top and the first discarded limb matter for rounding.
    # Upper limbs that overflow belong to results far too large: they turn null.
    s4 = s3.select(
        *keep, "current_rate", "_neg_a", "_neg_m",
        *[c for k in ("v", "p") for c in (
            (F.col(f"_{k}p0") * F.col("_u0")).alias(f"_{k}w0"),
            (F.col(f"_{k}p1") * F.col("_u0") + F.col(f"_{k}p0") * F.col("_u1")).alias(f"_{k}w1"),
            F.try_add(
                F.try_multiply(F.col(f"_{k}p2"), F.col("_u0")), F.col(f"_{k}p1") * F.col("_u1")
            ).alias(f"_{k}w2"),
            F.try_multiply(F.col(f"_{k}p2"), F.col("_u1")).alias(f"_{k}w3"),
        )],
    )
    s5 = s4.select(
        *keep, "current_rate", "_neg_a", "_neg_m",
        *[c for k in ("v", "p") for c in (
            (F.col(f"_{k}w1") + div(F.col(f"_{k}w0"))).cast("decimal(38,0)").alias(f"_{k}x1"),
            f"_{k}w2",
            f"_{k}w3",
        )],
    )
    s6 = s5.select(
        *keep, "current_rate", "_neg_a", "_neg_m",
        *[c for k in ("v", "p") for c in (
            F.try_add(F.col(f"_{k}w2"), div(F.col(f"_{k}x1"))).alias(f"_{k}x2"),
            f"_{k}w3",
        )],
    )

    def rounded(k: str, negative: Column) -> Column:
        x2 = F.col(f"_{k}x2")
        up = F.when(rest(x2) >= half, F.lit(1)).otherwise(F.lit(0))
        # q counts units of 1e-8; from 1e20 units up the result does not fit.
        q = F.try_add(F.col(f"_{k}w3"), div(x2) + up).try_cast("decimal(20,0)")
        signed = F.when(negative, -q).otherwise(q)
        return (signed * F.lit(Decimal("0.00000001"))).cast(MONEY)

    return s6.select(
        *keep,
        "current_rate",
        rounded("v", F.col("_neg_a")).alias("market_value_usd"),
        rounded("p", F.col("_neg_a") != F.col("_neg_m")).alias("unrealized_pnl_usd"),
    ).select(*keep, *out)
