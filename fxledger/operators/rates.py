"""Operators over the stored rate history ``(symbol, date, rate)``.

A *usable* quote has a rate above zero (null, NaN and non-positive rates are
not usable).  Symbols compare exactly: no trimming and no case folding.
Per-symbol results are bounded by the number of currency pairs, which is why
callers may broadcast them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.parsing import base_currency, is_single_pair, quote_currency
from fxledger.functions.timeutil import MICROS_PER_HOUR, hours_between, wall_time


def usable(rate: Column) -> Column:
    """True for a rate that can price something: not null, not NaN, above zero."""
    return rate.isNotNull() & ~F.isnan(rate) & (rate > F.lit(0.0))


def latest_rates(
    rates: DataFrame, as_of: datetime | str | None = None, symbols: DataFrame | None = None
) -> DataFrame:
    """The newest usable quote of every symbol at ``as_of`` (no bound when ``None``).

    A quote dated after ``as_of`` never wins, so a rerun at the same time is
    reproducible.  ``symbols`` (a frame with a ``symbol`` column) restricts the
    result to the symbols asked for.  One hash aggregate with map-side
    combining: a symbol holding a large share of the history costs no more
    than the others.
    """
    q = rates.where(usable(F.col("rate")))
    if as_of is not None:
        q = q.where(F.col("date") <= wall_time(as_of))
    if symbols is not None:
        q = q.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return q.groupBy("symbol").agg(
        F.max("date").alias("date"), F.max_by("rate", "date").alias("rate")
    )


def usd_conversion_rates(latest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per currency, the rate turning one unit into US dollars.

    ``X/USD`` gives ``rate`` and ``USD/X`` gives ``1 / rate`` in double; when
    both exist the newer quote wins, the direct one on equal dates.  Nothing
    is derived through a third currency.  ``USD`` itself always converts at
    1.0.  ``by`` names scenario columns (for example a valuation day) that
    ``latest`` carries and the result keeps.
    """
    by = list(by or [])
    pairs = latest.where(is_single_pair(F.col("symbol"))).select(
        *by,
        "symbol",
        "date",
        "rate",
        base_currency(F.col("symbol")).alias("base"),
        quote_currency(F.col("symbol")).alias("quote"),
    )
    direct = pairs.where((F.col("quote") == "USD") & (F.col("base") != "USD")).select(
        *by,
        F.col("base").alias("currency"),
        F.col("rate").alias("usd_rate"),
        "symbol",
        "date",
        F.lit(1).alias("direct"),
    )
    inverse = pairs.where((F.col("base") == "USD") & (F.col("quote") != "USD")).select(
        *by,
        F.col("quote").alias("currency"),
        (F.lit(1.0) / F.col("rate")).alias("usd_rate"),
        "symbol",
        "date",
        F.lit(0).alias("direct"),
    )
    order = F.struct("date", "direct")
    chosen = (
        direct.unionByName(inverse)
        .groupBy(*by, "currency")
        .agg(
            F.max_by("usd_rate", order).alias("usd_rate"),
            F.max_by("symbol", order).alias("source_symbol"),
            F.max("date").alias("date"),
        )
    )
    scenarios = latest.select(*by).distinct() if by else latest.sparkSession.range(1).select()
    usd = scenarios.select(
        *by,
        F.lit("USD").alias("currency"),
        F.lit(1.0).alias("usd_rate"),
        F.lit(None).cast("string").alias("source_symbol"),
        F.lit(None).cast("timestamp_ntz").alias("date"),
    )
    return chosen.unionByName(usd)


def stale_rates(latest: DataFrame, as_of: datetime | str, max_age_hours: float = 24) -> DataFrame:
    """Latest quotes strictly older than ``max_age_hours`` at ``as_of``, with their age."""
    now = wall_time(as_of)
    age_us = F.timestamp_diff("MICROSECOND", F.col("date"), now)
    return latest.where(age_us > F.lit(int(max_age_hours * MICROS_PER_HOUR))).select(
        "symbol", "date", hours_between(now, F.col("date")).alias("hours_old")
    )


def supported_pairs(rates: DataFrame) -> DataFrame:
    """Distinct stored symbols with base and quote currency (null without a '/')."""
    return (
        rates.select("symbol")
        .distinct()
        .select(
            "symbol",
            base_currency(F.col("symbol")).alias("base_currency"),
            quote_currency(F.col("symbol")).alias("quote_currency"),
        )
    )


def recent_rates(rates: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest stored quotes of each symbol, ranked from 1 (newest).

    Spark plans this as a window group limit: each partition keeps only its
    own top ``n`` per symbol before the shuffle, so a long history is never
    moved whole.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (
        rates.select("symbol", "date", "rate")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("symbol", "rank", "date", "rate")
    )


def weekdays(since: date | str, until: date | str) -> Column:
    """Array of the Monday-to-Friday dates from ``since`` to ``until``, both included."""
    days = F.sequence(F.lit(str(since)).cast("date"), F.lit(str(until)).cast("date"))
    return F.filter(days, lambda d: F.weekday(d) < 5)


def quote_calendar(symbols: DataFrame, since: date | str, until: date | str) -> DataFrame:
    """One 09:00 slot per distinct symbol for each weekday of ``[since, until]``.

    Each symbol row generates its own days, so no join is needed.
    """
    return (
        symbols.select("symbol")
        .distinct()
        .select("symbol", F.explode(weekdays(since, until)).alias("day"))
        .select(
            "symbol",
            F.make_timestamp_ntz(
                F.year("day"), F.month("day"), F.dayofmonth("day"),
                F.lit(9), F.lit(0), F.lit(0),
            ).alias("slot"),
        )
    )


def quote_gaps(rates: DataFrame, since: date | str, until: date | str) -> DataFrame:
    """Expected weekdays on which a stored symbol has no usable quote at all."""
    expected = (
        rates.select("symbol")
        .distinct()
        .select("symbol", F.explode(weekdays(since, until)).alias("day"))
    )
    covered = (
        rates.where(usable(F.col("rate")))
        .select("symbol", F.to_date("date").alias("day"))
        .distinct()
    )
    return expected.join(covered, ["symbol", "day"], "left_anti")


def daily_closing_rates(rates: DataFrame) -> DataFrame:
    """The last usable quote of each symbol on each UTC calendar day."""
    return (
        rates.where(usable(F.col("rate")))
        .groupBy("symbol", F.to_date("date").alias("day"))
        .agg(F.max("date").alias("date"), F.max_by("rate", "date").alias("rate"))
    )


def rate_history_stats(rates: DataFrame) -> DataFrame:
    """Per symbol: quote count, unusable rates, first/last date and usable rate range."""
    good = usable(F.col("rate"))
    return rates.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.count(F.when(~good | F.col("rate").isNull(), 1)).alias("bad_rates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(good, F.col("rate"))).alias("min_rate"),
        F.max(F.when(good, F.col("rate"))).alias("max_rate"),
    )


def approx_daily_median_rates(rates: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median usable rate per symbol and UTC day, with the quote count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``1/accuracy`` of the group size, 0.1% by default), so no day's quotes
    are gathered whole.
    """
    return (
        rates.where(usable(F.col("rate")))
        .groupBy("symbol", F.to_date("date").alias("day"))
        .agg(
            F.percentile_approx("rate", 0.5, accuracy).alias("median_rate"),
            F.count(F.lit(1)).alias("quotes"),
        )
    )


def compound_returns(returns: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Rate path ``base x prod(1 + r)`` per symbol, rounded to 6 places at the end.

    Exact repeated rows count once; several returns for one ``(symbol, date)``
    keep the greatest; a null return counts as 0; symbols without a base rate
    start at 1.0.  The running product multiplies in date order, starting from
    the base, like a feed stepping one day at a time.
    """
    daily = (
        returns.select("symbol", "date", "daily_return")
        .distinct()
        .groupBy("symbol", "date")
        .agg(F.max(F.coalesce("daily_return", F.lit(0.0))).alias("r"))
    )
    w = Window.partitionBy("symbol").orderBy("date")
    with_base = daily.join(base_rates.select("symbol", "base_rate"), "symbol", "left")
    first = F.row_number().over(w) == 1
    step = F.when(
        first, F.coalesce("base_rate", F.lit(1.0)) * (F.lit(1.0) + F.col("r"))
    ).otherwise(F.lit(1.0) + F.col("r"))
    path = with_base.withColumn("step", step).withColumn(
        "rate",
        F.product("step").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return path.select("symbol", "date", F.bround("rate", 6).alias("rate"))


def daily_rate_moves(rates: DataFrame) -> DataFrame:
    """Day-on-day move of each symbol's closing quote.

    Closes are :func:`daily_closing_rates`; each is compared with the
    symbol's previous close (the previous day that has one).  ``change`` is
    the difference and ``change_pct`` the move as a percentage of the
    previous close; both are null on a symbol's first day.  The window holds
    one row per symbol and day, never the raw quotes.
    """
    closes = daily_closing_rates(rates)
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("rate").over(w)
    return closes.select(
        "symbol",
        "day",
        F.col("rate").alias("close"),
        prev.alias("previous_close"),
        (F.col("rate") - prev).alias("change"),
        ((F.col("rate") - prev) / prev * F.lit(100.0)).alias("change_pct"),
    )
