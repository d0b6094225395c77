"""Pricing, valuation and the all-or-nothing valuation gate.

Lots are the flat FX positions of :func:`fx_positions`.  Market data are the
per-symbol latest quotes and per-currency dollar rates of
:mod:`fxledger.operators.rates`; both are bounded by the number of currency
pairs, never by the number of lots, so they are the sides to broadcast.

Every function accepts ``by``: scenario columns (for example a valuation
day) carried by the lots and the market data alike.  With ``by`` empty a
function values one moment; with ``by=["day"]`` it values many moments in
the same plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions import money
from fxledger.functions.timeutil import MICROS_PER_HOUR, wall_time
from fxledger.operators.skew import salted_join

# Valuation statuses, in the order the checks run; the first failing check wins.
OUT_OF_RANGE = "out_of_range"
STATUS_ORDER = ["missing_rate", "stale_rate", "missing_conversion", "stale_conversion", OUT_OF_RANGE]
NO_POSITIONS = "no_positions"
UNKNOWN_INVESTOR = "unknown_investor"
OK = "ok"


def as_of_column(as_of: datetime | str | Column) -> Column:
    return as_of if isinstance(as_of, Column) else wall_time(as_of)


def fx_positions(
    position: DataFrame, fx_position: DataFrame, investors: DataFrame | None = None
) -> DataFrame:
    """Flat FX spot lots: ``FX_SPOT`` positions joined to their FX rows by id.

    Positions without an FX row (and FX rows without a position) drop out.
    ``investors`` (a frame with ``investor_id``) restricts the lots to chosen
    investors with a semi join.
    """
    p = position.where(F.col("asset_type") == "FX_SPOT").select(
        "id", "investor_id", "symbol", "position_date"
    )
    if investors is not None:
        p = salted_join(p, investors.select("investor_id").distinct(), ["investor_id"], "left_semi", spread_by="id")
    fx = fx_position.select(
        F.col("position_id").alias("id"),
        "base_currency",
        "quote_currency",
        "position_amount",
        "entry_rate",
    )
    return p.join(fx, "id").select(
        "id",
        "investor_id",
        "symbol",
        "position_date",
        "base_currency",
        "quote_currency",
        "position_amount",
        "entry_rate",
    )


def required_market_data(lots: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct ``(investor_id, symbol, quote_currency)`` a book needs to be valued."""
    by = list(by or [])
    return lots.select(*by, "investor_id", "symbol", "quote_currency").distinct()


def missing_rates(lots: DataFrame, latest: DataFrame) -> DataFrame:
    """Per investor, held symbols with no usable quote (exact symbol only)."""
    unmatched = lots.select("investor_id", "symbol").join(latest.select("symbol"), "symbol", "left_anti")
    return unmatched.select("investor_id", "symbol").distinct()


def missing_conversions(lots: DataFrame, usd: DataFrame) -> DataFrame:
    """Per investor, non-dollar quote currencies with no dollar quote either way."""
    held = lots.where(F.col("quote_currency") != "USD").select(
        "investor_id", F.col("quote_currency").alias("currency")
    )
    unmatched = held.join(usd.select("currency"), "currency", "left_anti")
    return unmatched.select("investor_id", "currency").distinct()


def price_positions(
    lots: DataFrame, latest: DataFrame, usd: DataFrame, by: list[str] | None = None
) -> DataFrame:
    """Attach ``current_rate`` by exact symbol and ``usd_rate`` by quote currency.

    Lots that find either side missing drop out; freshness is not checked
    here.  ``latest`` and ``usd`` should be small (one row per symbol or
    currency and scenario); callers broadcast them after checking their size.
    """
    by = list(by or [])
    rate = latest.select(*by, "symbol", F.col("rate").alias("current_rate"))
    conv = usd.select(*by, F.col("currency").alias("quote_currency"), "usd_rate")
    return (
        lots.join(rate, [*by, "symbol"])
        .join(conv, [*by, "quote_currency"])
        .select(
            *by,
            "id",
            "investor_id",
            "symbol",
            "quote_currency",
            "position_amount",
            "entry_rate",
            "current_rate",
            "usd_rate",
        )
    )


def value_positions(priced: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Market value and unrealized P&L in dollars, exact, rounded once to 8 places.

    Amounts of 1e12 or more do not fit and are null.
    """
    by = list(by or [])
    return money.with_lot_values(
        priced, "position_amount", "current_rate", "entry_rate", "usd_rate", keep=[*by, "id", "investor_id"]
    )


def assess_lots(
    lots: DataFrame,
    latest: DataFrame,
    usd: DataFrame,
    as_of: datetime | str | Column,
    max_age_hours: float = 24,
    by: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every lot with its market data, the issues that stop its valuation, and its value.

    One pass over the lots: left joins to the (broadcast) latest quotes by
    exact symbol and dollar rates by quote currency.  ``rate_issue`` is 1
    (missing quote), 2 (stale quote) or 5 (a rate, value or P&L of 1e12 or
    more, which money columns cannot hold and leave null);
    ``conversion_issue`` is 3 (no dollar quote) or 4 (stale dollar quote); both
    are null when fine.  Value, P&L and
    the rounded ``current_rate`` are filled for every lot with both rates
    (``priced``), whatever the investor's status.  ``keep`` names further columns
    of the lots to pass on.
    """
    by = list(by or [])
    now = as_of_column(as_of)
    limit = F.lit(int(max_age_hours * MICROS_PER_HOUR))

    def too_old(d: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", d, now) > limit

    rate = latest.select(*by, "symbol", F.col("date").alias("rate_date"), F.col("rate").alias("rate"))
    conv = usd.select(
        *by, F.col("currency").alias("quote_currency"), "usd_rate", F.col("date").alias("usd_date")
    )
    joined = lots.join(rate, [*by, "symbol"], "left").join(conv, [*by, "quote_currency"], "left")
    priced = F.col("rate").isNotNull() & F.col("usd_rate").isNotNull()
    flagged = joined.select(
        *by,
        "id",
        "investor_id",
        "symbol",
        "base_currency",
        "quote_currency",
        "position_amount",
        "entry_rate",
        F.when(F.col("rate_date").isNull(), F.lit(1))
        .when(too_old(F.col("rate_date")), F.lit(2))
        .alias("rate_issue"),
        F.when(F.col("quote_currency") == "USD", F.lit(None).cast("int"))
        .when(F.col("usd_rate").isNull(), F.lit(3))
        .when(too_old(F.col("usd_date")), F.lit(4))
        .alias("conversion_issue"),
        priced.alias("priced"),
        *(keep or []),
        F.col("rate").alias("rate_double"),
        "usd_rate",
    )
    # Null rates give null values; the money columns are built in their own
    # projections (see money.with_lot_values), never inside a CASE branch.
    valued = money.with_lot_values(
        flagged, "position_amount", "rate_double", "entry_rate", "usd_rate", keep=flagged.columns
    )
    known = F.col("priced") & F.col("position_amount").isNotNull() & F.col("entry_rate").isNotNull()
    held = (
        F.col("current_rate").isNotNull()
        & F.col("market_value_usd").isNotNull()
        & F.col("unrealized_pnl_usd").isNotNull()
    )
    return valued.withColumn("rate_issue", F.coalesce("rate_issue", F.when(known & ~held, F.lit(5))))


def book_status(investors: DataFrame, assessed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per investor: status, offenders, lot count and totals (null unless ``ok``).

    One aggregation per investor over the assessed lots, with map-side
    combining, so an investor holding a large share of all lots costs no more
    than a few partial rows per task.  The first failing check names the
    status; offenders are that check's symbols or currencies, sorted by code
    point.  Lots of investors missing from ``investors`` are ignored.
    """
    by = list(by or [])
    rate_issue = F.when(
        F.col("rate_issue").isNotNull(), F.struct(F.col("rate_issue").alias("p"), F.col("symbol").alias("o"))
    )
    conv_issue = F.when(
        F.col("conversion_issue").isNotNull(),
        F.struct(F.col("conversion_issue").alias("p"), F.col("quote_currency").alias("o")),
    )
    per_investor = assessed.groupBy(*by, "investor_id").agg(
        F.count(F.lit(1)).alias("position_count"),
        F.min(F.least("rate_issue", "conversion_issue")).alias("priority"),
        F.array_union(F.collect_set(rate_issue), F.collect_set(conv_issue)).alias("issues"),
        F.sum("market_value_usd").cast(money.TOTAL).alias("total_value_usd"),
        F.sum("unrealized_pnl_usd").cast(money.TOTAL).alias("total_pnl_usd"),
    )
    names = F.array(*[F.lit(s) for s in STATUS_ORDER])
    has_lots = F.col("position_count").isNotNull()
    failing = F.col("priority").isNotNull()
    offenders = F.array_sort(
        F.array_distinct(
            F.transform(F.filter("issues", lambda x: x["p"] == F.col("priority")), lambda x: x["o"])
        )
    )
    ok = has_lots & ~failing
    return (
        investors.select(*by, "investor_id")
        .join(per_investor, [*by, "investor_id"], "left")
        .select(
            *by,
            "investor_id",
            F.when(~has_lots, F.lit(NO_POSITIONS))
            .when(failing, F.element_at(names, F.col("priority")))
            .otherwise(F.lit(OK))
            .alias("status"),
            F.when(has_lots & failing, offenders).otherwise(F.array().cast("array<string>")).alias("offenders"),
            F.coalesce("position_count", F.lit(0)).alias("position_count"),
            F.when(ok, F.col("total_value_usd")).alias("total_value_usd"),
            F.when(ok, F.col("total_pnl_usd")).alias("total_pnl_usd"),
        )
    )


def valuation_status(
    investors: DataFrame,
    lots: DataFrame,
    latest: DataFrame,
    usd: DataFrame,
    as_of: datetime | str | Column,
    max_age_hours: float = 24,
    by: list[str] | None = None,
) -> DataFrame:
    """Per investor: status, offending symbols or currencies, lot count and totals.

    ``investors`` has ``investor_id`` (and the ``by`` columns).  See
    :func:`assess_lots` and :func:`book_status`.
    """
    return book_status(investors, assess_lots(lots, latest, usd, as_of, max_age_hours, by), by)


def portfolio_totals(valued: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per investor: lot count, exact sums of the rounded lot values, and P&L %."""
    by = list(by or [])
    return (
        valued.groupBy(*by, "investor_id")
        .agg(
            F.count(F.lit(1)).alias("lot_count"),
            F.sum("market_value_usd").cast(money.TOTAL).alias("total_value_usd"),
            F.sum("unrealized_pnl_usd").cast(money.TOTAL).alias("total_pnl_usd"),
        )
        .withColumn("pnl_pct", percent(F.col("total_pnl_usd"), F.col("total_value_usd")))
    )


def percent(part: Column, whole: Column) -> Column:
    """``part / whole x 100`` as a double, null when ``whole`` is zero."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def pnl_report(valued: DataFrame) -> DataFrame:
    """One line per valued lot, with P&L as a share of market value (not of cost).

    ``valued`` holds the lot's own columns and its values (see
    :func:`assess_lots`).
    """
    return valued.select(
        "id",
        "investor_id",
        "symbol",
        "position_amount",
        "entry_rate",
        "current_rate",
        "market_value_usd",
        "unrealized_pnl_usd",
        percent(F.col("unrealized_pnl_usd"), F.col("market_value_usd")).alias("pnl_pct"),
    )


def top_investors_by_value(totals: DataFrame, investors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest books by dollar value (ties by investor id), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per partition, so the ranking never sorts the whole table.
    """
    top = totals.orderBy(F.col("total_value_usd").desc(), F.col("investor_id").asc()).limit(k)
    names = investors.select(F.col("id").alias("investor_id"), "full_name")
    w = Window.orderBy(F.col("total_value_usd").desc(), F.col("investor_id").asc())
    return (
        top.withColumn("rank", F.row_number().over(w))
        .join(names, "investor_id", "left")
        .select("rank", "investor_id", "full_name", "total_value_usd", "total_pnl_usd")
    )


def blocking_market_data(status: DataFrame) -> DataFrame:
    """How many investors each missing or stale symbol or currency blocks, per status."""
    return (
        status.where(~F.col("status").isin(OK, NO_POSITIONS))
        .select("status", F.explode("offenders").alias("offender"))
        .groupBy("status", "offender")
        .agg(F.count(F.lit(1)).alias("investors"))
    )


def symbol_exposure(assessed: DataFrame) -> DataFrame:
    """Book-wide exposure per held symbol, with the dollar value of its priced lots.

    ``assessed`` holds every lot, priced or not (see :func:`assess_lots`).
    """
    return assessed.groupBy("symbol").agg(
        F.countDistinct("investor_id").alias("holders"),
        F.count(F.lit(1)).alias("lot_count"),
        F.sum("position_amount").cast(money.TOTAL).alias("net_amount"),
        F.sum(F.abs("position_amount")).cast(money.TOTAL).alias("gross_amount"),
        F.sum("market_value_usd").cast(money.TOTAL).alias("priced_value_usd"),
    )


def quote_freshness(
    rates: DataFrame, lots: DataFrame, latest: DataFrame, status: DataFrame, as_of: datetime | str | Column
) -> DataFrame:
    """Per stored or held symbol: the age of its newest usable quote, and the blocked books holding it.

    ``status`` has a row per investor (see :func:`valuation_status`). A book
    counts once for each symbol in it, whatever blocks it. Date and age are
    null for a symbol without a usable quote.
    """
    stopped = status.where(F.col("status") != OK).select("investor_id")
    held = lots.select("symbol", "investor_id").distinct()
    blocked = held.join(stopped, "investor_id", "left_semi").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("blocked_books")
    )
    symbols = rates.select("symbol").distinct().union(held.select("symbol")).distinct()
    age = F.timestamp_diff("MICROSECOND", F.col("date"), as_of_column(as_of)) / F.lit(float(MICROS_PER_HOUR))
    books = F.coalesce("blocked_books", F.lit(0))
    return (
        symbols.join(latest.select("symbol", "date"), "symbol", "left")
        .join(blocked, "symbol", "left")
        .select("symbol", "date", age.alias("hours_old"), (books > 0).alias("blocked"), books.alias("blocked_books"))
    )


def approx_distinct_holders(lots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct holders per symbol (HyperLogLog++), with the exact lot count."""
    return lots.groupBy("symbol").agg(
        F.approx_count_distinct("investor_id", rsd).alias("holders_estimate"),
        F.count(F.lit(1)).alias("lot_count"),
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_pnl_quantiles(
    valued: DataFrame, probabilities: list[float] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of lot P&L in dollars, one row per probability."""
    ps = probabilities or QUANTILES
    agg = valued.agg(
        F.percentile_approx(
            F.col("unrealized_pnl_usd").cast("double"), F.array(*[F.lit(p) for p in ps]), accuracy
        ).alias("qs"),
        F.count(F.lit(1)).alias("lots"),
    )
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("qs").alias("pnl_usd"))).alias("z"),
        "lots",
    ).select(F.col("z.p").alias("p"), F.col("z.pnl_usd").alias("pnl_usd"), "lots")


def currency_exposure(priced: DataFrame) -> DataFrame:
    """Net dollar exposure per currency over priced lots.

    A lot of ``amount`` in ``BASE/QUOTE`` is long ``amount`` of the base
    currency and short ``amount x rate`` of the quote currency; in dollars the
    two legs are ``+market_value_usd`` and ``-market_value_usd``.  Each lot
    contributes both legs with ``explode`` (no join), and the legs are summed
    exactly per currency, together with the number of lots touching it.
    """
    legs = priced.select(
        F.explode(
            F.array(
                F.struct(F.col("base_currency").alias("currency"), F.col("market_value_usd").alias("usd")),
                F.struct(F.col("quote_currency").alias("currency"), (-F.col("market_value_usd")).alias("usd")),
            )
        ).alias("leg")
    )
    return legs.groupBy(F.col("leg.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("leg.usd").cast(money.TOTAL).alias("net_usd"),
        F.sum(F.abs("leg.usd")).cast(money.TOTAL).alias("gross_usd"),
    )


def pnl_by_symbol(valued: DataFrame) -> DataFrame:
    """Per fully valued investor and symbol: lots, dollar value and P&L.

    Sums of the rounded lot values, so the rows of an investor add up to the
    investor's portfolio totals exactly.
    """
    return valued.groupBy("investor_id", "symbol").agg(
        F.count(F.lit(1)).alias("lot_count"),
        F.sum("market_value_usd").cast(money.TOTAL).alias("value_usd"),
        F.sum("unrealized_pnl_usd").cast(money.TOTAL).alias("pnl_usd"),
    )
