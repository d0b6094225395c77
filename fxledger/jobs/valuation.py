"""Valuation jobs at one valuation time (or a series of closes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.jobs import defaults as D
from fxledger.jobs.common import Tables
from fxledger.operators import outages
from fxledger.operators import valuation as V
from fxledger.plans import scenarios as PS
from fxledger.plans import valuation as PV


def _run(
    spark: SparkSession,
    tables_dir: str,
    as_of,
    max_age_hours,
    investor_ids: list[int] | None = None,
    reuse_lots: bool = False,
) -> tuple[Tables, PV.Valuation]:
    t = Tables(spark, tables_dir)
    investors = t.investor if investor_ids is None else t.investor.where(F.col("id").isin(investor_ids))
    run = PV.value_portfolios(
        investors, t.lots(investor_ids), t.spot_rates, as_of, max_age_hours, reuse_lots)
    return t, run


def _market(spark: SparkSession, tables_dir: str, as_of) -> tuple[Tables, PV.MarketData]:
    t = Tables(spark, tables_dir)
    return t, PV.market_data(t.spot_rates, as_of)


def _lots(t: Tables) -> DataFrame:
    """Lots spread evenly over the cores, ahead of exact per-lot arithmetic."""
    return PV.spread(t.lots(), "id")


def value_portfolios(
    spark: SparkSession,
    tables_dir: str,
    as_of=D.VALUATION_TIME,
    max_age_hours=D.MAX_AGE_HOURS,
    investor_ids: list[int] | None = None,
) -> DataFrame:
    """Status, lot count and dollar totals of every investor's book, or of chosen investors' books.

    The choice reaches the scan of the positions, so only chosen lots are valued.
    """
    return _run(spark, tables_dir, as_of, max_age_hours, investor_ids)[1].summary


def valuation_status(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """Whether each book can be valued now, and what stops it."""
    return _run(spark, tables_dir, as_of, max_age_hours)[1].status.select(
        "investor_id", "status", "offenders"
    )


def price_positions(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Every lot with its latest rate and the dollar rate of its quote currency."""
    t, m = _market(spark, tables_dir, as_of)
    return V.price_positions(t.lots(), m.latest, m.usd)


def value_positions(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Dollar value and unrealized P&L of every priced lot."""
    t, m = _market(spark, tables_dir, as_of)
    return V.value_positions(V.price_positions(_lots(t), m.latest, m.usd))


def missing_rates(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Held symbols without a usable quote, per investor."""
    t, m = _market(spark, tables_dir, as_of)
    return V.missing_rates(t.lots(), m.latest)


def missing_conversions(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Held quote currencies without a dollar quote either way, per investor."""
    t, m = _market(spark, tables_dir, as_of)
    return V.missing_conversions(t.lots(), m.usd)


def portfolio_totals(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """Totals of every fully valued book."""
    return _run(spark, tables_dir, as_of, max_age_hours)[1].totals.select(
        "investor_id", "lot_count", "total_value_usd", "total_pnl_usd", "pnl_pct"
    )


def pnl_report(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """One line per lot of fully valued books, P&L as a share of value."""
    return V.pnl_report(_run(spark, tables_dir, as_of, max_age_hours, reuse_lots=True)[1].valued)


def top_investors_by_value(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, k=D.TOP_BOOKS
) -> DataFrame:
    """The largest fully valued books in dollars."""
    t, run = _run(spark, tables_dir, as_of, D.MAX_AGE_HOURS)
    return V.top_investors_by_value(run.totals, t.investor, k)


def blocking_market_data(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """Missing or stale symbols and currencies ranked by investors blocked."""
    return V.blocking_market_data(_run(spark, tables_dir, as_of, max_age_hours)[1].status)


def symbol_exposure(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Holders, lots, net/gross amounts and priced dollar value per symbol."""
    t, m = _market(spark, tables_dir, as_of)
    return V.symbol_exposure(V.assess_lots(_lots(t), m.latest, m.usd, as_of))


def approx_pnl_quantiles(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Approximate percentiles of lot P&L across all priced lots."""
    t, m = _market(spark, tables_dir, as_of)
    return V.approx_pnl_quantiles(V.value_positions(V.price_positions(_lots(t), m.latest, m.usd)))


def end_of_day_valuations(
    spark: SparkSession, tables_dir: str, since=D.EOD_SINCE, until=D.EOD_UNTIL
) -> DataFrame:
    """Status and totals of every book at each weekday close (22:00 UTC)."""
    t = Tables(spark, tables_dir)
    return PV.end_of_day_valuations(t.investor, t.lots(), t.spot_rates, since, until)


def currency_exposure(spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME) -> DataFrame:
    """Net and gross dollar exposure per currency over all priced lots."""
    t, m = _market(spark, tables_dir, as_of)
    assessed = V.assess_lots(_lots(t), m.latest, m.usd, as_of)
    return V.currency_exposure(assessed.where("priced"))


def pnl_by_symbol(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """Dollar value and P&L of every fully valued book, broken down by symbol."""
    return V.pnl_by_symbol(_run(spark, tables_dir, as_of, max_age_hours, reuse_lots=True)[1].valued)


def quote_freshness(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """How old each symbol's newest quote is, and how many blocked books hold the symbol."""
    t = Tables(spark, tables_dir)
    market = PV.market_data(t.spot_rates, as_of)
    investors = t.investor.select(F.col("id").alias("investor_id")).distinct()
    status = PV.value_books(investors, t.lots(), market, as_of, max_age_hours).status
    return V.quote_freshness(t.spot_rates, t.lots(), market.latest, status, as_of)


def explain_value_changes(
    spark: SparkSession, tables_dir: str, start=D.DAY_BEFORE, end=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """What new lots, held pairs and dollar rates added to each book's value over a day."""
    t = Tables(spark, tables_dir)
    return PS.explain_value_changes(t.investor, t.lots(), t.spot_rates, start, end, max_age_hours)


def value_at_risk(
    spark: SparkSession, tables_dir: str, as_of=D.VALUATION_TIME, since=D.REPLAY_SINCE, until=D.REPLAY_UNTIL
) -> DataFrame:
    """What each book would lose on the worst of sixty past days, and on the third worst."""
    t = Tables(spark, tables_dir)
    return PS.value_at_risk(t.investor, t.lots(), t.spot_rates, as_of, PV.closing_times(since, until))


def valuation_outages(
    spark: SparkSession, tables_dir: str, since=D.OUTAGES_SINCE, until=D.VALUATION_TIME, max_age_hours=D.MAX_AGE_HOURS
) -> DataFrame:
    """When each book could not be valued during a month, and which market data began it."""
    t = Tables(spark, tables_dir)
    return outages.valuation_outages(t.investor, t.lots(), t.spot_rates, since, until, max_age_hours)
