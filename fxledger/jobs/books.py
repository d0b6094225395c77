"""Jobs over investors, their lots and submitted lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.jobs import defaults as D
from fxledger.jobs.common import Tables
from fxledger.operators import books as B
from fxledger.operators import valuation as V
from fxledger.operators.matching import match_lots


def fx_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat view of stored FX spot lots."""
    return Tables(spark, tables_dir).lots()


def required_market_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and quote currencies each book needs to be valued."""
    return V.required_market_data(Tables(spark, tables_dir).lots())


def position_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots, total amount and first/last date per investor and symbol."""
    return B.position_summary(Tables(spark, tables_dir).lots())


def approx_distinct_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct holders and exact lot count per held symbol."""
    return V.approx_distinct_holders(Tables(spark, tables_dir).lots())


def validate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted lot with its typed form or reject reason."""
    v = B.validate_positions(Tables(spark, tables_dir).position_requests)
    return v.select(
        "request_id", "symbol", "base_currency", "quote_currency", "position_amount", "entry_rate", "reject_reason"
    )


def lookup_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted names resolved exactly to investors, unknown names flagged."""
    t = Tables(spark, tables_dir)
    return B.lookup_investors(t.investor, t.position_requests)


def near_miss_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted names that match an investor only after tidying."""
    t = Tables(spark, tables_dir)
    return B.near_miss_names(t.investor, t.position_requests)


def open_positions(spark: SparkSession, tables_dir: str, n=D.RECENT_QUOTES) -> DataFrame:
    """New lots for allocations at the symbol's newest quotes."""
    t = Tables(spark, tables_dir)
    return B.open_positions(t.allocations, t.spot_rates, n)


def entry_rates_against_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lot's entry rate beside the market rate when it was opened, to find mistyped lots."""
    t = Tables(spark, tables_dir)
    return B.entry_rates_against_market(t.lots(), t.spot_rates)


def realized_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought and sold lots matched first in, first out: what was gained, and what is still open."""
    return match_lots(Tables(spark, tables_dir).lots())
