"""Jobs over stored valuation snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.jobs import defaults as D
from fxledger.jobs.common import Tables
from fxledger.operators import history as H
from fxledger.plans import snapshots as S


def latest_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot valuations of each investor's newest snapshot."""
    t = Tables(spark, tables_dir)
    return H.latest_valuations(
        t.portfolio_valuation, t.position_valuation, t.fx_spot_valuation_detail,
        t.investor_position, t.fx_spot_position,
    )


def valuation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals over time with the change between snapshots."""
    return H.valuation_history(Tables(spark, tables_dir).portfolio_valuation)


def snapshot_pnl_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot value and P&L moves between each investor's two newest snapshots."""
    t = Tables(spark, tables_dir)
    return H.snapshot_pnl_change(t.portfolio_valuation, t.position_valuation)


def valuation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose totals or details do not add up."""
    t = Tables(spark, tables_dir)
    return H.valuation_reconciliation(t.portfolio_valuation, t.position_valuation, t.fx_spot_valuation_detail)


def valuation_drift(spark: SparkSession, tables_dir: str, max_age_hours=D.MAX_AGE_HOURS) -> DataFrame:
    """Each investor's newest snapshot beside a fresh valuation of the same lots at its time."""
    t = Tables(spark, tables_dir)
    return S.valuation_drift(
        t.portfolio_valuation, t.position_valuation, t.lots(), t.spot_rates, max_age_hours)
