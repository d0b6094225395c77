"""Integrity audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.jobs.common import Tables
from fxledger.operators import quality as QC


def rate_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rate rows breaking key, length or value rules."""
    return QC.rate_integrity(Tables(spark, tables_dir).spot_rates)


def investor_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investor rows breaking key, uniqueness, length or time rules."""
    return QC.investor_integrity(Tables(spark, tables_dir).investor)


def position_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and FX rows breaking key, reference, domain or symbol rules."""
    t = Tables(spark, tables_dir)
    return QC.position_integrity(t.investor, t.investor_position, t.fx_spot_position)


def valuation_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation headers, lines and details breaking key or reference rules."""
    t = Tables(spark, tables_dir)
    return QC.valuation_integrity(
        t.investor, t.investor_position, t.portfolio_valuation, t.position_valuation, t.fx_spot_valuation_detail
    )


def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row breaking a rule of the original schema."""
    t = Tables(spark, tables_dir)
    return QC.integrity_violations(
        t.spot_rates, t.investor, t.investor_position, t.fx_spot_position,
        t.portfolio_valuation, t.position_valuation, t.fx_spot_valuation_detail,
    )
