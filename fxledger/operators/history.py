"""Stored valuation snapshots: latest view, history, changes and reconciliation.

A snapshot is a ``portfolio_valuation`` header, its ``position_valuation``
lot rows and one ``fx_spot_valuation_detail`` per lot row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions import money
from fxledger.operators.skew import salted_join


def latest_valuations(
    header: DataFrame,
    position_valuation: DataFrame,
    detail: DataFrame,
    position: DataFrame,
    fx_position: DataFrame,
) -> DataFrame:
    """Lot valuations of each investor's newest snapshot, with lot and FX details.

    Only headers dated at the investor's newest ``valuation_date`` count, so a
    lot absent from that snapshot does not appear.  Any missing partner row
    drops the line.
    """
    newest = header.groupBy("investor_id").agg(F.max("valuation_date").alias("newest"))
    current = header.join(newest, "investor_id").where(
        F.col("valuation_date") == F.col("newest")
    ).select(F.col("id").alias("portfolio_valuation_id"), "valuation_date")
    lines = salted_join(
        position_valuation.select(
            F.col("id").alias("valuation_id"),
            "portfolio_valuation_id",
            "position_id",
            "market_value_usd",
            "unrealized_pnl_usd",
        ),
        current,
        ["portfolio_valuation_id"],
        "inner",
        spread_by="valuation_id",
    )
    lots = position.where(F.col("asset_type") == "FX_SPOT").select(
        F.col("id").alias("position_id"), "investor_id", "symbol"
    ).join(
        fx_position.select("position_id", "base_currency", "quote_currency", "position_amount"),
        "position_id",
    )
    rates = detail.select(F.col("position_valuation_id").alias("valuation_id"), "current_rate")
    return (
        lines.join(lots, "position_id")
        .join(rates, "valuation_id")
        .select(
            "valuation_id",
            "investor_id",
            "symbol",
            "valuation_date",
            "base_currency",
            "quote_currency",
            "position_amount",
            "current_rate",
            "market_value_usd",
            "unrealized_pnl_usd",
        )
    )


def valuation_history(header: DataFrame) -> DataFrame:
    """Each investor's stored totals over time with the change from the previous snapshot.

    Headers sharing investor and date collapse to the one with the greatest id.
    """
    snap = header.groupBy("investor_id", "valuation_date").agg(
        F.max_by("total_value_usd", "id").alias("total_value_usd")
    )
    w = Window.partitionBy("investor_id").orderBy("valuation_date")
    return snap.select(
        "investor_id",
        "valuation_date",
        F.row_number().over(w).alias("snapshot_no"),
        "total_value_usd",
        (F.col("total_value_usd") - F.lag("total_value_usd").over(w))
        .cast("decimal(21,8)")
        .alias("change_usd"),
    )


def snapshot_pnl_change(header: DataFrame, position_valuation: DataFrame) -> DataFrame:
    """Value and P&L moves of lots valued in both of an investor's two newest snapshots."""
    dates = header.select("investor_id", "valuation_date").distinct()
    w = Window.partitionBy("investor_id").orderBy(F.col("valuation_date").desc())
    two = dates.withColumn("age", F.row_number().over(w)).where(F.col("age") <= 2)
    pair = two.groupBy("investor_id").agg(
        F.max(F.when(F.col("age") == 1, F.col("valuation_date"))).alias("latest_date"),
        F.max(F.when(F.col("age") == 2, F.col("valuation_date"))).alias("previous_date"),
    ).where(F.col("previous_date").isNotNull())
    heads = header.select(F.col("id").alias("portfolio_valuation_id"), "investor_id", "valuation_date").join(
        two.select("investor_id", "valuation_date", "age"), ["investor_id", "valuation_date"]
    )
    # The snapshot of a large investor is a hot header: split it over tasks.
    lines = (
        salted_join(position_valuation, heads, ["portfolio_valuation_id"], "inner", spread_by="id")
        .groupBy("investor_id", "position_id", "age")
        .agg(
            F.max_by("market_value_usd", "id").alias("value"),
            F.max_by("unrealized_pnl_usd", "id").alias("pnl"),
        )
    )
    both = lines.groupBy("investor_id", "position_id").agg(
        F.max(F.when(F.col("age") == 1, F.col("value"))).alias("v1"),
        F.max(F.when(F.col("age") == 2, F.col("value"))).alias("v2"),
        F.max(F.when(F.col("age") == 1, F.col("pnl"))).alias("p1"),
        F.max(F.when(F.col("age") == 2, F.col("pnl"))).alias("p2"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") == 2)
    return both.join(pair, "investor_id").select(
        "investor_id",
        "position_id",
        "previous_date",
        "latest_date",
        (F.col("v1") - F.col("v2")).cast("decimal(21,8)").alias("value_change"),
        (F.col("p1") - F.col("p2")).cast("decimal(21,8)").alias("pnl_change"),
    )


def valuation_reconciliation(
    header: DataFrame, position_valuation: DataFrame, detail: DataFrame
) -> DataFrame:
    """Snapshots whose header total differs from their lines, or whose lines are
    missing or lack FX details.  Repeated headers are each reported."""
    detailed = detail.select(F.col("position_valuation_id").alias("id")).distinct().withColumn(
        "has_detail", F.lit(True)
    )
    per_header = (
        position_valuation.select("id", "portfolio_valuation_id", "market_value_usd")
        .join(detailed, "id", "left")
        .groupBy("portfolio_valuation_id")
        .agg(
            F.sum("market_value_usd").cast(money.TOTAL).alias("lines_total"),
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(F.col("has_detail").isNull(), 1)).alias("missing_details"),
        )
    )
    joined = header.select(
        F.col("id").alias("portfolio_valuation_id"),
        "investor_id",
        F.col("total_value_usd").alias("stored_total"),
    ).join(per_header, "portfolio_valuation_id", "left")
    out = joined.select(
        "portfolio_valuation_id",
        "investor_id",
        "stored_total",
        F.coalesce("lines_total", F.lit(0).cast(money.TOTAL)).alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("missing_details", F.lit(0)).cast("long").alias("missing_details"),
    )
    return out.where(
        (F.col("stored_total") != F.col("lines_total"))
        | (F.col("line_count") == 0)
        | (F.col("missing_details") > 0)
    )
