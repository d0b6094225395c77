"""Stored snapshots against the rate history: checking them, and filling gaps between them."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions import money
from fxledger.functions.timeutil import to_instant, to_wall
from fxledger.operators import valuation as V
from fxledger.operators.asof import as_of_join
from fxledger.operators.rates import usable
from fxledger.operators.skew import salted_join
from fxledger.plans.storage import save_valuation
from fxledger.plans.valuation import (
    MarketData,
    closing_times,
    market_at_closes,
    market_from_latest,
    snapshot_tables,
    spread,
    value_books,
)
from fxledger.session import materialize
from fxledger.sources.store import TableStore

LOST_LOTS = "lost_lots"


def market_at_times(needed: DataFrame, rates: DataFrame) -> MarketData:
    """Market data for any number of moments: what the rows of ``needed`` are priced with.

    ``needed`` has a UTC wall time ``as_of``, a ``symbol`` and a ``quote_currency``. The
    newest quotes at each moment come from an as-of join, so thousands of moments
    cost one pass over the rate history.
    """
    quote = F.col("quote_currency")
    pairs = F.array("symbol", F.concat(quote, F.lit("/USD")), F.concat(F.lit("USD/"), quote))
    asked = needed.select("as_of", F.explode(pairs).alias("symbol")).distinct()
    found = as_of_join(asked, rates.where(usable(F.col("rate"))), "as_of").where(F.col("quote").isNotNull())
    return market_from_latest(found.select("as_of", "symbol", "quote.*"), by=["as_of"])


def valuation_drift(
    header: DataFrame, lines: DataFrame, lots: DataFrame, rates: DataFrame, max_age_hours: float = 24
) -> DataFrame:
    """Each investor's newest snapshot beside a fresh valuation of the same lots at the same time.

    ``status`` is that of a valuation of exactly these lots, or ``lost_lots`` if a line's
    lot is gone. Drift and the number of changed lines are null unless it is ``ok``.
    """
    newest = header.groupBy("investor_id").agg(F.max_by(
        F.struct("id", "valuation_date", "total_value_usd"), F.struct("valuation_date", "id")).alias("h"))
    current = materialize(newest.select(
        "investor_id", F.col("h.id").alias("portfolio_valuation_id"), "h.valuation_date",
        to_wall(F.col("h.valuation_date")).alias("as_of"), F.col("h.total_value_usd").alias("stored_value_usd")))
    stored = lines.select(F.col("id").alias("line_id"), "portfolio_valuation_id", F.col("position_id").alias("id"),
                          F.col("market_value_usd").alias("stored_usd"))
    owners = current.select("portfolio_valuation_id", "investor_id", "as_of")
    current_lines = salted_join(stored, owners, ["portfolio_valuation_id"], "inner", spread_by="line_id")
    held = materialize(current_lines.join(lots.drop("investor_id"), "id", "left").drop("id").withColumnRenamed("line_id", "id"))
    kept = held.where(F.col("symbol").isNotNull())
    market = market_at_times(kept, rates)
    assessed = materialize(V.assess_lots(
        spread(kept, "id"), market.latest, market.usd, F.col("as_of"), max_age_hours, ["as_of"], keep=["stored_usd"]))
    status = V.book_status(current.select("as_of", "investor_id"), assessed, ["as_of"])
    changes = assessed.groupBy("investor_id").agg(
        F.count(F.when(F.col("market_value_usd") != F.col("stored_usd"), 1)).alias("changed"))
    lost = held.where(F.col("symbol").isNull()).select("investor_id", F.lit(True).alias("lost")).distinct()
    found = current.join(status.drop("as_of"), "investor_id").join(changes, "investor_id", "left").join(
        lost, "investor_id", "left")
    ok = F.col("lost").isNull() & (F.col("status") == V.OK)
    fresh = F.when(ok, F.col("total_value_usd"))
    return found.select(
        "investor_id", "valuation_date",
        F.when(F.col("lost"), F.lit(LOST_LOTS)).otherwise(F.col("status")).alias("status"),
        "stored_value_usd", fresh.alias("fresh_value_usd"),
        (fresh - F.col("stored_value_usd")).cast("decimal(31,8)").alias("drift_usd"),
        F.when(ok, F.col("changed")).alias("changed_lines"))


def backfill_snapshots(
    store: TableStore, since: date | str, until: date | str, close: time = time(18, 0), max_age_hours: float = 24
) -> DataFrame:
    """Store a snapshot for each investor and weekday of ``[since, until]`` that has none yet.

    A book at a close holds the lots dated at or before it. Books that cannot be
    valued then are left out; they are tried again by the next run. Returns all
    headers of these days with their number of lines, and whether this run stored
    them. Stored snapshots stay as they are, and an interrupted run is completed by
    the next one.
    """
    times = closing_times(since, until, close)
    days = F.array(*[F.lit(t.date().isoformat()).cast("date") for t in times])
    headers = store.read("portfolio_valuation")
    day = F.to_date(to_wall(F.col("valuation_date")))
    covered = headers.select("investor_id", day.alias("day")).distinct()
    investors = store.read("investor").select(F.col("id").alias("investor_id")).distinct()
    missing = materialize(investors.select("investor_id", F.explode(days).alias("day")).join(
        covered, ["investor_id", "day"], "left_anti"))
    market, as_of = market_at_closes(store.read("spot_rates"), times)
    lots = V.fx_positions(store.read("investor_position"), store.read("fx_spot_position"))
    held = spread(lots, "id").select("*", F.explode(days).alias("day")).where(to_wall(F.col("position_date")) <= as_of)
    held = salted_join(held, missing, ["investor_id", "day"], "left_semi", spread_by="id")
    run = value_books(missing, held, market, as_of, max_age_hours, by=["day"], reuse_lots=True)
    new = save_valuation(*snapshot_tables(run.totals, run.valued, to_instant(as_of)), store)
    counts = store.read("position_valuation").groupBy(F.col("portfolio_valuation_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"))
    return (
        store.read("portfolio_valuation").where(F.array_contains(days, day))
        .join(counts, "id", "left")
        .join(new.select("id", F.lit(True).alias("new")), "id", "left")
        .select("investor_id", "valuation_date", F.col("total_value_usd").cast(money.MONEY).alias("total_value_usd"),
                F.coalesce("lines", F.lit(0)).alias("line_count"), F.coalesce("new", F.lit(False)).alias("is_new"))
    )
