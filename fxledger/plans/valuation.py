"""Valuing every investor's FX spot book in one plan.

The per-symbol latest quotes and per-currency dollar rates are computed once,
written out (cutting their lineage), size-checked and broadcast; the lots
never move for a join with market data.  Checks and values therefore see the
same quotes, and a lot of a hot symbol or a large investor costs the same as
any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions import money
from fxledger.functions.timeutil import MICROS_PER_HOUR, as_utc, instant, wall_time
from fxledger.operators import rates as R
from fxledger.operators import valuation as V
from fxledger.operators.skew import salted_join
from fxledger.plans.storage import save_valuation
from fxledger.session import BROADCAST_MAX_ROWS, bounded_broadcast, materialize, materialize_counted
from fxledger.sources.store import TableStore

# Lots that one task values, each in about a tenth of a millisecond.
LOTS_PER_TASK = 200_000


@dataclass
class MarketData:
    latest: DataFrame
    usd: DataFrame


@dataclass
class Valuation:
    """Results of one valuation run.

    ``status``: one row per investor with status, offenders and lot count.
    ``priced``: every lot with both rates found, valued, whatever the status.
    ``valued``: lots of ``ok`` investors only (never part of a book).
    ``totals``: per ``ok`` investor, sums of the rounded lot values.
    ``summary``: per investor: status, lot count and totals (null unless ok).
    """

    status: DataFrame
    priced: DataFrame
    valued: DataFrame
    totals: DataFrame
    summary: DataFrame


def market_data(rates: DataFrame, as_of: datetime | str) -> MarketData:
    """Latest usable quotes at ``as_of`` and the dollar rates derived from them."""
    return market_from_latest(R.latest_rates(rates, as_of))


def market_from_latest(
    latest: DataFrame, by: list[str] | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> MarketData:
    """Market data from a latest-quote table ``(by..., symbol, date, rate)``.

    The table is written out once and counted.  The dollar-rate table derived
    from it has at most one row per latest quote plus one ``USD`` row per
    scenario, so twice that count bounds both; within the bound both are
    broadcast, beyond it the joins are left to the planner.
    """
    latest, n = materialize_counted(latest)
    usd = R.usd_conversion_rates(latest, by)
    if 2 * n + 1 <= max_rows:
        return MarketData(F.broadcast(latest), F.broadcast(usd))
    return MarketData(latest, usd)


def value_books(
    investors: DataFrame,
    lots: DataFrame,
    market: MarketData,
    as_of: datetime | str | Column,
    max_age_hours: float = 24,
    by: list[str] | None = None,
    reuse_lots: bool = False,
) -> Valuation:
    """Value all books against ``market``; only ``ok`` investors are valued, wholly.

    The lots are assessed in one pass (broadcast joins to market data) and
    aggregated once per investor.  ``reuse_lots`` writes the assessed lots
    out first, for callers that need both the summary and the lot lines, so
    the position tables are scanned and joined only once.
    """
    by = list(by or [])
    if not by:
        lots = spread(lots, "id")
    assessed = V.assess_lots(lots, market.latest, market.usd, as_of, max_age_hours, by)
    if reuse_lots:
        assessed = materialize(assessed)
    summary = V.book_status(investors, assessed, by)
    status = summary.select(*by, "investor_id", "status", "offenders", "position_count")
    lot_cols = [
        *by, "id", "investor_id", "symbol", "position_amount", "entry_rate",
        "current_rate", "market_value_usd", "unrealized_pnl_usd",
    ]
    priced = assessed.where(F.col("priced")).select(*lot_cols)
    ok = summary.where(F.col("status") == V.OK).select(*by, "investor_id")
    # One investor may hold a large share of all lots: split each investor's
    # lots over several tasks on their way to meet the investor's status.
    valued = salted_join(priced, ok, [*by, "investor_id"], "left_semi", spread_by="id")
    totals = (
        summary.where(F.col("status") == V.OK)
        .select(
            *by,
            "investor_id",
            F.col("position_count").alias("lot_count"),
            "total_value_usd",
            "total_pnl_usd",
        )
        .withColumn("pnl_pct", V.percent(F.col("total_pnl_usd"), F.col("total_value_usd")))
    )
    return Valuation(
        status,
        priced,
        valued,
        totals,
        summary.select(*by, "investor_id", "status", "position_count", "total_value_usd", "total_pnl_usd"),
    )


def spread(df: DataFrame, *keys: str, lots: int = 0) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the session's shuffle partition count.

    Exact valuation costs far more per lot than moving the lot, so lots are
    spread evenly over every core before it (keys are lot ids, never
    investors, so a large book is not one task).  Lots coming out of a
    sort-merge join on the id are already partitioned this way and are not
    moved again.  The explicit count keeps AQE from folding the partitions
    back into a few.  ``lots``, the number of valuations to come, adds
    partitions where tasks would get more than ``LOTS_PER_TASK``.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    if not setting.isdigit():
        return df.repartition(*keys)
    return df.repartition(max(int(setting), ceil(lots / LOTS_PER_TASK)), *keys)


def value_portfolios(
    investor: DataFrame,
    lots: DataFrame,
    rates: DataFrame,
    as_of: datetime | str,
    max_age_hours: float = 24,
    reuse_lots: bool = False,
) -> Valuation:
    """Value every investor of ``investor`` at ``as_of``; quotes after it are ignored.

    ``reuse_lots`` is for callers that need the lot lines (see :func:`value_books`).
    """
    market = market_data(rates, as_of)
    investors = investor.select(F.col("id").alias("investor_id")).distinct()
    return value_books(investors, lots, market, as_of, max_age_hours, reuse_lots=reuse_lots)


# ---------------------------------------------------------------- many moments


def closing_times(since: date | str, until: date | str, at: time = time(22, 0)) -> list[datetime]:
    """Weekday closing times from ``since`` to ``until``, both included."""
    d0, d1 = date.fromisoformat(str(since)), date.fromisoformat(str(until))
    out = []
    d = d0
    while d <= d1:
        if d.weekday() < 5:
            out.append(datetime.combine(d, at))
        d += timedelta(days=1)
    return out


def latest_rates_at(rates: DataFrame, moments: list[datetime]) -> DataFrame:
    """Latest usable quote of each symbol at each of ``moments``: ``(k, symbol, date, rate)``.

    Each quote is put in the bucket of the first moment at or after it, the
    newest quote per ``(symbol, bucket)`` is kept, and buckets are carried
    forward per symbol.  One pass over the history, whatever the number of
    moments; the carried table has one row per symbol and moment.
    """
    times = sorted(as_utc(m) for m in moments)
    points = F.array(*[wall_time(t) for t in times])
    q = rates.where(R.usable(F.col("rate")) & (F.col("date") <= wall_time(times[-1])))
    bucket = F.size(F.filter(points, lambda t: t < F.col("date")))
    per_bucket = (
        q.withColumn("k", bucket)
        .groupBy("symbol", "k")
        .agg(F.max("date").alias("date"), F.max_by("rate", "date").alias("rate"))
    )
    grid = (
        per_bucket.select("symbol")
        .distinct()
        .select("symbol", F.explode(F.sequence(F.lit(0), F.lit(len(times) - 1))).alias("k"))
    )
    w = Window.partitionBy("symbol").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.join(per_bucket, ["symbol", "k"], "left").select(
        "symbol",
        "k",
        F.last(F.when(F.col("date").isNotNull(), F.struct("date", "rate")), ignorenulls=True)
        .over(w)
        .alias("q"),
    )
    return carried.where(F.col("q").isNotNull()).select(
        "k", "symbol", F.col("q.date").alias("date"), F.col("q.rate").alias("rate")
    )


def market_at_closes(rates: DataFrame, times: list[datetime]) -> tuple[MarketData, Column]:
    """Market data at one close a day, keyed by ``day``, and the close of column ``day`` as a wall time."""
    days = F.array(*[F.lit(t.date().isoformat()).cast("date") for t in times])
    k_to_day = F.element_at(days, F.col("k") + 1)
    latest = latest_rates_at(rates, times).select(k_to_day.alias("day"), "symbol", "date", "rate")
    close = times[0].time()
    as_of = F.make_timestamp_ntz(
        F.year("day"), F.month("day"), F.dayofmonth("day"),
        F.lit(close.hour), F.lit(close.minute), F.lit(close.second),
    )
    return market_from_latest(latest, by=["day"]), as_of


def end_of_day_valuations(
    investor: DataFrame,
    lots: DataFrame,
    rates: DataFrame,
    since: date | str,
    until: date | str,
    close: time = time(22, 0),
    max_age_hours: float = 24,
) -> DataFrame:
    """Status and totals of every investor at each weekday close in ``[since, until]``.

    All closes are valued in one plan keyed by ``day``: lots and investors
    are repeated per day with ``explode`` (no join), market data are per
    ``(day, symbol)`` and broadcast.
    """
    times = closing_times(since, until, close)
    market, as_of = market_at_closes(rates, times)
    days = F.array(*[F.lit(t.date().isoformat()).cast("date") for t in times])
    investors = investor.select(F.col("id").alias("investor_id")).distinct().select(
        "investor_id", F.explode(days).alias("day")
    )
    # Each lot is valued once per day. The lots are spread over the cluster
    # before they are repeated, so each is shuffled once, not once per day.
    daily_lots = spread(lots, "id", lots=lots.count() * len(times)).select("*", F.explode(days).alias("day"))
    result = value_books(investors, daily_lots, market, as_of, max_age_hours, by=["day"])
    return result.summary.select(
        "investor_id", "day", "status", "total_value_usd", "total_pnl_usd"
    )


def books_touched(lots: DataFrame, latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Investors whose value or status may differ between two latest-quote tables.

    A book is touched if it holds a symbol whose latest quote is another one, or a
    quote currency whose dollar pair is such a symbol. Returns distinct
    ``investor_id``.
    """
    columns = ["symbol", "date", "rate"]
    now, before = latest.select(*columns), previous.select(*columns)
    changed = materialize(now.exceptAll(before).union(before.exceptAll(now)).select("symbol").distinct())
    other = F.when(F.col("symbol").startswith("USD/"), F.substring_index("symbol", "/", -1)).when(
        F.col("symbol").endswith("/USD"), F.substring_index("symbol", "/", 1))
    currencies = changed.select(other.alias("quote_currency")).where(F.col("quote_currency").isNotNull())
    held = lots.select("investor_id", "symbol", "quote_currency").distinct()
    return (
        held.join(bounded_broadcast(changed), "symbol", "left_semi").select("investor_id")
        .union(held.join(bounded_broadcast(currencies), "quote_currency", "left_semi").select("investor_id"))
        .distinct()
    )


def revalue_touched(
    investors: DataFrame,
    lots: DataFrame,
    market: MarketData,
    previous: DataFrame,
    summary: DataFrame,
    as_of: datetime | str,
    max_age_hours: float = 24,
) -> DataFrame:
    """A valuation summary brought up to date by valuing only books that new quotes touch.

    ``summary`` is the full result at the same ``as_of`` under the latest quotes
    ``previous``. Equals valuing every book again.
    """
    touched = materialize(books_touched(lots, market.latest, previous).join(investors, "investor_id", "left_semi"))
    theirs = salted_join(lots, touched, ["investor_id"], "left_semi", spread_by="id")
    fresh = value_books(touched, theirs, market, as_of, max_age_hours).summary
    return summary.join(touched, "investor_id", "left_anti").unionByName(fresh)


# ---------------------------------------------------------------- storing runs


def valuation_ids(investor_id: Column, valuation_date: Column) -> Column:
    """Stable 64-bit id of a snapshot from its natural key, so reruns collide."""
    return F.xxhash64(F.lit("portfolio_valuation"), investor_id, F.unix_micros(valuation_date))


def snapshot_tables(
    totals: DataFrame, valued: DataFrame, when: Column, created_at: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored tables of a run: ``(header, lot rows, FX details)``.

    ``when`` is the valuation time of a row of ``totals`` or ``valued``; runs over
    several times derive it from their scenario column. Ids are hashes of natural
    keys: the header of ``(investor, time)`` and a lot row of ``(header,
    position)``. A book whose total does not fit the header's column is left out.
    """
    made = when if created_at is None else created_at
    fits = F.col("total_value_usd").try_cast(money.MONEY)
    header = totals.where(fits.isNotNull()).select(
        valuation_ids(F.col("investor_id"), when).alias("id"),
        "investor_id",
        when.alias("valuation_date"),
        fits.alias("total_value_usd"),
        made.alias("created_at"),
    )
    lines = valued.select(
        valuation_ids(F.col("investor_id"), when).alias("portfolio_valuation_id"),
        F.col("id").alias("position_id"),
        "market_value_usd",
        "unrealized_pnl_usd",
        "current_rate",
        made.alias("created_at"),
    ).withColumn("id", F.xxhash64(F.lit("position_valuation"), "portfolio_valuation_id", "position_id"))
    rows = lines.select(
        "id", "portfolio_valuation_id", "position_id", "market_value_usd", "unrealized_pnl_usd", "created_at"
    )
    details = lines.select(F.col("id").alias("position_valuation_id"), "current_rate")
    return header, rows, details


def value_and_store(
    investor: DataFrame,
    lots: DataFrame,
    rates: DataFrame,
    store: TableStore,
    as_of: datetime | str,
    max_age_hours: float = 24,
) -> Valuation:
    """Value every book and store a snapshot of each that can be valued.

    Snapshots stored before stay as they are (see :func:`save_valuation`).
    """
    market = market_data(rates, as_of)
    investors = investor.select(F.col("id").alias("investor_id")).distinct()
    result = value_books(investors, lots, market, as_of, max_age_hours, reuse_lots=True)
    store_run(result, store, as_of)
    return result


def store_run(result: Valuation, store: TableStore, as_of: datetime | str) -> None:
    """Store the snapshots of a run at one time."""
    save_valuation(*snapshot_tables(result.totals, result.valued, instant(as_of)), store)


def names_submitted(requests: DataFrame, until: datetime | str, hours: float = 24) -> DataFrame:
    """Distinct investor names of the lots submitted in the hours up to ``until``."""
    age = F.unix_micros(instant(until)) - F.unix_micros("submitted_at")
    recent = requests.where((age >= 0) & (age < int(hours * MICROS_PER_HOUR)))
    return recent.where(F.col("full_name").isNotNull()).select("full_name").distinct()


def value_named_investors(
    names: DataFrame, store: TableStore, as_of: datetime | str, max_age_hours: float = 24
) -> DataFrame:
    """Value the stored books of the investors named in ``names`` (``full_name``) and store them.

    Only their lots are valued. One row per distinct name: the investor with
    exactly that name (the least id, if several have it), status, lot count and
    totals. Unknown names have the status ``unknown_investor``; a book whose
    total does not fit the stored column is ``out_of_range`` and not stored.
    """
    asked = names.select("full_name").where(F.col("full_name").isNotNull()).distinct()
    investor = store.read("investor").select("full_name", "id")
    found = materialize(
        asked.join(investor, "full_name", "left").groupBy("full_name").agg(F.min("id").alias("investor_id"))
    )
    chosen = found.select("investor_id").where(F.col("investor_id").isNotNull())
    lots = V.fx_positions(store.read("investor_position"), store.read("fx_spot_position"), chosen)
    market = market_data(store.read("spot_rates"), as_of)
    result = value_books(chosen, lots, market, as_of, max_age_hours, reuse_lots=True)
    fits = F.col("total_value_usd").try_cast(money.MONEY).isNotNull()
    store_run(result, store, as_of)
    ok = F.col("status") == V.OK
    return found.join(result.summary, "investor_id", "left").select(
        "full_name",
        "investor_id",
        F.when(F.col("investor_id").isNull(), V.UNKNOWN_INVESTOR)
        .when(ok & ~fits, V.OUT_OF_RANGE)
        .otherwise(F.col("status"))
        .alias("status"),
        "position_count",
        F.when(fits, F.col("total_value_usd")).alias("total_value_usd"),
        F.when(fits, F.col("total_pnl_usd")).alias("total_pnl_usd"),
    )
