"""When books could not be valued, worked out from the gaps between quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.parsing import base_currency, is_single_pair, quote_currency
from fxledger.functions.timeutil import MICROS_PER_HOUR, wall_micros, wall_micros_of, wall_time
from fxledger.operators.rates import usable
from fxledger.operators.valuation import STATUS_ORDER, required_market_data
from fxledger.session import bounded_broadcast, materialize


def valuation_outages(
    investors: DataFrame,
    lots: DataFrame,
    rates: DataFrame,
    since: datetime | str,
    until: datetime | str,
    max_age_hours: float = 24,
) -> DataFrame:
    """The unbroken runs of times from ``since`` to ``until`` at which a book lacked fresh market data.

    Returns ``investor_id``, ``blocked_from`` and ``blocked_until`` (its first and
    last microsecond), and the ``status`` and ``offenders`` that a valuation at
    ``blocked_from`` would give. No moment is valued: the gaps of each symbol and
    currency are found once, and those that a book needs are merged. Lots are
    reduced to distinct symbols and currencies first, so the size of a book
    doesn't matter.
    """
    start, end = wall_micros_of(since), wall_micros_of(until)
    limit = int(max_age_hours * MICROS_PER_HOUR)
    at = wall_micros(F.col("date"))
    # Quotes of one span are never too far apart: its first and last are enough.
    quotes = materialize(
        rates.where(usable(F.col("rate")) & (F.col("date") <= wall_time(until)))
        .groupBy("symbol", F.floor(at / limit).alias("span"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    base, quote = base_currency(F.col("symbol")), quote_currency(F.col("symbol"))
    other = F.when(quote == "USD", base).when(base == "USD", quote)
    dollar_quotes = (
        quotes.where(is_single_pair(F.col("symbol"))).withColumn("currency", other)
        .where("currency != 'USD'").groupBy("currency", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last")))

    known = investors.select(F.col("id").alias("investor_id")).distinct()
    needs = materialize(required_market_data(lots).join(known, "investor_id", "left_semi"))
    symbols = needs.select("investor_id", F.col("symbol").alias("key"))
    currencies = needs.where("quote_currency != 'USD'").select("investor_id", F.col("quote_currency").alias("key"))

    def gaps_of(held: DataFrame, found: DataFrame, missing: int) -> DataFrame:
        gaps = bounded_broadcast(materialize(_gaps(found, start, end, limit, missing)))
        never = F.array(_gap(F.lit(start), F.lit(end), missing))
        return held.distinct().join(gaps, "key", "left").select(
            "investor_id", "key", F.explode(F.coalesce("gaps", never)).alias("gap")).select("investor_id", "key", "gap.*")

    return _merge(
        gaps_of(symbols, quotes.withColumnRenamed("symbol", "key"), STATUS_ORDER.index("missing_rate") + 1)
        .union(gaps_of(currencies, dollar_quotes.withColumnRenamed("currency", "key"),
                       STATUS_ORDER.index("missing_conversion") + 1)))


def _gap(begin: Column, end: Column, issue: int) -> Column:
    return F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"), F.lit(issue).alias("issue"))


def _gaps(quotes: DataFrame, start: int, end: int, limit: int, missing: int) -> DataFrame:
    """The ``gaps`` of every ``key``: times before its first quote, and those at which its latest was too old."""
    spans = Window.partitionBy("key").orderBy("span")
    before = F.when(F.lag("span").over(spans).isNull(),
                    _gap(F.lit(start), F.least(F.col("first") - 1, F.lit(end)), missing))
    after = _gap(F.greatest(F.col("last") + limit + 1, F.lit(start)),
                 F.coalesce(F.lead("first").over(spans) - 1, F.lit(end)), missing + 1)
    both = quotes.select("key", F.array(before, after).alias("both")).select("key", F.explode("both").alias("gap"))
    return both.groupBy("key").agg(F.collect_list(F.when(F.expr("gap.begin <= gap.end"), F.col("gap"))).alias("gaps"))


def _merge(gaps: DataFrame) -> DataFrame:
    """One row for each unbroken run of an investor's gaps, with what was wrong at its start."""
    order = Window.partitionBy("investor_id").orderBy("begin", "issue", "key")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("begin") > reached + 1, F.lit(True)).cast("int")
    runs = (
        gaps.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("investor_id", "run")
        .agg(F.min(F.struct("begin", "issue")).alias("cause"), F.max("end").alias("end"),
             F.collect_set(F.struct(F.struct("begin", "issue").alias("cause"), "key")).alias("all"))
    )
    causes = F.filter("all", lambda g: g["cause"] == F.col("cause"))
    return runs.select(
        "investor_id",
        F.timestamp_micros("cause.begin").alias("blocked_from"),
        F.timestamp_micros("end").alias("blocked_until"),
        F.element_at(F.array(*map(F.lit, STATUS_ORDER)), F.col("cause.issue")).alias("status"),
        F.array_sort(F.transform(causes, lambda g: g["key"])).alias("offenders"),
    )
