"""Books under other market data: what a day changed, and what a bad day could cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions import money
from fxledger.functions.timeutil import to_wall, wall_time
from fxledger.operators import rates as R
from fxledger.operators import valuation as V
from fxledger.plans.valuation import MarketData, latest_rates_at, market_data, market_from_latest, spread
from fxledger.session import bounded_broadcast, materialize


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(money.TOTAL)


def explain_value_changes(
    investor: DataFrame, lots: DataFrame, rates: DataFrame, start: datetime, end: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Why each book's dollar value changed from ``start`` to ``end``, for books valued at both times.

    Each lot is valued three times: at the old rates, at the new rate of its pair
    with the old dollar rate, and at the new rates. Every value is rounded as in a
    valuation, so opening value, effect of the pairs, effect of the dollar rates and
    new lots add up exactly to the closing value. Lots dated after ``start`` are new.
    The effects are null if a value with mixed rates does not fit a money column.
    """
    quotes = materialize(latest_rates_at(rates, [start, end]))
    # Steps: 0 is the start, 2 the end, and 1 has new pair rates and old dollar rates.
    new_rates = F.when(F.col("k") == 0, F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    old_dollars = F.when(F.col("k") == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(2)))
    market = MarketData(
        bounded_broadcast(quotes.withColumn("step", F.explode(new_rates)).drop("k")),
        bounded_broadcast(R.usd_conversion_rates(quotes, ["k"]).withColumn("step", F.explode(old_dollars)).drop("k")),
    )
    held = spread(lots, "id").withColumn("is_new", to_wall(F.col("position_date")) > wall_time(start)).select(
        "*", F.explode(F.array(*map(F.lit, range(3)))).alias("step"))
    as_of = F.when(F.col("step") == 0, wall_time(start)).otherwise(wall_time(end))
    valued = V.assess_lots(held, market.latest, market.usd, as_of, max_age_hours, ["step"], keep=["is_new"])

    def total(step: int, new: bool) -> Column:
        chosen = (F.col("step") == step) & (F.col("is_new") == new)
        return _total(F.when(chosen, F.col("market_value_usd")))

    mixed = (F.col("step") == 1) & ~F.col("is_new")
    books = valued.groupBy("investor_id").agg(
        F.min(F.when(F.col("step") != 1, F.least("rate_issue", "conversion_issue"))).alias("issue"),
        F.count(F.when(mixed & F.col("market_value_usd").isNull(), 1)).alias("unfit"),
        total(0, False).alias("opening"), total(1, False).alias("between"), total(2, False).alias("closing"),
        total(2, True).alias("new_lots"),
    )
    known = investor.select(F.col("id").alias("investor_id")).distinct()
    between = F.when(F.col("unfit") == 0, F.col("between"))
    return books.where(F.col("issue").isNull()).join(known, "investor_id").select(
        "investor_id",
        F.col("opening").alias("opening_value_usd"),
        (between - F.col("opening")).cast(money.TOTAL).alias("pair_effect_usd"),
        (F.col("closing") - between).cast(money.TOTAL).alias("dollar_effect_usd"),
        F.col("new_lots").alias("new_lots_usd"),
        (F.col("closing") + F.col("new_lots")).cast(money.TOTAL).alias("closing_value_usd"),
    )


def rate_moves(held: DataFrame, rates: DataFrame, closes: list[datetime]) -> DataFrame:
    """For each held ``symbol`` and ``quote_currency``, the ``moves`` of its dollar price between closes.

    A move from price p to q is ``q / p - 1``, and 0 where one of them is missing.
    """
    market = market_from_latest(latest_rates_at(rates, closes), by=["k"])
    prices = (
        held.select("symbol", "quote_currency").distinct()
        .join(market.latest.select("k", "symbol", "rate"), "symbol")
        .join(market.usd.select("k", F.col("currency").alias("quote_currency"), "usd_rate"), ["k", "quote_currency"])
        .groupBy("symbol", "quote_currency")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", F.col("rate") * F.col("usd_rate")))).alias("price"))
    )

    def move(k: Column) -> Column:
        before, after = F.try_element_at("price", k - 1), F.try_element_at("price", k)
        return F.coalesce(after / before - 1, F.lit(0.0))

    steps = F.array(*map(F.lit, range(1, len(closes))))
    return prices.select("symbol", "quote_currency", F.transform(steps, move).alias("moves"))


def value_at_risk(
    investor: DataFrame,
    lots: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    closes: list[datetime],
    max_age_hours: float = 24,
) -> DataFrame:
    """What each valued book would have lost on the days between ``closes``: worst and third worst day.

    Lots are added up by pair first; the replay works on these sums, and one row
    carries all days' moves, so lots are never copied for each day.
    """
    market = market_data(rates, as_of)
    assessed = V.assess_lots(spread(lots, "id"), market.latest, market.usd, as_of, max_age_hours)
    pairs = materialize(assessed.groupBy("investor_id", "symbol", "quote_currency").agg(
        F.min(F.least("rate_issue", "conversion_issue")).alias("issue"),
        F.sum("market_value_usd").cast(money.TOTAL).alias("value")))
    moves = bounded_broadcast(materialize(rate_moves(pairs, rates, closes)))
    gain = [F.sum(F.col("value").cast("double") * F.coalesce(F.col("moves")[i], F.lit(0.0)))
            for i in range(len(closes) - 1)]
    books = pairs.join(moves, ["symbol", "quote_currency"], "left").groupBy("investor_id").agg(
        F.min("issue").alias("issue"), _total(F.col("value")).alias("total_value_usd"),
        F.array_sort(F.array(*gain)).alias("gains"))
    known = investor.select(F.col("id").alias("investor_id")).distinct()
    return books.where(F.col("issue").isNull()).join(known, "investor_id").select(
        "investor_id", "total_value_usd", (-F.col("gains")[2]).alias("loss_95_usd"),
        (-F.col("gains")[0]).alias("worst_loss_usd"))
