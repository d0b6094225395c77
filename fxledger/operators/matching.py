"""Bought and sold lots matched first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.money import MONEY, TOTAL
from fxledger.operators.ordering import in_ranges

BOOK = ["investor_id", "symbol"]


def match_lots(lots: DataFrame, partitions: int | None = None) -> DataFrame:
    """Which sold lot closes which bought one, for every investor and symbol.

    Bought units are numbered from the oldest lot on (by ``position_date``, then
    ``id``), sold units likewise, and equal numbers meet. A row has the matched
    ``amount``, the later date as ``closed_at`` and the exact gain in the quote
    currency. What is left of a lot has a row of its own, with the other id,
    ``closed_at`` and ``realized_pnl`` null. Lots of amount zero are left out.

    The ends of all lots cut the numbers into pieces that belong to one bought
    and one sold lot each. A book with most of the lots is spread over tasks, which
    learn from one row for each range of lots what lies before and after it.
    """
    placed = _with_last_unit(lots.where("position_amount != 0"), partitions)
    rows = in_ranges(placed, [*BOOK, "upto", "bought"], partitions)
    buy, sell = (F.when(F.col("bought") == side, F.struct("upto", "id", "position_date", "entry_rate"))
                 for side in (True, False))
    # From the last unit to the first, so that the lots that follow are known.
    back = Window.partitionBy("_part", *BOOK).orderBy(F.desc("upto"), F.desc("bought"))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*BOOK).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*BOOK).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        rows.groupBy("_part", *BOOK)
        .agg(F.max("upto").alias("end"), F.min(buy).alias("buy"), F.min(sell).alias("sell"))
        .select("_part", *BOOK, F.max("end").over(before).alias("start"),
                F.min("buy").over(after).alias("next_buy"), F.min("sell").over(after).alias("next_sell"))
        .where("start is not null or next_buy is not null or next_sell is not null")
    )
    pieces = rows.select(
        "_part", *BOOK, "upto", F.lead("upto").over(back).alias("previous"),
        F.last(buy, ignorenulls=True).over(so_far).alias("buy"),
        F.last(sell, ignorenulls=True).over(so_far).alias("sell"))
    # Only the first and the last book of a range go on in others: at most two rows for each range.
    whole = pieces.join(F.broadcast(edges), ["_part", *BOOK], "left").select(
        *BOOK, (F.col("upto") - F.coalesce("previous", "start", F.lit(0).cast(TOTAL))).cast(MONEY).alias("amount"),
        F.coalesce("buy", "next_buy").alias("buy"), F.coalesce("sell", "next_sell").alias("sell"))
    matched = F.col("buy").isNotNull() & F.col("sell").isNotNull()
    return whole.where("amount > 0").select(
        *BOOK, F.col("buy.id").alias("buy_id"), F.col("sell.id").alias("sell_id"), "amount",
        F.when(matched, F.greatest("buy.position_date", "sell.position_date")).alias("closed_at"),
        _gain(F.col("amount"), F.col("sell.entry_rate") - F.col("buy.entry_rate")).alias("realized_pnl"))


def _with_last_unit(lots: DataFrame, partitions: int | None) -> DataFrame:
    """The lots with ``bought`` and the number of their last unit on that side, ``upto``."""
    side = [*BOOK, "bought"]
    rows = in_ranges(
        lots.select(*BOOK, (F.col("position_amount") > 0).alias("bought"), "position_date", "id", "entry_rate",
                    F.abs("position_amount").alias("units")),
        [*side, "position_date", "id"], partitions)
    here = Window.partitionBy("_part", *side).orderBy("position_date", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*side).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first side of a range can have begun in an earlier one: at most one row for each range.
    earlier = (
        rows.groupBy("_part", *side).agg(F.sum("units").alias("units"))
        .select("_part", *side, F.sum("units").over(before).cast(TOTAL).alias("earlier"))
        .where("earlier is not null")
    )
    upto = F.col("here") + F.coalesce("earlier", F.lit(0).cast(TOTAL))
    return (
        rows.withColumn("here", F.sum("units").over(here).cast(TOTAL))
        .join(F.broadcast(earlier), ["_part", *side], "left")
        .select(*side, "position_date", "id", "entry_rate", upto.cast(TOTAL).alias("upto"))
    )


def _gain(amount: Column, move: Column) -> Column:
    """``amount x move``, exact, then rounded half away from zero to 8 places.

    The whole units and the rest are multiplied apart: each product fits a
    decimal, and the first has no more than 8 places.
    """
    units = F.floor(amount)
    return (units * move + F.round((amount - units).cast("decimal(8,8)") * move, 8)).cast("decimal(38,8)")
