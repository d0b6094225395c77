"""As-of join: each row meets the newest quote of its symbol at or before its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.session import bounded_broadcast, materialize

# Rows of one symbol and day that are merged with that day's quotes in one task.
ROWS_PER_TASK = 2_000_000


def as_of_join(rows: DataFrame, quotes: DataFrame, time: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with a column ``quote`` (``date`` and ``rate``), null where no quote is old enough.

    ``rows`` has a ``symbol`` and, in column ``time``, a UTC wall time; ``quotes`` has
    ``symbol``, ``date`` and ``rate``. A day's rows and quotes of a symbol are merged in
    order of time and the last quote is carried forward, so a symbol with most of
    the rows is split by day. Each day starts with the last quote before it, and a
    day with very many rows is split again, each part with all quotes of the day.
    Quotes of days without rows are only read for that last quote.
    """
    quotes = quotes.select("symbol", F.to_date("date").alias("day"), F.struct("date", "rate").alias("quote"))
    counts = rows.groupBy("symbol", F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    closes = quotes.groupBy("symbol", "day").agg(F.max("quote").alias("close"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each symbol and day with rows.
    days = bounded_broadcast(materialize(
        closes.join(counts, ["symbol", "day"], "full")
        .withColumn("opening", F.last("close", ignorenulls=True).over(earlier))
        .where(F.col("n").isNotNull())
        .select("symbol", "day", F.ceil(F.col("n") / rows_per_task).alias("parts"), "opening")
    ))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    none = F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType)
    known = quotes.join(days, ["symbol", "day"]).select("symbol", "day", parts, "quote").unionByName(
        days.where(F.col("opening").isNotNull()).select("symbol", "day", parts, F.col("opening").alias("quote")))
    asking = rows.select("symbol", F.to_date(time).alias("day"), F.struct("*").alias("row")).join(
        days, ["symbol", "day"], "left").select(
        "symbol", "day", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)).alias("part"), "row")
    merged = known.select("*", F.col("quote.date").alias("at"), none.alias("row")).unionByName(
        asking.select("*", F.col("row")[time].alias("at"), F.lit(None).cast(quotes.schema["quote"].dataType).alias("quote")))
    so_far = (Window.partitionBy("symbol", "day", "part").orderBy("at", F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        merged.select("row", F.last("quote", ignorenulls=True).over(so_far).alias("quote"))
        .where(F.col("row").isNotNull())
        .select("row.*", "quote")
    )
