"""Exact medians of large groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.session import bounded_broadcast, materialize

# Groups of up to so many values are sorted; larger ones are narrowed down first.
SORTED_VALUES = 1_000_000
# Ranges that a large group is cut into at a time.
RANGES = 32


def lower_medians(df: DataFrame, by: list[str], value: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """The lower median of ``value`` in each group: of ``n`` values, the one at place ``n / 2``, rounded up.

    Large groups are never gathered. Their values are counted in ranges between
    approximate quantiles, and only the range with the median's place is looked
    at again, until it is small enough to sort or holds a single value. Each pass
    leaves about one value in ``RANGES``. Neither groups nor values may be null.
    """
    values = df.select(*by, F.col(value).alias("value"))
    places = values.groupBy(*by).agg(F.floor((F.count(F.lit(1)) + 1) / 2).alias("place"))
    found = []
    while True:
        cuts = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)])
        groups = materialize(values.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.array_prepend(cuts, F.min("value")).alias("cuts")).join(places, by))
        small = groups.where(F.col("n") <= sorted_values)
        found.append(_sorted_medians(values, small, by))
        large = groups.where(F.col("n") > sorted_values)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ranges = materialize(_median_ranges(values, large, by))
        one = F.col("low") == F.col("high")
        found.append(ranges.where(one).select(*by, F.col("low").alias("median")))
        rest = ranges.where(~one)
        inside = F.col("value").between(F.col("low"), F.col("high"))
        values = values.join(bounded_broadcast(rest.drop("place")), by).where(inside).select(*by, "value")
        places = rest.select(*by, "place")


def _sorted_medians(values: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    place: Column = F.row_number().over(Window.partitionBy(*by).orderBy("value"))
    picked = values.join(bounded_broadcast(groups.select(*by, "place")), by).withColumn("at", place)
    return picked.where(F.col("at") == F.col("place")).select(*by, F.col("value").alias("median"))


def _median_ranges(values: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """The range of values that holds the median: ``low``, ``high`` and the median's ``place`` in it."""
    ahead = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    ranges = values.join(bounded_broadcast(groups.select(*by, "cuts")), by).groupBy(*by, ahead.alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    upto = Window.partitionBy(*by).orderBy("range")
    return (
        ranges.withColumn("upto", F.sum("n").over(upto)).join(groups.select(*by, "place"), by)
        .where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("n")))
        .select(*by, "low", "high", (F.col("place") - F.col("upto") + F.col("n")).alias("place"))
    )
