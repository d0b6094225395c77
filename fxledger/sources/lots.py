"""Lots stored together with their FX rows, for books that are valued again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxledger.sources.tables import conform

# Both halves of a lot carry its id under another name.
LOT_ID = {"investor_position": "id", "fx_spot_position": "position_id"}


def store_lots_together(
    position: DataFrame, fx_position: DataFrame, folder: str, database: str = "default", buckets: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Store both tables of lots in buckets of the lot's id, and return them as stored.

    Lots and FX rows with the same id lie in files of the same number, sorted by id,
    so their join moves and sorts no rows. The tables ``investor_position`` and
    ``fx_spot_position`` of ``database`` are created over files in ``folder``; it is an
    error if they exist. Each bucket should fit a task: choose ``buckets`` by the size
    of the larger table.
    """
    spark = position.sparkSession
    for name, df in zip(LOT_ID, (position, fx_position), strict=True):
        key = LOT_ID[name]
        rows = conform(df, name).repartition(buckets, key)
        rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(
            f"{database}.{name}")
    return tuple(spark.table(f"{database}.{name}") for name in LOT_ID)
