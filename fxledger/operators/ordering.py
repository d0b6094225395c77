"""Consecutive numbering of a large DataFrame without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.session import materialize


def in_ranges(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` in ranges of ``keys``, with each row's range in ``_part``; later ranges have higher numbers.

    The rows are computed once: another pass would sample other range bounds,
    and what was counted in the ranges would not fit these rows.
    """
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    n = partitions or (int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism)
    return materialize(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))


def number_rows(
    df: DataFrame, order_by: str | list[str], name: str = "row_no", partitions: int | None = None
) -> DataFrame:
    """Add 1-based consecutive numbers to ``df`` in ascending ``order_by`` order.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on the key, numbered inside each partition, and
    shifted by the row counts of the partitions before them (one small row per
    partition).  Ties in ``order_by`` are broken arbitrarily.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ranged = in_ranges(df, keys, partitions)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        # One row per partition: a bounded table to broadcast.
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
