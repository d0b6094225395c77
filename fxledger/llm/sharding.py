"""Shards of nearly equal bytes, with equal texts kept together.

Groups of equal texts cannot be divided, so they are placed by Karmarkar-Karp
differencing: partial partitions with the largest spread are combined first,
the fullest shards of one with the emptiest of the other. Spark tasks do this
for parts of the groups; their partial partitions, a few numbers each, are then
combined in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.common import stored

ROW_BYTES = 16
# Groups that one task places; the driver combines one partial partition for each such part.
GROUPS_A_PART = 50_000


def combine(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one.

    ``partials`` has a row for each partial partition and a column for each of
    its shards, holding their sizes. Returns, in the same shape, the shard of
    the whole that each of them becomes part of.
    """
    n, k = partials.shape
    sums = [np.sort(p) for p in partials]
    place = [np.argsort(np.argsort(p, kind="stable"), kind="stable").astype(np.int32) for p in partials]
    parent = np.full(max(1, 2 * n - 1), -1)
    moves: list[np.ndarray | None] = [None] * max(1, 2 * n - 1)
    heap = [(-(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(both, kind="stable")
        rank = np.empty(k, np.int32)
        rank[order] = np.arange(k, dtype=np.int32)
        new = len(sums)
        sums.append(both[order])
        sums[a] = sums[b] = None
        parent[a] = parent[b] = new
        moves[a], moves[b] = rank, rank[::-1]
        heapq.heappush(heap, (-(sums[new][-1] - sums[new][0]), new))
    final: list[np.ndarray | None] = [None] * len(sums)
    for i in range(len(sums) - 1, -1, -1):
        up = parent[i]
        final[i] = np.arange(k, dtype=np.int32) if up < 0 else final[up][moves[i]]
    return np.array([final[i][place[i]] for i in range(n)], np.int32).reshape(n, k)


def place_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of ``sizes``, by differencing."""
    partials = np.zeros((len(sizes), shards))
    partials[:, 0] = sizes
    return combine(partials)[:, 0]


def text_bytes(text: Column) -> Column:
    """Size of a document: the UTF-8 bytes of its text (none for null) and ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """A shard and a place in it for every document.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``
    (from 0, without gaps in a shard). Equal texts share a shard, null and empty
    ones too; a text with more bytes than a shard's share fills one shard alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")))
    same = ["hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg((F.col("size") * F.count("*")).alias("total"))
    groups = stored(groups)
    parts = -(-groups.count() // GROUPS_A_PART) or 1

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(same)
        return part.assign(local=place_groups(part["total"].to_numpy(np.float64), shards))

    placed = stored(
        groups.withColumn("part", F.pmod("hash", F.lit(parts)).cast("int")).groupBy("part").applyInPandas(
            place, "hash long, text_crc32 long, size long, total long, part int, local int"))
    sums = placed.groupBy("part", "local").agg(F.sum("total").alias("total")).toPandas()
    partials = np.zeros((parts, shards))
    partials[sums["part"], sums["local"]] = sums["total"]
    final = combine(partials)
    to_shard = rows.sparkSession.createDataFrame(
        pd.DataFrame({"part": np.repeat(np.arange(parts), shards),
                      "local": np.tile(np.arange(shards), parts), "shard": final.ravel()}),
        "part int, local int, shard int")
    homes = stored(placed.join(to_shard, ["part", "local"]).select(*same, "shard"))
    return number(rows.join(homes, same).drop("hash"))


def number(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, from 0 and without gaps.

    Rows are counted where they lie, so that a large shard is never sorted in
    one task: each partition's rows follow those of the partitions before it.
    """
    rows = stored(rows).withColumn("_part", F.spark_partition_id())
    rows = stored(rows)
    counts = rows.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select(
        "shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    here = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("slot", F.row_number().over(here) - 1)
        .join(before, ["shard", "_part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("_before")).alias("slot"))
    )
