"""A Merkle manifest of a table of documents: one digest for all of it, and a proof for each row.

Each source has a tree over its documents, and the roots of these trees form one
more tree. The place of a node is a number to the base ``FANOUT``. Its digits are
grouped away one after the other, from the last, so that a block of
``FANOUT ** DIGITS`` nodes becomes one row with the nodes nested in it. Blocks are the
nodes of the next, much smaller table. Proofs then need no more than a transform
and an explode of each block, which has taken over the path above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.common import stored
from fxledger.operators.ordering import number_rows

FANOUT = 3
DIGITS = 6
BLOCK = FANOUT**DIGITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length ahead; ``changed`` replaces columns.

    A null field is ``-``, so it differs from every text.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values])


def ranked(leaves: DataFrame) -> tuple[DataFrame, int]:
    """The leaves as nodes with their ``tree`` and ``place``, and the size of the largest tree.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` and ``row``. Documents of a source
    are in order of ``doc_id`` (null first), equal ids in order of their digests;
    sources in order of their bytes, null first. A source with many documents
    spans many partitions, each numbered alone.
    """
    # Sorts like the source, with null ahead of the empty text, and is never null.
    named = leaves.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(
        named.select("key", "doc_id", "leaf", "row").repartitionByRange(partitions, "key", "doc_id", "leaf")
        .withColumn("part", F.spark_partition_id()))
    counts = stored(rows.groupBy("part", "key").count())
    trees = number_rows(counts.select("key").distinct(), "key", "tree")
    same = Window.partitionBy("key")
    earlier = same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = stored(
        counts.select("part", "key", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
                      F.sum("count").over(same).alias("size")).join(trees, "key"))
    here = Window.partitionBy("part", "key").orderBy("doc_id", "leaf")
    nodes = rows.withColumn("at", F.row_number().over(here) - 1).join(spans, ["part", "key"]).select(
        F.col("tree") - 1, "size", F.col("before") + F.col("at"), F.col("leaf"), "row")
    return nodes.toDF("tree", "size", "place", "digest", "row"), spans.agg(F.max("size")).first()[0] or 0


def nest(nodes: DataFrame) -> DataFrame:
    """The nodes in blocks of up to ``BLOCK``: ``tree``, ``size``, ``block``, ``digest`` and ``inner``.

    ``inner`` nests the nodes by the digits of their places. A digit of a tree that
    has only one node left at that height changes nothing. All digits are grouped
    away on one partitioning.
    """
    blocks = nodes.select(
        "tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), (F.col("place") % BLOCK).alias("place"),
        "digest", F.col("row").alias("inner")).repartition("tree", "block")
    for height in range(DIGITS):
        node = F.struct((F.col("place") % FANOUT).alias("digit"), "digest", "inner")
        blocks = (
            blocks.groupBy("tree", "size", "block", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.array_sort(F.collect_list(node)).alias("inner"))
            .withColumn("digest", F.when(F.col("size") > FANOUT**height, digest(F.array_join("inner.digest", "")))
                        .otherwise(F.col("inner")[0]["digest"]))
        )
    return blocks.select("tree", "size", "block", "digest", "inner")


def unfold(inner: Column, above: Column, height: int = DIGITS - 1) -> Column:
    """The nodes nested in ``inner``, each with its ``row`` and the ``path`` from it to the root.

    A path has a step for each height, with the digests to the ``left`` and to the ``right``.
    """

    def below(node: Column, at: Column) -> Column:
        digests = inner["digest"]
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                        F.array_join(F.slice(digests, at + 2, F.lit(FANOUT)), "").alias("right"))
        hashed = (F.col("size") > FANOUT**height).cast("int")
        path = F.concat(F.slice(F.array(step), F.lit(1), hashed), above)
        if height:
            return unfold(node["inner"], path, height - 1)
        return F.array(F.struct(node["inner"].alias("row"), path.alias("path")))

    return F.flatten(F.transform(inner, below))


def paths(nodes: DataFrame, largest: int, forest: bool) -> DataFrame:
    """Each node's ``row`` with its ``path``, the ``subroot`` of its tree and the ``root`` above that.

    ``largest`` is the size of the largest tree. With ``forest`` the roots of the
    trees form one more tree; without, there is one tree. Only whole blocks are
    joined to what lies above them, one row to one row.
    """
    blocks = stored(nest(nodes))
    if largest > BLOCK:
        upper = blocks.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest",
            F.struct("tree", "block").alias("row"))
        above = paths(upper, -(-largest // BLOCK), forest)
        blocks = blocks.join(
            above.select("row.*", F.col("path").alias("above"), "subroot", "root"), ["tree", "block"])
    elif forest:
        trees = blocks.count()
        upper = blocks.select(F.lit(0).alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"),
                              "digest", F.struct("tree").alias("row"))
        above = paths(upper, trees, False)
        blocks = blocks.join(above.select("row.*", F.col("path").alias("above"), "root"), "tree").withColumn(
            "subroot", F.col("digest"))
    else:
        step = "array<struct<left: string, right: string>>"
        blocks = blocks.select("*", F.array().cast(step).alias("above"), F.col("digest").alias("subroot"),
                               F.col("digest").alias("root"))
    return blocks.select(F.explode(unfold(F.col("inner"), F.col("above"))).alias("node"), "subroot", "root").select(
        "node.row", "node.path", "subroot", "root")


def fold(leaf_digest: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf_digest, lambda below, step: digest(step["left"], below, step["right"]))


def prove(docs: DataFrame, received: Column) -> DataFrame:
    """Proofs for all rows of ``docs``, and whether a received copy of each text passes its proof.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path``, ``folded_root`` (what the
    received copy leads to) and ``verified``. Nulls in any column are values of
    their own; repeated rows are leaves of their own. No documents give no rows.
    """
    leaves = docs.select(
        "source", "doc_id", leaf().alias("leaf"),
        F.struct("doc_id", leaf().alias("leaf"), leaf(text=received).alias("received")).alias("row"))
    found = paths(*ranked(leaves), forest=True)
    return found.select("row.doc_id", "row.leaf", "subroot", "root", "path",
                        fold(F.col("row.received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def siblings(path: Column) -> Column:
    """The digests of a path, one after the other."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
