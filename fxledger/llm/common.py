"""What the text operators share: words, held-out rows and a folder that every executor sees."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.session import checkpoint_dir

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for measuring: a quarter of all, chosen by a hash of the id.

    A document without an id is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def blank_split(text: Column) -> Column:
    """The words of ``text`` between blanks, as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def computed(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once, also where a later filter or join uses it.

    Without this, the optimizer moves such a filter below the columns it needs,
    and costly expressions and Python functions run again for it.
    """
    return df.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")


def map_arrow(
    df: DataFrame, of_batch: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``of_batch`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield of_batch(batch)

    return df.mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's checkpoint folder.

    A cluster must name one in ``spark.checkpoint.dir``. Where a local run names
    none, a new temporary folder becomes the checkpoint folder.
    """
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return checkpoint_dir(spark)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that lost executors lose nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to a table in the shared folder.

    Unlike ``stored``, it suits rows with whole texts: a plan that needs a few
    small columns reads only these. The table stays as long as the folder, so it is
    compressed well.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
