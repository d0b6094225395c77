"""Publishing a small result table after every micro-batch.

Each micro-batch writes its table to its own ``batch_id=N`` folder (replaced
if the batch is replayed), so readers always find a complete version: the
newest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def publish(df: DataFrame, out: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(out)
    )


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The newest published version of a table."""
    versions = spark.read.parquet(out)
    newest = versions.agg(F.max(BATCH)).first()[0]
    return versions.where(F.col(BATCH) == newest).drop(BATCH)


def published_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The newest version from before a micro-batch, or ``None`` if there is none.

    A batch that is replayed so gets the version that it had the first time.
    """
    try:
        versions = spark.read.parquet(out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
    return None if newest is None else versions.where(F.col(BATCH) == newest).drop(BATCH)
