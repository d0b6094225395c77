"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of ways a hot key is split.
SALT_BUCKETS = 16


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str,
    spread_by: str,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, splitting every key ``buckets`` ways.

    ``small`` is the side with few rows per key (a dimension: investors,
    snapshot headers).  Each ``big`` row gets a bucket from a hash of its own
    ``spread_by`` column (a row id, so the bucket is the same when a task is
    retried) and ``small`` is repeated once per bucket with ``explode`` (no
    join), so the rows of one hot key are shared out over ``buckets`` tasks
    instead of landing in one.  The result equals the plain join for inner,
    left, left-semi and left-anti joins: every ``big`` row meets exactly the
    copies of its matches that carry its bucket.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(copies, [*on, "_salt"], how).drop("_salt")
