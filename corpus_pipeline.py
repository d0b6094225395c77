"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and gets what the stage before it
kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import decontamination, quality_rules, simhash, substring_dedup, tokenization
from fxledger.llm.common import shared_folder
from fxledger.llm.jobs import tokenizer_file
from fxledger.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages that an earlier document holds as well."""
    return substring_dedup.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no notable part of the table ``benchmark``."""
    return decontamination.keep_clean(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with their number and whether they decode to its text.

    ``ids`` holds little-endian unsigned 32-bit integers; null texts have none.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "text", tokenization.encode(F.col("text"), ranks).alias("ids"))
    same = tokenization.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
