"""Packaged jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes ``(spark, tables_dir)`` and returns a row for each document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import (
    decontamination,
    language_id,
    merkle,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    spelling,
    substring_dedup,
    tokenization,
    toxicity,
    url_filter,
)
from fxledger.llm.common import held_out, shared_folder
from fxledger.llm.token_files import read_token_files, write_token_files
from fxledger.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SHARDS = 40
URL_RULES = [
    url_filter.Rule("org", "/", url_filter.ALLOW),
    url_filter.Rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.Rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.Rule("com", "/fr/", url_filter.ALLOW),
    url_filter.Rule("com", "/de/", url_filter.BLOCK),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from trusted and unlabelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    seen = ~held_out(F.col("doc_id"))
    model = quality_classifier.fit(docs.where(seen), labels.where(seen & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document and its share of the words."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_id.predict(F.col("text"), model).alias("best"))
    return found.select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what it looks like."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES).drop("url")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for each document."""
    placed = sharding.assign(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for each document."""
    return quality_rules.rate(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, tables_dir, "documents").select(
        "doc_id", tokenization.encode(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", tokenization.decode(F.col("ids"), ranks).alias("decoded"))
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and list them as read back from there."""
    folder = f"{shared_folder(spark).rstrip('/')}/token-files-{uuid.uuid4().hex[:12]}"
    files = write_token_files(
        read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, with a digest of the rest."""
    found = substring_dedup.deduplicate(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~aside))
    scored = docs.select("doc_id", aside.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, some misspelt on purpose, with the forms they are variants of."""
    words = spelling.word_counts(read_table(spark, tables_dir, "documents"), typos=True)
    return spelling.group_variants(words)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, tested with copies of which half lost their line breaks."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = merkle.prove(read_table(spark, tables_dir, "documents"), received)
    return found.select("doc_id", "leaf", "subroot", "root",
                        F.sha2(merkle.siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", "verified")
