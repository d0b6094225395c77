"""Benchmark decontamination: which documents hold passages of benchmark items.

An exact set join with a prefix filter. Each item is cut into windows of
consecutive words. A window can only occur where its rarest word does, so that
word alone is looked up in the documents; what passes the bounds on position
and length is compared word for word. Everything is a DataFrame expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import computed, stored
from fxledger.session import bounded_broadcast

WINDOW = 13
# A document is contaminated if at least one word in so many was hit.
HIT_SHARE = 20

# ASCII characters that are neither digits nor letters; words lie between them.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def content_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, _BETWEEN), lambda w: w != "")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: ``item_id``, ``words`` and ``passage`` (the words, space-joined).

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", content_words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))
    return (
        items.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), F.lit(WINDOW)).alias("words"))
        .distinct()
        .withColumn("passage", F.array_join("words", " "))
    )


def rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """The windows with their rarest word: ``word``, ``before``, ``length``, ``passage``, ``item_id``.

    ``words`` has a row for each word of the corpus. How often each benchmark
    word occurs is counted over all of it; words that occur nowhere are the
    rarest. ``before`` is the number of words in the window ahead of it.
    """
    vocabulary = bounded_broadcast(stored(windows.select(F.explode("words").alias("word")).distinct()))
    counts = stored(words.join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n")))
    placed = windows.select("passage", F.posexplode("words").alias("before", "word")).distinct()
    rarest = (
        placed.join(counts, "word", "left")
        .groupBy("passage")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "before")).alias("r"))
    )
    return windows.join(rarest, "passage").where("r.n > 0").select(
        "r.word", "r.before", F.size("words").alias("length"), "passage", "item_id")


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as struct ``doc``) with ``n_words`` and its ``hits``.

    ``hits`` lists the occurrences of benchmark windows: ``start`` (from 0),
    ``length`` in words and ``item_id``. It is empty for null texts.
    """
    words = docs.select(_row_key().alias("key"), content_words(F.col("text")).alias("all")).select(
        "key", F.size("all").alias("n_words"), F.posexplode("all").alias("at", "word"))
    rarest = stored(rarest_words(stored(item_windows(benchmark)), words.select("word")))
    candidates = (
        words.join(bounded_broadcast(rarest), "word")
        .withColumn("start", F.col("at") - F.col("before"))
        .where("start >= 0 and start + length <= n_words")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length", "passage", "item_id")).alias("candidates"))
    )
    whole = docs.select(_row_key().alias("key"), F.struct("*").alias("doc"))
    found = whole.join(candidates, "key", "left").withColumn("words", content_words(F.col("doc.text")))
    same = F.filter("candidates", lambda c: F.array_join(
        F.slice(F.col("words"), c["start"] + 1, c["length"]), " ") == c["passage"])
    hits = F.transform(same, lambda c: F.struct(
        c["start"].alias("start"), c["length"].alias("length"), c["item_id"].alias("item_id")))
    return found.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.when(F.col("candidates").isNotNull(), hits), F.array()).alias("hits"))


def hit_words() -> Column:
    """How many words of a document lie in any of its ``hits``."""
    spans = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return F.size(F.array_distinct(F.flatten(spans))).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row of ``docs`` (as struct ``doc``) with its counts, item ids and verdict.

    ``n_hit`` words of ``n_words`` lie in benchmark windows of the items
    ``item_ids`` (as sorted strings). ``contaminated`` is true from one hit word
    in ``HIT_SHARE``. An item without an id marks words but is not listed; an
    empty benchmark contaminates nothing.
    """
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform("hits", lambda h: h["item_id"].cast("string")), lambda i: i.isNotNull())))
    hits = computed(find_hits(docs, benchmark))
    found = computed(hits.select("doc", "n_words", hit_words().alias("n_hit"), ids.alias("item_ids")))
    return found.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    return contamination(docs, benchmark).where("not contaminated").select("doc.*")
