"""Quality rules on whole texts: fixed limits, and robust multivariate outliers.

Every document gets a few counts. Besides fixed limits on them, a document is
rejected if its vector of transformed counts lies too far from the bulk of its
language and source, in Mahalanobis distance. Centre and covariance of the bulk
are minimum-covariance-determinant estimates, which junk in the same source
cannot drag along. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.common import blank_split, stored, written
from fxledger.session import bounded_broadcast

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]

# The least spread of each entry of the vector: smaller differences never count
# as odd, even where a source has none of its own. Most texts have no symbols and
# repeat nothing, so these cover the long tails of the few that do, and still let
# each entry alone reject a text: from about 3 % symbols, 3 repeated lines in 100
# words, or 42 % repeated words where others have none.
LEAST_SPREAD = {"length": 0.05, "symbols": 0.04, "lines": 0.04, "repeats": 0.15}
VECTOR = list(LEAST_SPREAD)

# Share of a group's rows that the estimates rest on, and the chi-square
# quantile (4 degrees of freedom) that their distances reach for normal data.
BULK = 0.75
BULK_QUANTILE = 5.385
STEPS = 4
# Smaller groups are judged by the estimates of a wider one.
MIN_GROUP_ROWS = 100
# Squared distance above which a document is rejected: the 0.999 quantile of
# chi-square with 4 degrees of freedom.
MAX_DISTANCE = 18.467


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in ``words``."""

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda s, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda a, b: a + b)

    def places(windows: Column) -> Column:
        """Starts of repeated windows by sorting (window, start) pairs."""
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(F.transform(p, lambda x, i: F.struct(
                x["i"].alias("i"),
                (x["w"].eqNullSafe(F.get(p, i + 1)["w"])
                 | x["w"].eqNullSafe(F.get(p, i - 1)["w"])).alias("again"))),
                lambda x: x["again"]),
            lambda x: x["i"])))

    def count(ws: Column) -> Column:
        windows = F.transform(
            F.slice(ws, F.lit(1), F.size(ws) - 2),
            lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
        return _let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")
        ).otherwise(_let(places(h), covered)))

    return _let(words, lambda ws: F.when(F.size(ws) < 4, F.lit(0).cast("long")).otherwise(count(ws)))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts of a whole text that the rules use; all zero for null.

    Words are what lies between blanks. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, and ``n_repeat_words`` the words in a
    three-word window that the text holds twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = blank_split(text)
    unblank = lambda c: F.translate(c, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: unblank(line) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(unblank(text)).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def base_failed() -> Column:
    """Whether the counts break a fixed limit: too few words, or too many of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))


def vector() -> dict[str, Column]:
    """The transformed statistics, from the counts; each is roughly bell-shaped in clean text."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log(F.greatest(per_word("word_chars"), F.lit(0.5))),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "lines": F.sqrt(per_word("n_dup_lines")),
        "repeats": F.sqrt(per_word("n_repeat_words")),
    }


def _same_group(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, where null equals null; the right keys are dropped."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, on, "left").drop(*[f"_{k}" for k in keys])


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance to the row's ``centre`` and ``spread``.

    ``spread`` is the lower triangular Cholesky factor of the covariance, by
    rows; solving with it gives one independent part of the distance after
    another.
    """
    at = 0
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.get("centre", F.lit(i))
        for j in range(i):
            rest = rest - F.get("spread", F.lit(at + j)) * F.col(f"_part{j}")
        rows = rows.withColumn(f"_part{i}", rest / F.get("spread", F.lit(at + i)))
        at += i + 1
    parts = [F.col(f"_part{i}") for i in range(len(VECTOR))]
    return rows.withColumn("distance", sum((p * p for p in parts[1:]), parts[0] * parts[0])).drop(
        *[f"_part{i}" for i in range(len(VECTOR))])


def _with_factor(moments: DataFrame) -> DataFrame:
    """Add ``spread``, the Cholesky factor of the covariance columns ``c_i_j``."""
    factor = []
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
            factor.append(f"l_{i}_{j}")
    return moments.withColumn("spread", F.array(*factor))


# What estimates are made over, from narrow to wide.
PAIR, SMALL_PAIRS, LANGUAGE, TABLE = range(4)


def _levels(rows: DataFrame) -> DataFrame:
    """For each language and source: the ``level`` that judges it, and all that its rows ``feed``.

    ``rows`` has ``clean``, whether a row counts for the estimates.
    """
    pairs = stored(rows.groupBy(*GROUP).agg(F.count_if("clean").alias("n")))
    few = F.col("n") < MIN_GROUP_ROWS
    langs = stored(pairs.groupBy("lang").agg(
        F.sum("n").alias("n_lang"), F.sum(F.when(few, F.col("n"))).alias("n_small")))
    rare = F.col("n_lang") < MIN_GROUP_ROWS
    any_rare = not langs.where(rare).isEmpty()
    too_few = F.coalesce(F.col("n_small") < MIN_GROUP_ROWS, F.lit(False))
    level = F.when(~few, PAIR).when(~too_few, SMALL_PAIRS).when(~rare, LANGUAGE).otherwise(TABLE)
    feeds = F.array_compact(F.array(
        F.when(level <= SMALL_PAIRS, level), F.when(too_few & ~rare, LANGUAGE), F.when(F.lit(any_rare), TABLE)))
    return stored(_same_group(pairs, bounded_broadcast(langs), ["lang"]).select(
        *GROUP, level.alias("level"), feeds.alias("feeds")))


def _with_keys(rows: DataFrame) -> DataFrame:
    """Add what tells the groups of a ``level`` apart."""
    return rows.withColumns({
        "g_lang": F.when(F.col("level") < TABLE, F.col("lang")),
        "g_source": F.when(F.col("level") == PAIR, F.col("source"))})


def fit(counts: DataFrame) -> DataFrame:
    """Robust estimates for each language and source of ``counts`` (``lang``, ``source`` and the counts).

    Returns a row for each pair with ``centre``, ``spread`` and ``scale``, which
    turns squared distances into chi-square ones. They rest on the rows that
    pass the fixed limits. Pairs with under ``MIN_GROUP_ROWS`` of these share
    the estimates of all such pairs of the language; if those are too few as
    well, they take the estimates of the whole language, and in a rare language
    those of the whole table, however small.

    The estimates start from medians and absolute deviations. Each step takes
    the share ``BULK`` of rows nearest to the last estimate and estimates again
    from these, which never raises the determinant of their covariance.
    """
    pairs = _levels(counts.select(*GROUP, (~base_failed()).alias("clean")))
    keys = ["level", "g_lang", "g_source"]
    clean = counts.where(~base_failed()).withColumns(vector()).select(*GROUP, *VECTOR)
    rows = _same_group(clean, bounded_broadcast(pairs.drop("level")), GROUP)
    rows = _with_keys(rows.withColumn("level", F.explode("feeds"))).select(*keys, *VECTOR)

    floors = list(LEAST_SPREAD.values())
    middle = stored(rows.groupBy(*keys).agg(
        *[F.percentile_approx(v, 0.5).alias(f"m_{v}") for v in VECTOR]))
    away = _same_group(rows, bounded_broadcast(middle), keys)
    size = len(VECTOR)
    estimate = away.groupBy(*keys).agg(
        F.array(*[F.first(f"m_{v}") for v in VECTOR]).alias("centre"),
        *[F.percentile_approx(F.abs(F.col(v) - F.col(f"m_{v}")), 0.5).alias(f"d_{v}") for v in VECTOR])
    diagonal = [
        1.4826 * F.col(f"d_{VECTOR[i]}") + floors[i] if i == j else F.lit(0.0)
        for i in range(size) for j in range(i + 1)]
    estimate = stored(estimate.select(*keys, "centre", F.array(*diagonal).alias("spread")))

    for _ in range(STEPS):
        near = _distance(_same_group(rows, bounded_broadcast(estimate), keys))
        limit = near.groupBy(*keys).agg(F.percentile_approx("distance", BULK, 1000).alias("limit"))
        bulk = _same_group(near, bounded_broadcast(stored(limit)), keys).where("distance <= limit")
        moments = bulk.groupBy(*keys).agg(
            F.array(*[F.avg(v) for v in VECTOR]).alias("centre"),
            *[(F.covar_pop(VECTOR[i], VECTOR[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i in range(size) for j in range(i + 1)])
        estimate = stored(_with_factor(moments).select(*keys, "centre", "spread"))

    near = _distance(_same_group(rows, bounded_broadcast(estimate), keys))
    scale = near.groupBy(*keys).agg(F.percentile_approx("distance", BULK, 1000).alias("limit"))
    scale = scale.select(*keys, F.least(
        F.lit(1.0), BULK_QUANTILE / F.greatest(F.col("limit"), F.lit(1e-9))).alias("scale"))
    known = _same_group(_same_group(_with_keys(pairs), estimate, keys), scale, keys)
    return stored(known.select(*GROUP, "centre", "spread", "scale"))


def judge(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with ``lang``, ``source`` and the counts.

    ``distance`` is null only where no row of the table passes the fixed limits.
    """
    rows = _distance(_same_group(rows.withColumns(vector()), bounded_broadcast(estimates), GROUP))
    return (
        rows.withColumn("distance", F.col("distance") * F.col("scale"))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
        .drop("centre", "spread", "scale", *VECTOR)
    )


def rate(docs: DataFrame) -> DataFrame:
    """Judge every document: ``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept``.

    Null texts count as empty and fail; repeated rows are judged alike; null
    languages and sources form groups of their own. The texts are read once.
    """
    counts = stored(docs.select("doc_id", *GROUP, F.col("text"))
                    .select("doc_id", *GROUP, *[c.alias(n) for n, c in text_counts(F.col("text")).items()]))
    return judge(counts, fit(counts)).drop(*GROUP)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with the columns they came with.

    Null and empty texts fail. Each text is counted once: the counts are written
    beside the document, and the estimates read the counts alone.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    counted = written(whole.select(
        "doc", *[F.col(f"doc.{g}").alias(g) for g in GROUP],
        *[c.alias(n) for n, c in text_counts(F.col("doc.text")).items()]))
    return judge(counted, fit(counted.drop("doc"))).where("kept").select("doc.*")
