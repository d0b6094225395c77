"""Operators over landed quotes: validation, de-duplication, novelty and feed health.

Raw quotes are text exactly as the feed wrote them: ``file_name``,
``symbol``, ``date`` and ``rate`` (plus ``landed_at`` when known).  A symbol is
kept exactly as given: ``' EUR/USD '`` and ``'eur/usd'`` are symbols of their
own, never silently merged with ``EUR/USD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.parsing import (
    FEED_FILE_PATTERN,
    MILLI_STAMP,
    is_finite,
    parse_quote_time,
    parse_rate,
    quote_file_name,
    symbol_key,
)
from fxledger.functions.timeutil import seconds_between
from fxledger.operators.medians import lower_medians
from fxledger.session import bounded_broadcast, materialize

# Reject reasons of a raw quote, in the order they are checked.
REJECT_REASONS = ["missing_symbol", "bad_date", "bad_rate", "non_positive_rate"]


def reject_reason(symbol: Column, date: Column, rate: Column) -> Column:
    """First failing rule of a typed quote, or null for a valid one."""
    return (
        F.when(symbol.isNull(), F.lit("missing_symbol"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(rate.isNull() | ~is_finite(rate), F.lit("bad_rate"))
        .when(rate <= 0, F.lit("non_positive_rate"))
    )


def typed_quotes(raw: DataFrame) -> DataFrame:
    """Raw quotes with typed ``date`` and ``rate``, the original text kept as
    ``raw_date`` and ``raw_rate``, and a ``reject_reason``."""
    typed = raw.select(
        "*",
        F.col("date").alias("raw_date"),
        F.col("rate").alias("raw_rate"),
    ).withColumn("date", parse_quote_time(F.col("raw_date"))).withColumn(
        "rate", parse_rate(F.col("raw_rate"))
    )
    return typed.withColumn(
        "reject_reason", reject_reason(F.col("symbol"), F.col("date"), F.col("rate"))
    )


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Type raw quote text and label each row valid (null) or with its reject reason.

    Every row is kept, repeats included; extra columns (``landed_at``) pass
    through.
    """
    return typed_quotes(raw).drop("raw_date", "raw_rate")


def valid_quotes(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reject_reason").isNull())


def rejected_quotes(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reject_reason").isNotNull())


def dedupe_quotes(valid: DataFrame) -> DataFrame:
    """One quote per ``(symbol, date)``: the greatest rate wins, so reruns agree."""
    # The key is in the order in which new_quotes joins on it.
    return valid.groupBy("date", "symbol").agg(F.max("rate").alias("rate")).select("symbol", "date", "rate")


def new_quotes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch quotes whose ``(symbol, date)`` is not stored yet; the first write wins.

    A stored key blocks the batch quote whatever the stored rate (even null),
    and a late quote with a new key is accepted however old it is.
    """
    # The date comes first: quotes share few symbols, and sorting by those first is slow.
    keys = stored.select("date", "symbol")
    return batch.join(keys, ["date", "symbol"], "left_anti").select(*batch.columns)


def high_water_marks(rates: DataFrame) -> DataFrame:
    """Per stored symbol: its file-name key and newest date as 17 digits (ms, truncated)."""
    return (
        rates.groupBy("symbol")
        .agg(F.max("date").alias("last"))
        .select(
            "symbol",
            symbol_key(F.col("symbol")).alias("symbol_key"),
            F.date_format("last", MILLI_STAMP).alias("last_processed"),
        )
    )


def feed_file_parts(file_name: Column) -> tuple[Column, Column]:
    """``(key, 17-digit stamp)`` of a feed file name, both null for other names."""
    matches = file_name.rlike(FEED_FILE_PATTERN)
    key = F.when(matches, F.regexp_extract(file_name, FEED_FILE_PATTERN, 1))
    stamp = F.when(matches, F.substring(F.regexp_extract(file_name, FEED_FILE_PATTERN, 2), 1, 17))
    return key, stamp


def unprocessed_files(files: DataFrame, marks: DataFrame) -> DataFrame:
    """File names an incremental load must still read.

    A feed file ``KEY_<20 digits>.json`` is kept when its key has no mark or
    its first 17 stamp digits are at or past the mark; names of any other
    form are always kept.  Repeats at the mark are left to :func:`new_quotes`.
    ``marks`` holds one row per symbol; AQE broadcasts it when its runtime
    size is under the broadcast threshold.  Keys of different symbols can collide (``A/B_C`` and ``A_B/C``); the
    oldest mark of a key then applies, so no file is skipped wrongly.
    """
    key, stamp = feed_file_parts(F.col("file_name"))
    names = files.select("file_name").distinct().select(
        "file_name", key.alias("key"), stamp.alias("stamp")
    )
    mark = marks.groupBy(F.col("symbol_key").alias("key")).agg(
        F.min("last_processed").alias("mark")
    )
    joined = names.join(mark, "key", "left")
    keep = F.col("key").isNull() | F.col("mark").isNull() | (F.col("stamp") >= F.col("mark"))
    return joined.where(keep).select("file_name")


def is_unprocessed(file_name: Column, marks: dict[str, str]) -> Column:
    """The condition of :func:`unprocessed_files` for marks that are known beforehand.

    ``marks`` maps file-name keys to 17-digit stamps. The name is used only twice, as
    Spark repeats its expression each time, and the JVM does not compile long methods.
    """
    pairs = [F.lit(x) for key, mark in marks.items() if key for x in (key, mark)]
    if not pairs:
        return F.lit(True)
    # Names of other forms have the key '', which has no mark.
    mark = F.element_at(F.create_map(*pairs), F.regexp_extract(file_name, FEED_FILE_PATTERN, 1))
    return F.coalesce(F.substring(file_name, -25, 17) >= mark, F.lit(True))


def file_name_mismatches(raw: DataFrame) -> DataFrame:
    """Landed records whose file name differs from the name their content implies."""
    typed = typed_quotes(raw)
    base = typed.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    expected = quote_file_name(F.col("symbol"), F.col("date"))
    return (
        base.select("file_name", "symbol", F.col("raw_date").alias("date"), expected.alias("expected_name"))
        .where(F.col("file_name") != F.col("expected_name"))
        .distinct()
    )


def quote_lateness(raw: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per symbol: valid quotes, how many landed over ``late_after_s`` late, worst lateness.

    Exact repeated raw rows count once.
    """
    valid = valid_quotes(typed_quotes(raw.distinct()))
    lateness = seconds_between(F.col("landed_at"), F.col("date"))
    return (
        valid.withColumn("lateness", lateness)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count(F.when(F.col("lateness") > late_after_s, 1)).alias("late_rows"),
            F.max("lateness").alias("max_lateness_s"),
        )
    )


def quote_reject_summary(normalized: DataFrame) -> DataFrame:
    """Rejected raw rows per reason and symbol, with the number of files involved."""
    return (
        rejected_quotes(normalized)
        .groupBy("reject_reason", "symbol")
        .agg(
            F.count(F.lit(1)).alias("rejected"),
            F.countDistinct("file_name").alias("files"),
        )
    )


def ignored_corrections(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid raw rates that lost to another rate of the same ``(symbol, date)``.

    The kept rate is the stored one when the key is stored (the first write
    wins, even a null), else the greatest valid rate of the batch.  The batch
    side is one aggregation per key (its distinct rates and their maximum;
    a key carries only a handful of rates), joined once to the stored keys.
    """
    per_key = valid.groupBy("symbol", "date").agg(
        F.collect_set("rate").alias("rates"), F.max("rate").alias("batch_rate")
    )
    stored_keys = stored.select(
        "symbol", "date", F.col("rate").alias("stored_rate"), F.lit(True).alias("is_stored")
    ).dropDuplicates(["symbol", "date"])
    kept = per_key.join(stored_keys, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        "rates",
        F.when(F.col("is_stored"), F.col("stored_rate")).otherwise(F.col("batch_rate")).alias("kept_rate"),
        F.when(F.col("is_stored"), F.lit("stored")).otherwise(F.lit("batch")).alias("kept_source"),
    )
    rates = kept.select("symbol", "date", F.explode("rates").alias("ignored_rate"), "kept_rate", "kept_source")
    lost = F.col("kept_rate").isNull() | (F.col("ignored_rate") != F.col("kept_rate"))
    return rates.where(lost).select("symbol", "date", "ignored_rate", "kept_rate", "kept_source")


def implausible_quotes(stored: DataFrame, new: DataFrame, factor: float = 2.0) -> DataFrame:
    """Quotes more than ``factor`` times above or below the usual rate of their symbol and month.

    ``stored`` is the rate history, of which finite rates above zero count, and
    ``new`` the quotes about to be loaded (see :func:`new_quotes`). The usual rate is
    the exact lower median of both, so single wild quotes do not move it.
    """
    good = stored.where(is_finite(F.col("rate")) & (F.col("rate") > 0))
    quotes = good.select("symbol", "date", "rate", F.lit("stored").alias("source")).unionByName(
        materialize(new).select("symbol", "date", "rate", F.lit("new").alias("source"))
    ).withColumn("month", F.trunc(F.to_date("date"), "month"))
    usual = bounded_broadcast(materialize(lower_medians(quotes, ["symbol", "month"], "rate")))
    far = (F.col("rate") > F.col("median") * factor) | (F.col("rate") < F.col("median") / factor)
    return quotes.join(usual, ["symbol", "month"]).where(far).select(
        "symbol", "date", "rate", F.col("median").alias("usual_rate"), "source")
