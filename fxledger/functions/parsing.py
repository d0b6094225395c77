"""Parsing of quote text, symbols and submitted numbers as column expressions.

All parsers return null instead of raising, so one bad record never fails a
job; the caller decides what a null means (usually a reject reason).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end: $ would also match before a last line break.
# A quote time as landed: date, a space or 'T', time, and 1 to 6 fraction digits.
QUOTE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A plain or scientific decimal number, or the words NaN / Infinity / Inf in
# any case, optionally padded with white space.
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*\z"
# A submitted amount or rate: optional '-', 1 to 12 digits, optional 1 to 8 decimals.
PLAIN_DECIMAL_PATTERN = r"^-?\d{1,12}(\.\d{1,8})?\z"
# A file name written by the feed: KEY (one '_'), '_', 20 digits, '.json'.
FEED_FILE_PATTERN = r"^([^_]*_[^_]*)_(\d{20})\.json\z"

# Microsecond and millisecond stamps used in file names and high-water marks.
MICRO_STAMP = "yyyyMMddHHmmssSSSSSS"
MILLI_STAMP = "yyyyMMddHHmmssSSS"
# Text form of a quote time in landed JSON records.
QUOTE_TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_quote_time(text: Column) -> Column:
    """UTC wall time of quote text, or null when it is malformed or not a real time."""
    return F.when(text.rlike(QUOTE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_rate(text: Column) -> Column:
    """The double a rate text spells, or null when it spells no number.

    ``NaN`` and ``Infinity`` parse to themselves and overflowing numbers such
    as ``1e400`` to infinity; callers reject them as not finite.  Commas,
    type suffixes (``1.5d``) and other words do not parse.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_plain_decimal(text: Column) -> Column:
    """``decimal(20,8)`` of a plain decimal text with at most 8 fraction digits, else null."""
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("decimal(20,8)")
    )


def base_currency(symbol: Column) -> Column:
    """Text before the first '/', or null when there is none."""
    return F.when(symbol.contains("/"), F.substring_index(symbol, "/", 1))


def quote_currency(symbol: Column) -> Column:
    """Text after the first '/' up to any next '/', or null when there is no '/'."""
    return F.when(
        symbol.contains("/"),
        F.substring_index(F.substring_index(symbol, "/", 2), "/", -1),
    )


def is_single_pair(symbol: Column) -> Column:
    """True when the symbol holds exactly one '/'."""
    return F.size(F.split(symbol, "/", -1)) == 2


def symbol_key(symbol: Column) -> Column:
    """File-name key of a symbol: every '/' becomes '_'."""
    return F.replace(symbol, F.lit("/"), F.lit("_"))


def quote_file_name(symbol: Column, date: Column) -> Column:
    """Name of the file a feed writes for one quote: ``KEY_<20 digits>.json``."""
    return F.concat(symbol_key(symbol), F.lit("_"), F.date_format(date, MICRO_STAMP), F.lit(".json"))
